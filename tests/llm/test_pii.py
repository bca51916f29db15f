"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import string
import time
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.texts import bag, documents, make_df, make_edge_case_documents, stored
from tillbook.llm.pii.boosting import fit_trees
from tillbook.llm.pii.candidates import (
    TRIGGER,
    find_rule_based_spans,
    find_candidate_spans,
    find_candidate_lines,
)
from tillbook.llm.pii.detector import (
    fit_detector,
    personal_data_report,
    redact,
    with_personal_data,
)
from tillbook.llm.pii.examples import generate_synthetic_examples


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * n - 9 * (n > 4) for n in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_fake_key(length):
    return "".join(
        Random(length).choices(string.ascii_letters + string.digits, k=length)
    )


# Synthetic (prefix, secret) pairs.
LONG_SECRETS = {
    "plain": ("token = ", make_fake_key(300)),
    "huge": ("token = ", make_fake_key(100_000)),
    "dotted": (
        "token = ",
        f"eyJ{make_fake_key(33)}.{make_fake_key(400)}-a_b.{make_fake_key(43)}",
    ),
    "second name": (
        "/login?key=abcdef&token=",
        f"{make_fake_key(250)}/{make_fake_key(60)}",
    ),
    "unnamed": ("use ", "ghp_" + make_fake_key(300)),
    "late digit": ("the token is ", "xY" * 150 + "7"),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes():
    rng = Random(0)
    parts = [*"a_@@..+- (\n😀", "1", "25", "007", "300", "b.c", "1.2.3", "+49 30"]
    parts.append("4111111111111111")
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        actual = [
            span
            for line in find_candidate_lines(text)
            for span in find_rule_based_spans(text, *line)
        ]
        assert sorted(actual) == sorted(find_reference_spans(text))


def test_text_and_line_prefilters_preserve_all_candidates():
    rng = Random(0)
    separators = [
        *"..@=: -\n😀",
        "(at)",
        " [at] ",
        "[AT)",
        " at ",
        " At ",
        " Dot ",
        "(dOt)",
        " [DOT] ",
    ]
    words = ["kim", "shop", "net", "key", "a_b", "cafe", "x" * 63, "0301234567", ""]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(8))
        )
        for _ in range(5000)
    ]
    for text, has_trigger in zip(
        texts, pc.match_substring_regex(texts, TRIGGER).to_pylist()
    ):
        lines = [line.span() for line in re.finditer(".+", text)]
        expected = [
            span for line in lines for span in find_candidate_spans(text, *line)
        ]
        assert [
            span
            for line in find_candidate_lines(text)
            for span in find_candidate_spans(text, *line)
        ] == expected
        assert has_trigger or not expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "a@", "+1 ", "a-", "key=", "x at "]
)
def test_scans_adversarial_line_in_linear_time(unit):
    text = unit * (50_000 // len(unit)) + "@"
    start_time = time.process_time()
    assert len(
        [
            *find_rule_based_spans(text, 0, len(text)),
            *find_candidate_spans(text, 0, len(text)),
        ]
    ) < 2 * len(text)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("case", LONG_SECRETS)
def test_candidate_span_covers_entire_long_secret(case):
    prefix, secret = LONG_SECRETS[case]
    text = f"{prefix}{secret}. Done"
    assert ("secret", len(prefix), len(prefix + secret)) in find_candidate_spans(
        text, 0, len(text)
    )


def test_long_key_yields_candidate_at_each_word_start():
    text = "backup_ghp_" + make_fake_key(300)
    assert [*find_candidate_spans(text, 0, len(text))] == [
        ("secret", start, len(text)) for start in (0, 7, 11)
    ]


@pytest.mark.parametrize("unit", ["a1-", "1_", "key=", "token:a."])
def test_adversarial_secret_spans_reach_end_and_have_linear_total_length(unit):
    def sum_span_lengths(text):
        secrets = [
            span
            for span in find_candidate_spans(text, 0, len(text))
            if span.kind == "secret"
        ]
        assert {span.end for span in secrets} == {len(text.rstrip("."))}
        assert secrets[0].start <= len(unit)
        return sum(span.end - span.start for span in secrets)

    assert sum_span_lengths(unit * 20_000) < 2.1 * sum_span_lengths(unit * 10_000)


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.1)
    labels = rng.random(9000) < true_probs
    trees = fit_trees(features[:5000], labels[:5000])
    probs = trees.calibrated(features[5000:7000], labels[5000:7000]).probabilities(
        features[7000:]
    )
    assert np.mean((probs > 0.5) == (true_probs[7000:] > 0.5)) > 0.95
    assert probs[probs > 0.5].mean() == pytest.approx(
        labels[7000:][probs > 0.5].mean(), abs=0.04
    )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 10_000).tail(2000)
    expected = {
        (i, *span) for i, example in enumerate(held_out) for span in example.spans
    }
    detections = detector.find(pa.array([example.text for example in held_out]))
    actual = {
        (i, *span) for i, matches in enumerate(detections) for span, _, _ in matches
    }
    assert len(actual & expected) > 0.95 * len(actual) and len(
        actual & expected
    ) > 0.93 * len(expected)


def test_redaction_depends_on_context(spark, detector):
    cases = {
        "Please call me on 0301234567 today.": "Please call me on [PHONE] today.",
        "She was born 1984-03-12 in town.": "She was born [BIRTH_DATE] in town.",
        "Ask kim [at] shop [dot] org about it": "Ask [EMAIL] about it",
        "Pay to DE89 3704 0044 0532 0130 00, please": "Pay to [IBAN], please",
        "Log in with password=hunter22 now": "Log in with password=[SECRET] now",
        "😀 a@b.example or (212) 555-0147": "😀 [EMAIL] or [PHONE]",
        "+1 (212) 555-0147 192.0.2.17": "[PHONE] [IP]",
        "192.0.2.17@mail.example": "[EMAIL]",
    }
    non_pii_texts = [
        "Your order number 0301234567 has shipped.",
        "The page was updated 1984-03-12 at 12:30:45.",
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of version 2.0.",
        "Between 1990-2005 it grew to 1 200 000, see ISBN 978-3-1614-8410-0.",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted = redact(documents(spark, enumerate(cases)), detector).collect()
    assert [row.text for row in redacted] == list(cases.values())


def test_redacts_obfuscated_emails_in_lines_without_digits(spark, detector):
    addresses = [
        "kim(at)shop.net",
        "kim [at] shop.org",
        "kim(AT)shop.net",
        "kim At shop Dot com",
    ]
    docs = documents(
        spark, enumerate(f"Write to {address} today" for address in addresses)
    )
    assert [row.text for row in redact(docs, detector).collect()] == [
        "Write to [EMAIL] today"
    ] * 4


def test_fully_redacts_long_secrets(spark, detector):
    texts = [f"{prefix}{secret} today" for prefix, secret in LONG_SECRETS.values()]
    redacted = redact(documents(spark, enumerate(texts)), detector).collect()
    for (prefix, _), row in zip(LONG_SECRETS.values(), redacted, strict=True):
        before, _, after = row.text.partition("[SECRET]")
        assert prefix.startswith(before) and after == " today"


def test_handles_edge_case_rows_and_empty_input(spark, detector):
    rows = make_edge_case_documents()
    long_text = "word " * 300_000
    docs = documents(spark, [*rows, (7, long_text + "a@b.example")], "spans", "changed")
    actual = with_personal_data(docs, detector).select("doc_id", "spans").collect()
    span = "email", len(long_text), len(long_text) + 11, True, 1.0
    assert bag(actual) == bag([*((doc_id, []) for doc_id, _ in rows), (7, [span])])
    expected = [(*row, "extra", "extra") for row in [*rows, (7, long_text + "[EMAIL]")]]
    assert bag(redact(docs, detector).collect()) == bag(expected)
    assert redact(documents(spark, []), detector).collect() == []


def test_fit_detector_rejects_too_few_examples(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    with pytest.raises(ValueError, match="too few"):
        fit_detector(make_df(spark, [(None, None)], schema))


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report_by_id = {
        row.doc_id: row for row in personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        row, spans = report_by_id.pop(doc_id), find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search("[0-9]", text)
    assert not report_by_id
