"""Test quality metrics against a Python reference and CRF line labelling against brute force."""

import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.texts import (
    bag,
    documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    stored,
)
from tillbook.llm import tables
from tillbook.llm.quality.crf import ChainField
from tillbook.llm.quality.rules import (
    PRIOR_CRF,
    document_quality,
    fit_line_labeller,
    with_quality,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def score(crf, features, labels):
    transition_score = sum(crf.transitions[a, b] for a, b in pairwise(labels))
    return features @ crf.weights @ labels + transition_score


def test_metrics_match_reference_on_edge_case_and_random_rows(spark):
    rng = Random(0)
    parts = ["a", "b", "é", "#", " ", " ", "\n", "\n", "\r", "\t"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    rows += make_edge_case_documents()
    scored_df = with_quality(documents(spark, rows, "kept", "N_WORDS", "result"))
    actual_df = scored_df.select(
        "doc_id", *METRIC_COLUMNS, "result", col("kept") & col("base_failed")
    )
    assert bag(actual_df.collect()) == bag(
        (i, *compute_expected_metrics(text), "extra", False) for i, text in rows
    )


def test_thresholds_are_inclusive(spark):
    words = [f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    texts = [words[:49], words[:50], words[:44] + words[:15], words[:45] + words[:15]]
    scored_rows = with_quality(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [(row.base_failed, row.kept) for row in scored_rows] == [
        (True, False),
        (False, True),
    ] * 2


def test_crf_decoding_and_marginals_match_brute_force():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
        features, labellings = rng.normal(size=(6, 3)), np.array(
            [*product([0, 1], repeat=6)]
        )
        weights = np.exp([score(crf, features, labels) for labels in labellings])
        decoded = crf.decode(np.vstack([features, features]), np.array([0, 6, 6, 12]))
        assert decoded.tolist() == 2 * labellings[weights.argmax()].tolist()
        positive_probs, transitions = crf.marginals(features[None])
        assert positive_probs[0] == pytest.approx(weights @ labellings / weights.sum())
        zero_to_one_counts = (np.diff(labellings) == 1).sum(axis=1)
        assert transitions[0, 1] == pytest.approx(
            weights @ zero_to_one_counts / weights.sum()
        )


def test_content_share_determines_whether_document_is_kept(spark):
    # Synthetic prose surrounded by a synthetic navigation bar.
    menu = "Home | About | Shop | Help | Login"
    body = generate_prose(1, 90).replace("\n", " ")
    boilerplate = " | ".join(generate_prose(2, 200).split())
    rows = enumerate([f"{menu}\n\n{body}\n{menu}", f"{body}\n{boilerplate}"])
    high_share, low_share = with_quality(documents(spark, rows)).collect()
    assert high_share.is_content == [False, True, False] and high_share.kept
    assert high_share.content_share == pytest.approx(
        len("".join(body.split())) / high_share.word_chars
    )
    assert (
        low_share.is_content == [True, False]
        and not low_share.base_failed
        and not low_share.kept
    )


def test_training_labels_can_override_prior(spark):
    texts = [generate_prose(seed, 120) for seed in range(200)]
    rows = [
        (i, text.replace(" ", " | ") if i % 2 else text) for i, text in enumerate(texts)
    ]
    labels = [(i, i % 2) for i in range(150)] + [(None, 1), (0, 1), (1, None), (999, 0)]
    docs = documents(spark, [*rows, (0, None)], "is_good", "passage")
    labeller = fit_line_labeller(
        docs, make_df(spark, labels, "doc_id long, quality int")
    )
    held_out_rows = with_quality(docs.filter("doc_id >= 150"), labeller).collect()
    assert all(row.kept == row.doc_id % 2 for row in held_out_rows)


def test_empty_input_falls_back_to_prior(spark):
    docs = documents(spark, [])
    assert (
        fit_line_labeller(docs, make_df(spark, [], "doc_id long, quality int"))
        is PRIOR_CRF
    )
    assert with_quality(docs).collect() == []


def test_held_out_accuracy_on_large_dataset(spark, large_dir):
    docs, labels = (
        tables.read(spark, large_dir, t) for t in (tables.DOCUMENTS, tables.LABELS)
    )
    labeller = fit_line_labeller(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = with_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), labeller
    )
    keep_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_metrics_match_reference_on_small_dataset(spark, small_dir):
    actual = (
        document_quality(spark, small_dir).select("doc_id", *METRIC_COLUMNS).collect()
    )
    rows = stored(small_dir, "documents", "doc_id", "text")
    assert bag(actual) == bag(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
