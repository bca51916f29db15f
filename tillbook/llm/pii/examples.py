"""Labelled training sentences for corpora without span annotations. All values are synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tillbook.llm.pii.candidates import Span, extract_digits, passes_luhn
from tillbook.llm.pii.features import CUES, NON_PII_CUES, iban_remainder
from tillbook.llm.tasks import prepare_workers
from tillbook.sources.scratch import materialize

# In a template, ``<d3>`` expands to three random digits and ``<a2-5>`` to two to five letters.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "w": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "<a3-9>.<d2>@<a4-8>.example",
            "<a3-9> [at] <a4-8> [dot] org",
            "<a3-9>(at)<a4-8>.net",
        ),
        *(
            "<a3-7>.<a3-7> at <a4-8> dot com",
            "<a3-9> AT <a4-8> DOT de",
            "<a3-9> @ <a4-8>.com",
        ),
    ),
    "ip": (
        *("1<d2>.<n1><d1>.<d1>.1<d1-2>", "1<d2>[.]<n1><d1>[.]<d1>[.]1<d1>"),
        *("2001:db8:<h4>::<h1-4>", "2<h3>:<h3-4>:<h4>:<h1-4>:<h4>:<h2-4>:<h4>:<h4>"),
    ),
    "card": (
        "4<d15>",
        "5<d3> <d4> <d4> <d4>",
        "4<d3>.<d4>.<d4>.<d4>",
        "37<d2> <d6> <d5>",
    ),
    "phone": (
        *(
            "(<n1><d2>) <d3>-<d4>",
            "<n1><d2>-<d3>-<d4>",
            "<n1><d2>.<d3>.<d4>",
            "1-<d3>-<d3>-<d4>",
        ),
        *(
            "+1 (<d3>) <d3>-<d4>",
            "+<n2> <d2-3> <d3-4> <d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
        ),
    ),
    "national_id": ("<d3>-<d2>-<d4>", "<n1>-<d4>-<d5>-<d2>-<d1>"),
    "iban": (
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "FR00<d23>",
        "ES00<d20>",
        "GB00<A4><d14>",
    ),
    "secret": ("AKIA<A16>", "ghp_<w35><d1>", "sk_live_<w23><d1>", "xoxb-<d11>-<w24>"),
}

# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("37<d13>", "4<d12>"),
    "phone": (
        "0<d9-10>",
        "<n1><d9>",
        "<d3>-<d4>",
        "0<d2-4> <d6-8>",
        "<d3> <d3> <d3-4>",
    ),
    "national_id": ("<d9>", "<d3> <d2> <d4>"),
    "birth_date": ("19<d2>-0<n1>-1<d1>", "2<d1>.0<n1>.19<d2>", "<n1>/1<d1>/200<d1>"),
    "secret": ("<h16-64>", "<w8-40>", "<a5-9><d1-4>", "<w6-12>!"),
}

# Hard negatives: versions, amounts, ranges, times, codes and file names.
_NON_PII_TEMPLATES = (
    *(
        "<n1>.<d1-2>.<n1><n1><n1>.<n1><n1><n1>.<d2>",
        "<n1> <d3> <d3>",
        "<n1><d1-4>.<d2>",
    ),
    *(
        "19<d2>-20<d2>",
        "<d2-3>-<d2-3>",
        "1<d1>:<d2>:<d2>",
        "978-<d1>-<d4>-<d4>-<d1>",
        "978<d10>",
    ),
    *("1<d12-18>", "<d2> <d2> <d2> <d2> <d2> <d2> <d2>", "1<d3> 1<d3> 20<d2> 20<d2>"),
    *(
        "<h8>-<h4>-<h4>-<h4>-<h12>",
        "<a5-9>_<a5-9>_<a4-8>_v<d1>",
        "XY<d2><A10-16>",
        "<d2-4> <d2-4>",
    ),
    *(
        "<a4-8>-<a4-8>-<a4-8>-20<d2>",
        "<a4-7> at <a4-8>.com",
        "<a20-30><d1>",
        "<n1>.<d4-8>",
    ),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ground-truth ``spans``."""
    prepare_workers(spark)
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    example_udf = udf(_generate_example, schema, useArrow=True)
    return materialize(
        spark.range(count).select(example_udf("id").alias("row")).select("row.*")
    )


def _generate_example(seed: int) -> dict:
    rng = Random(seed)
    text, spans = _random_filler(rng), []
    for _ in range(rng.choice([1, 1, 2])):
        kind, prefix, value, suffix = _random_mention(rng)
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += (
            value
            + suffix
            + rng.choice([" ", " ", ". ", ", ", "\n"])
            + _random_filler(rng)
        )
    return {"text": text, "spans": spans}


def _random_mention(rng: Random) -> tuple[str | None, str, str, str]:
    """Return a random ``(kind, prefix, value, suffix)``; ``kind`` is ``None`` for non-PII."""
    draw = rng.random()
    if draw < 0.25:
        prefix = _random_cue_prefix(rng, NON_PII_CUES) if rng.random() < 0.4 else ""
        return None, prefix, _fill_template(rng, rng.choice(_NON_PII_TEMPLATES)), ""
    templates = _UNAMBIGUOUS_TEMPLATES if draw < 0.6 else _AMBIGUOUS_TEMPLATES
    kind = rng.choice(list(templates))
    value = _with_check_digits(kind, _fill_template(rng, rng.choice(templates[kind])))
    if rng.random() < 0.5:
        if kind == "secret":
            quote = rng.choice(["", '"'])
            separator = rng.choice(["=", " = ", ": "])
            return kind, rng.choice(CUES[kind]) + separator + quote, value, quote
        return kind, _random_cue_prefix(rng, CUES[kind]), value, ""
    if templates is _UNAMBIGUOUS_TEMPLATES:
        return kind, "", value, ""
    return (
        None,
        _random_cue_prefix(rng, NON_PII_CUES) if rng.random() < 0.5 else "",
        value,
        "",
    )


def _random_cue_prefix(rng: Random, cues: tuple[str, ...]) -> str:
    return rng.choice(cues) + rng.choice(
        [" ", ": ", " is ", " number ", " me on ", "="]
    )


def _random_filler(rng: Random) -> str:
    return _fill_template(rng, "<a2-8> " * rng.choice([0, 1, 3, 6, 9]))


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
