"""Train a classifier on candidate spans, and use it to detect and redact PII in a corpus."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    sha2,
    size,
    transform,
    udf,
    xxhash64,
)

from tillbook.llm import tables
from tillbook.llm.pii.boosting import BoostedTrees, fit_trees
from tillbook.llm.pii.candidates import (
    RULE_BASED_KINDS,
    KINDS,
    TRIGGER,
    Span,
    find_rule_based_spans,
    find_candidate_spans,
    find_candidate_lines,
)
from tillbook.llm.pii.examples import generate_synthetic_examples
from tillbook.llm.pii.features import features
from tillbook.llm.tasks import (
    prepare_workers,
    text_or_empty,
    make_unique_column_name,
    with_text_results,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, certain: boolean, score: double>>"
_SPANS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Detector:
    """A calibrated span classifier with a probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, texts: pa.StringArray) -> list[list[tuple[Span, bool, float]]]:
        """Return ``(span, certain, score)`` tuples for each text, sorted by kind and start."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
        text_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        lines = {
            row: list(find_candidate_lines(text)) for row, text in text_by_row.items()
        }
        candidates = (
            (row, span)
            for row, text in text_by_row.items()
            for line in lines[row]
            for span in find_candidate_spans(text, *line)
        )
        accepted = defaultdict(dict)
        while batch := list(islice(candidates, _SPANS_PER_BATCH)):
            feature_matrix = np.array(
                [features(text_by_row[row], span) for row, span in batch], float
            )
            for (row, span), score in zip(
                batch, self.trees.probabilities(feature_matrix).tolist()
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[row][span] = score

        results = [[] for _ in range(len(texts))]
        for row, text in text_by_row.items():
            rule_spans = [
                span
                for line in lines[row]
                for span in find_rule_based_spans(text, *line)
            ]
            model_spans = _select_non_overlapping_spans(
                rule_spans, accepted[row], len(text)
            )
            results[row] = [(span, True, 1.0) for span in rule_spans]
            results[row] += [(span, False, accepted[row][span]) for span in model_spans]
            results[row].sort(
                key=lambda detection: (KINDS.index(detection[0].kind), detection[0])
            )
        return results


def fit_detector(
    labelled: DataFrame, precision: float = 0.98, max_examples: int = 100_000
) -> Detector:
    """Train a detector on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_examples`` candidate spans are sampled by hash. The trees are trained on three
    quarters of the texts. The rest are held out to calibrate the probabilities and to select, for
    each kind, the lowest threshold of at least 0.5 that achieves ``precision``.
    """
    prepare_workers(labelled.sparkSession)

    @udf(
        "array<struct<kind: string, features: array<double>, label: boolean>>",
        useArrow=True,
    )
    def build_examples(text: str, spans: Iterable | None) -> list[dict]:
        true_spans = {
            (span["kind"], span["start"], span["end"]) for span in spans or ()
        }
        candidates = (
            span
            for line in find_candidate_lines(text)
            for span in find_candidate_spans(text, *line)
        )
        return [
            {
                "kind": span.kind,
                "features": [*map(float, features(text, span))],
                "label": span in true_spans,
            }
            for span in candidates
        ]

    examples = labelled.select(
        xxhash64("text").alias("draw"),
        inline(build_examples(text_or_empty("text"), "spans")),
    )
    sample = (
        examples.orderBy(xxhash64("draw", "features")).limit(max_examples).toArrow()
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    held_out = sample["draw"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "too few labelled texts to learn from some and calibrate on the others"
        )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )

    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    trees = trees.calibrated(feature_matrix[held_out], labels[held_out])
    scores = trees.probabilities(feature_matrix)
    masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return Detector(
        trees,
        {
            kind: _threshold_for_precision(
                scores[masks[kind]], labels[masks[kind]], precision
            )
            for kind in KINDS
        },
    )


def with_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` of each full text, sorted by kind and start, without a shuffle.

    A span has a ``kind``, ``start`` and ``end`` in code points, and a ``score``. Rule-based spans
    are flagged ``certain`` and always included. Predicted spans never lie inside a rule-based span
    or overlap each other; on overlap the longer span is kept, with ties going to the higher score.

    A null or empty text has no spans. All rows are preserved, including duplicates, and an existing
    ``spans`` column is replaced.
    """

    def detect(texts: pa.StringArray) -> dict[str, list]:
        results = detector.find(texts)
        return {
            "spans": [
                [(*span, *rest) for span, *rest in detections] for detections in results
            ]
        }

    return with_text_results(docs, text, detect, f"spans {_SPANS_SCHEMA}")


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace each span found by :func:`with_personal_data` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts, texts without spans
    and all other columns are unchanged.
    """
    redacted_col = make_unique_column_name(docs, "changed")

    def redact_batch(texts: pa.StringArray) -> dict[str, list]:
        return {
            redacted_col: [
                (
                    _redact_text(original.as_py(), [span for span, *_ in detections])
                    if detections
                    else None
                )
                for original, detections in zip(texts, detector.find(texts))
            ]
        }

    redacted = with_text_results(docs, text, redact_batch, f"{redacted_col} string")
    return redacted.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(rule_spans, lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda span: span["certain"])
    docs = tables.read(spark, data_dir, tables.DOCUMENTS)
    return with_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, RULE_BASED_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _select_non_overlapping_spans(
    rule_spans: list[Span], scores: Mapping[Span, float], length: int
) -> Iterator[Span]:
    intervals = sorted((span.start, span.end) for span in rule_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    covered = bytearray(length)
    for span in sorted(
        scores, key=lambda span: (span.start - span.end, -scores[span], span)
    ):
        if not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            if max_ends[bisect_right(intervals, (span.start, length))] < span.end:
                yield span


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            parts += [text[pos : span.start], f"[{span.kind.upper()}]"]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
