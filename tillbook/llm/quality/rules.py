"""Document quality filtering with count-based heuristics and a content/boilerplate labeller."""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillbook.llm import tables
from tillbook.llm.arrays import sum_ranges
from tillbook.llm.quality.crf import ChainField
from tillbook.llm.quality.lines import FEATURES, measure_lines
from tillbook.llm.tasks import with_text_results

# Feature weights before training. Positive values favor content over boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 2.0,
    "log_words": 3.0,
    "word_length": 0.0,
    "ends_sentence": 1.0,
    "symbols": -20.0,
    "punctuation": -4.0,
    "digits": -3.0,
    "capitals": -5.0,
    "repeated_words": -1.0,
    "repeated_line": -2.0,
}
PRIOR_CRF = ChainField(np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]), np.eye(2))

PASSAGE_LINES = 6
_CHAIN_LINES = 24

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on a text's word count, repeated-word percentage and content share."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, max_documents: int = 3000
) -> ChainField:
    """Fit a content/boilerplate CRF from ``labels`` with columns ``doc_id`` and ``quality``.

    Samples at most ``max_documents`` labelled documents by id hash and takes one passage of up to
    ``PASSAGE_LINES`` lines from each. A passage is content if its document's quality is 1;
    conflicting labels resolve to the minimum. Passages are concatenated into mixed-label sequences
    so that the CRF also learns label transitions. Returns ``PRIOR_CRF`` unless both classes are
    present in the sample.
    """
    doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") > 0).alias("is_good"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    passages = with_text_results(
        sample, "text", _sample_passage_features, "passage array<double>"
    )
    passages_by_doc = passages.groupBy(xxhash64("doc_id").alias("draw"), "is_good")
    table = (
        passages_by_doc.agg(F.max("passage").alias("passage")).toArrow().sort_by("draw")
    )

    passage_features = table["passage"].combine_chunks()
    features = passage_features.flatten().to_numpy().reshape(-1, len(FEATURES))
    n_lines = passage_features.value_lengths().to_numpy() // len(FEATURES)
    is_content = np.repeat(table["is_good"].to_numpy(), n_lines)
    if is_content.all() or not is_content.any():
        return PRIOR_CRF
    chains = np.resize(
        np.arange(len(features)), (len(features) // _CHAIN_LINES + 1, _CHAIN_LINES)
    )
    return PRIOR_CRF.fitted(features[chains], is_content[chains])


def with_quality(
    docs: DataFrame,
    labeller: ChainField = PRIOR_CRF,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add document-level quality metrics and a ``kept`` flag, without a shuffle.

    The counts cover the full text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags texts with too few words or too many words in repeated
    trigrams. ``is_content`` labels each non-blank line, and ``content_share`` is the fraction of
    word characters in content lines. A value exactly at a threshold passes.

    Null, empty and blank texts get zero counts and are not marked ``kept``. All rows are preserved,
    including duplicates. Input columns that share a name with an output column are overwritten.
    """

    def compute_quality(texts: pa.StringArray) -> dict[str, object]:
        lines = measure_lines(texts)
        counts = lines.totals()
        is_content = labeller.decode(lines.features, lines.bounds)
        content_chars = sum_ranges(
            lines.counts["word_chars"] * is_content, lines.bounds
        )
        content_share = content_chars / np.maximum(counts["word_chars"], 1)
        repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < rules.min_words) | repetitive
        return {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "is_content": pa.ListArray.from_arrays(
                lines.bounds.astype(np.int32), is_content
            ),
        }

    return with_text_results(docs, text, compute_quality, _RESULT_SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the line labeller on the quality labels and score every document."""
    docs = tables.read(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
    labeller = fit_line_labeller(docs, tables.read(spark, data_dir, tables.LABELS))
    return with_quality(docs, labeller).drop("text", "is_content")


def _sample_passage_features(texts: pa.StringArray) -> dict[str, list[np.ndarray]]:
    """Return the line features of one passage per text, at an offset derived from its CRC32."""
    lines, passages = measure_lines(texts), []
    for text, (start, stop) in zip(texts, pairwise(lines.bounds)):
        first_line = start + zlib.crc32(text.as_buffer()) % max(
            stop - start - PASSAGE_LINES + 1, 1
        )
        passages.append(
            lines.features[first_line : min(first_line + PASSAGE_LINES, stop)].ravel()
        )
    return {"passage": passages}
