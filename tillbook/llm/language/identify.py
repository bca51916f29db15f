"""Train per-language piece probabilities and predict the language of texts.

The vocabulary is fixed and comes from a public tokenizer. A text's likelihood under a language is
the sum over all its segmentations, computed with the forward algorithm. Pieces never cross word
boundaries, so the sum factorizes over words and each distinct word is scored once per slice.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, crc32, lit

from tillbook.llm import tables
from tillbook.llm.arrays import (
    Chunks,
    to_binary_array,
    get_bytes_and_bounds,
    is_space,
    split_chunks,
    sum_ranges,
)
from tillbook.llm.language.lattice import Lattice, Vocabulary
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.tasks import (
    prepare_workers,
    iter_slices,
    text_or_empty,
    with_text_results,
)
from tillbook.sources.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 2**23
_LATTICE_CELLS = 2**20

# Fraction of each language's probability mass spread uniformly over all pieces.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_p`` has one row per piece and one column per language."""

    pieces: PieceModel
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_p: np.ndarray


def fit_languages(
    docs: DataFrame, pieces: PieceModel, iterations: int = 3, max_languages: int = 500
) -> LanguageModel:
    """Fit a model by expectation maximisation on the ``text`` of rows with a non-null ``lang``.

    Texts are scanned once to build word counts. Each iteration then collects one value per piece
    and language to the driver. To bound this, exceeding ``max_languages`` raises ``ValueError``.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.filter(col("lang").isNotNull())
    label_counts = sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(label_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    languages = tuple(language for language, _ in label_counts)
    doc_counts = np.array([count for _, count in label_counts], float)

    language_idx = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    texts = labelled.select(
        language_idx.alias("language"), text_or_empty("text").alias("text")
    )
    count_words = partial(_count_words, pieces=pieces)
    partial_counts = texts.mapInArrow(
        count_words, "language long, word binary, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )

    n_pieces = len(_vocabulary(pieces).pieces)
    log_p = np.full((n_pieces, len(languages)), -np.log(n_pieces))
    for _ in range(iterations):
        counts = _expected_counts(word_counts, pieces, log_p)
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_p = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / n_pieces)
    return LanguageModel(
        pieces, languages, np.log(doc_counts / doc_counts.sum()), log_p
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    no shuffle is needed. Existing columns with either name are overwritten.
    """

    def predict(texts: pa.StringArray) -> dict[str, object]:
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = _log_likelihoods(texts, model) + model.log_priors
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, score, 0.0),
        }

    return with_text_results(
        docs, text, predict, "lang_pred string, score double", _SLICE_BYTES
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = tables.read(spark, data_dir, tables.DOCUMENTS)
    docs = docs.withColumn("held_out", coalesce(held_out, lit(False)))
    model = fit_languages(docs.filter(~col("held_out")), PieceModel.load())
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


@lru_cache(maxsize=1)
def _vocabulary(pieces: PieceModel) -> Vocabulary:
    return Vocabulary(piece for piece in pieces.text_pieces() if piece == piece.lower())


def _tokenize_words(texts: pa.StringArray, vocabulary: Vocabulary) -> Chunks:
    """Split texts into lowercase words with boundary markers, treating all whitespace as spaces."""
    data, bounds = get_bytes_and_bounds(pc.utf8_lower(texts))
    normalized = np.where(is_space(data), np.uint8(0x20), data)
    return split_chunks(
        to_binary_array(normalized, bounds).view(pa.string()),
        vocabulary.cut_long_chunks,
    )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(
    batches: Iterable[pa.RecordBatch], pieces: PieceModel
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for part in iter_slices(batch["text"], _SLICE_BYTES):
            words = _tokenize_words(
                batch["text"][part].cast(pa.string()), _vocabulary(pieces)
            )
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                [np.full(len(counts), language), words.distinct, counts],
                names=["language", "word", "count"],
            )


def _expected_counts(
    word_counts: DataFrame, pieces: PieceModel, log_p: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_p)
        for language, batch in _split_by_language(batches):
            lang_log_p = np.ascontiguousarray(log_p[:, language])
            for part in iter_slices(batch["word"], _LATTICE_CELLS // 4):
                lattice = Lattice(
                    batch["word"][part].cast(pa.binary()), _vocabulary(pieces)
                )
                counts[:, language] += lattice.expected_counts(
                    lang_log_p, batch["count"][part].to_numpy()
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell long, count double")
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros_like(log_p)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def _log_likelihoods(texts: pa.StringArray, model: LanguageModel) -> np.ndarray:
    """Return text-by-language log-likelihoods, scoring 8 languages at a time to bound memory."""
    vocabulary = _vocabulary(model.pieces)
    words = _tokenize_words(texts, vocabulary)
    columns = []
    for start in range(0, len(model.languages), 8):
        log_p = np.ascontiguousarray(model.log_p[:, start : start + 8])
        word_scores = np.empty((log_p.shape[1], len(words.distinct)))
        for part in iter_slices(words.distinct, _LATTICE_CELLS // log_p.shape[1]):
            word_scores[:, part] = (
                Lattice(words.distinct[part], vocabulary).log_likelihoods(log_p).T
            )
        columns += [
            sum_ranges(scores.take(words.codes), words.bounds, np.float64)
            for scores in word_scores
        ]
    return np.column_stack(columns)
