"""Near-duplicate detection: similar pairs, connected components and deduplication.

Documents with identical shingle sets form an equivalence class, and only its first document enters
the join, so exact duplicates cost only an aggregation. Shingles are compared by 64-bit hash;
otherwise the join is exact, with no sampling and no cap on matches per document.

All three operators require ``doc_id`` and ``text`` columns. Null texts and texts without words
never match. The similarity threshold is inclusive. Rows with the same id are matched on text
alone, and null ids sort last. Empty input produces empty output.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, xxhash64

from tillbook.llm import tables
from tillbook.llm.jaccard.neighbourhoods import (
    assign_initial_regions,
    drop_isolated_classes,
)
from tillbook.llm.jaccard.regions import TASK_LOAD, MetricJoin
from tillbook.llm.jaccard.shingles import Similarity, build_shingle_sets
from tillbook.llm.tasks import make_unique_column_name, with_text_results
from tillbook.operators.components import connected_components
from tillbook.operators.skew import join_per_key
from tillbook.sources.scratch import materialize, add_row_ids, short_lived_shuffles


class SimilarityJoinResult(NamedTuple):
    """``members`` holds each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id
    with the same shingle set). ``pairs`` holds each matching pair of classes as ``class_a``,
    ``class_b`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


class _Corpus(NamedTuple):
    """All rows, their equivalence classes, and the shingle sets of classes that may match."""

    rows: DataFrame
    classes: DataFrame
    sets: DataFrame


def similarity_join(
    docs: DataFrame, similarity: Similarity = Similarity(), task_load: int = TASK_LOAD
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct shingle sets, and each document's class."""
    with short_lived_shuffles(docs.sparkSession):
        corpus = _prepare_corpus(docs, similarity)
        join = MetricJoin(corpus.sets, similarity.percent, task_load)
        pairs = join.all_links(assign_initial_regions(corpus.sets, similarity))
    for side in ("a", "b"):
        lookup = corpus.sets.select(
            col("node").alias(side), col("first").alias(f"first_{side}")
        )
        pairs = join_per_key(pairs, lookup, [side])
    return SimilarityJoinResult(
        _label_rows(corpus.rows, corpus.classes, "class_id"),
        pairs.select(
            least("first_a", "first_b")["doc_id"].alias("class_a"),
            greatest("first_a", "first_b")["doc_id"].alias("class_b"),
            "similarity",
        ),
    )


def assign_components(
    docs: DataFrame, similarity: Similarity = Similarity(), task_load: int = TASK_LOAD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Duplicate rows are preserved. Other input columns are ignored.
    """
    return _label_rows(
        *_group_near_duplicates(docs, similarity, task_load), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), task_load: int = TASK_LOAD
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    rows, representatives = _group_near_duplicates(docs, similarity, task_load)
    representative_keys = representatives.filter("is_first").select("first")
    empty_doc_keys = rows.filter("n_shingles = 0").select("row").distinct()
    return _select_representatives(docs, representative_keys.union(empty_doc_keys))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return assign_components(tables.read(spark, data_dir, tables.DOCUMENTS))


def _row_key() -> Column:
    """Build a key that identifies and orders rows even when ids are duplicated or null."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text"),
    )


def _select_representatives(
    docs: DataFrame, row_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select one row of ``docs`` for each key in the ``first`` column of ``row_keys``.

    Casting the key to a string lets the deduplication and the join share one shuffle of ``docs``.
    """
    key_col = make_unique_column_name(docs, "key")
    deduplicated = docs.withColumn(key_col, _row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    keys = row_keys.select(col("first").cast("string").alias(key_col), *extra_cols)
    return deduplicated.join(keys, key_col).drop(key_col)


def _prepare_corpus(docs: DataFrame, similarity: Similarity) -> _Corpus:
    def compute_digests(texts: pa.StringArray) -> dict[str, object]:
        sets = build_shingle_sets(texts, similarity.width)
        high, low = sets.digests().T.copy()
        return {"n_shingles": sets.sizes, "high": high, "low": low}

    def compute_shingles(texts: pa.StringArray) -> dict[str, object]:
        sets = build_shingle_sets(texts, similarity.width)
        return {"size": sets.sizes, "shingles": sets.as_lists()}

    keyed = docs.select(_row_key().alias("row"), "text")
    summaries = with_text_results(
        keyed, "text", compute_digests, "n_shingles long, high long, low long"
    )
    digest = struct("high", "low").alias("digest")
    rows = materialize(summaries.select("row", "n_shingles", digest))
    by_digest = rows.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    classes = materialize(by_digest.agg(F.min("row").alias("first")))

    candidates = materialize(
        drop_isolated_classes(classes, keyed, similarity).select("first", "digest")
    )
    candidate_docs = _select_representatives(
        docs.select("doc_id", "text"), candidates, "first", "digest"
    )
    sets = with_text_results(
        candidate_docs, "text", compute_shingles, "size long, shingles array<long>"
    )
    return _Corpus(rows, classes, add_row_ids(sets.drop("text"), "node"))


def _group_near_duplicates(
    docs: DataFrame, similarity: Similarity, task_load: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and, per class, its component's ``first`` row and whether it contains it."""
    with short_lived_shuffles(docs.sparkSession):
        corpus = _prepare_corpus(docs, similarity)
        join = MetricJoin(corpus.sets, similarity.percent, task_load)
        components = connected_components(
            join.connections(assign_initial_regions(corpus.sets, similarity))
        )
        members = materialize(
            corpus.sets.select("node", "digest", "first").join(components, "node")
        )
    min_keys = members.groupBy("component").agg(F.min("first").alias("leader"))
    min_key_by_digest = join_per_key(members, min_keys, ["component"]).select(
        "digest", "leader"
    )
    first_key = coalesce("leader", "first")
    representatives = corpus.classes.join(min_key_by_digest, "digest", "left").select(
        "digest",
        first_key.alias("first"),
        (first_key == col("first")).alias("is_first"),
    )
    return corpus.rows, representatives


def _label_rows(
    rows: DataFrame, representatives: DataFrame, label_col: str
) -> DataFrame:
    joined = join_per_key(
        rows, representatives.select("digest", "first"), ["digest"], "left"
    )
    first_key = coalesce("first", "row")
    return joined.select(
        "row.doc_id", "n_shingles", first_key["doc_id"].alias(label_col)
    )
