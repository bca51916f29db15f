"""Length-bucketed training batches, with bucket boundaries that minimise padding.

Every sequence is padded to the length of its bucket. The boundaries come from dynamic
programming over the histogram of all lengths, and each bucket is split into batches of as many
sequences as fit in the token budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm import tables
from tillbook.llm.arrays import counts_to_bounds
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.tokens import encode
from tillbook.operators.ordered import SplitGroups, count_before
from tillbook.sources.scratch import materialize, add_row_ids, short_lived_shuffles


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, bucket count and tokens per batch (including padding)."""

    max_length: int = 4096
    n_buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self) -> None:
        if not (self.n_buckets > 0 and 0 < self.max_length <= self.batch_tokens):
            raise ValueError(
                "need a bucket, and a batch that holds the longest sequence"
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths that minimise padding, for ascending ``lengths``.

    ``cost[j]`` is the minimum padded size of the first ``j`` lengths with the buckets used so far.
    The optimal start of the last bucket is non-decreasing in ``j``, so each additional bucket is
    solved by divide and conquer in O(n log n).
    """
    cum_counts = counts_to_bounds(counts)
    cost = cum_counts * np.append(0, lengths)
    starts = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        start = np.zeros(len(cum_counts), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, first, last = stack.pop()
            if low <= high:
                end = (low + high) // 2
                splits = slice(first, min(last, end - 1) + 1)
                sizes = (
                    cost[splits]
                    + (cum_counts[end] - cum_counts[splits]) * lengths[end - 1]
                )
                next_cost[end], start[end] = sizes.min(), first + sizes.argmin()
                stack += [
                    (low, end - 1, first, start[end]),
                    (end + 1, high, start[end], last),
                ]
        cost = next_cost
        starts.append(start)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = starts.pop()[end]
    return boundaries[::-1]


def plan_batches(docs: DataFrame, shape: BatchShape = BatchShape()) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches, returning one row per sequence.

    A document longer than ``shape.max_length`` is split into several sequences, not truncated.
    Each sequence has its ``token_start`` and ``n_tokens``, its ``bucket_length`` and ``padding``,
    and its ``batch_id`` and ``slot``, which are both zero-based and contiguous. Only the last batch
    of a bucket can be partial. The order within a bucket is pseudorandom but deterministic.

    Null, zero or negative lengths produce no sequences, and empty input gives empty output. Null
    ids and duplicate rows are treated like any others. Other input columns are ignored.
    """
    return _placed(materialize(docs.select("doc_id", "n_tokens")), ["doc_id"], shape)


def fill_batches(docs: DataFrame, shape: BatchShape = BatchShape()) -> DataFrame:
    """Batch (``doc_id``, ``ids``) rows like :func:`plan_batches`, slicing ``ids`` per sequence."""
    with short_lived_shuffles(docs.sparkSession):
        indexed = add_row_ids(
            docs.select("doc_id", "ids", size("ids").alias("n_tokens")), "row"
        )
    plan = _placed(indexed.drop("ids"), ["doc_id", "row"], shape)
    token_ids = F.slice("ids", col("token_start") + 1, col("n_tokens"))
    return (
        plan.join(indexed.select("row", "ids"), "row")
        .withColumn("ids", token_ids)
        .drop("row")
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and fill length-bucketed batches with all of its token ids."""
    docs = tables.read(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
    return fill_batches(encode(docs, PieceModel.load()))


def _placed(docs: DataFrame, keys: Sequence[str], shape: BatchShape) -> DataFrame:
    length = col("n_tokens").cast("long")
    max_length = lit(shape.max_length)
    sequences = (
        docs.filter(length > 0)
        .withColumn("token_start", explode(sequence(lit(0), length - 1, max_length)))
        .withColumn("n_tokens", least(length - col("token_start"), max_length))
    )
    buckets = broadcast(_assign_length_buckets(sequences, shape))
    bucketed = sequences.join(buckets, "n_tokens")
    order_by = [xxhash64("doc_id", "token_start"), "token_start", "n_tokens", *keys]
    ranked = SplitGroups(["bucket_length"]).with_running(
        bucketed, order_by, rank=count_before()
    )
    return ranked.selectExpr(
        *keys,
        "token_start",
        "n_tokens",
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        "first_batch + rank DIV batch_rows AS batch_id",
        "rank % batch_rows AS slot",
    )


def _assign_length_buckets(sequences: DataFrame, shape: BatchShape) -> DataFrame:
    """Build a bucket lookup with one row per distinct length, at most ``shape.max_length`` rows."""
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    boundaries = np.array(
        optimal_boundaries(lengths, counts, shape.n_buckets), np.int64
    )
    sizes = np.diff(
        counts_to_bounds(counts)[np.searchsorted(lengths, boundaries, "right")],
        prepend=0,
    )
    batch_rows = shape.batch_tokens // boundaries
    first_batch = counts_to_bounds(-(-sizes // batch_rows))
    bucket_idx = np.searchsorted(boundaries, lengths)
    lookup = histogram.select(["n_tokens"])
    per_bucket = {
        "bucket_length": boundaries,
        "batch_rows": batch_rows,
        "first_batch": first_batch,
    }
    for name, values in per_bucket.items():
        lookup = lookup.append_column(name, [values[bucket_idx]])
    return sequences.sparkSession.createDataFrame(lookup)
