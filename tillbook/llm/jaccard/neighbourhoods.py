"""Candidate pruning and initial region assignment for the metric-space join.

Unrelated texts share no shingles, so a pivot sampled from the whole corpus is at distance 1 from
almost every set and cannot partition them. Pivots only work on sets that overlap. Two filters find
such sets with no false negatives: a set with too few shared shingles has no neighbours, and any two
neighbours share a shingle that is among the rarest of each (prefix filtering).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from tillbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    get_bytes_and_bounds,
    owners,
    positions_in_ranges,
)
from tillbook.llm.jaccard.shingles import Similarity, build_shingle_sets
from tillbook.llm.tasks import get_shuffle_partitions, iter_slices, text_or_empty
from tillbook.operators.skew import join_per_key

# Extra percentage of each set to compare, beyond what may be missing from a neighbour.
_MARGIN = 10

_BUCKET_ENTRIES = 2**20
_BUCKETS_PER_PARTITION = 8
_SHARED_SENTINEL = 0


def drop_isolated_classes(
    classes: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter ``classes`` (with ``digest`` and ``n_shingles``) to those that may have a neighbour.

    A neighbour lacks at most ``100 - percent`` percent of a set. If each set emits a prefix of its
    sorted hashes of that length plus a margin, neighbours' prefixes overlap by at least the margin.
    """
    prefix_percent = min(100, 100 - similarity.percent + _MARGIN)
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(
        min_buckets, total_shingles * prefix_percent // 100 // _BUCKET_ENTRIES
    )

    def bucket_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            yield _pack_buckets(
                *_smallest_hashes(texts, similarity.width, prefix_percent), n_buckets
            )

    entries = docs.select(text_or_empty("text").alias("text")).mapInArrow(
        bucket_prefixes, "bucket long, keys binary, holders binary"
    )
    shared = entries.groupBy("bucket").applyInArrow(
        _find_shared_key_holders, "holder long"
    )
    shared_counts = shared.groupBy("holder").agg(count("*").alias("n_shared"))
    joined = classes.join(shared_counts, col("digest.high") == col("holder"))
    margin = prefix_percent + similarity.percent - 100
    return joined.filter(f"100 * n_shared >= {margin} * n_shingles").select(
        *classes.columns
    )


def assign_initial_regions(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``region``, ``node`` and ``size`` rows such that any two neighbours share a region.

    Shingles are ranked by how many sets contain them, and each maps to the region of the lowest
    node id containing it. A set is assigned to the regions of its rarest shingles, taking more than
    a neighbour can lack. Boilerplate ranks last, so it does not group otherwise unrelated sets.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("region")
    )
    shared = join_per_key(postings, frequencies.filter("n > 1"), ["shingle"])
    counts = (
        shared.groupBy("node", "n", "region")
        .count()
        .join(sets.select("node", "size"), "node")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("n"), desc("region"))
    return (
        counts.withColumn("from_here_on", F.sum("count").over(by_frequency_desc))
        .filter(f"100 * from_here_on >= {similarity.percent} * size")
        .select("region", "node", "size")
        .distinct()
    )


def _smallest_hashes(
    texts: pa.StringArray, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct set's lowest ``percent`` of hashes, with set ids (half the digest)."""
    hashes = []
    set_ids = []
    seen = np.empty(0, np.int64)
    for part in iter_slices(texts):
        sets = build_shingle_sets(texts[part], width)
        unique_ids, rows = np.unique(sets.digests()[:, 0], return_index=True)
        counts = np.where(
            np.isin(unique_ids, seen), 0, -(-sets.sizes[rows] * percent // 100)
        )
        hashes.append(
            sets.hashes[
                np.repeat(sets.bounds[rows], counts)
                + positions_in_ranges(counts_to_bounds(counts))
            ]
        )
        set_ids.append(np.repeat(unique_ids, counts))
        seen = np.append(seen, unique_ids)
    return np.concatenate(hashes), np.concatenate(set_ids)


def _pack_buckets(
    hashes: np.ndarray, set_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket. Truncating the keys can only add false positives."""
    order = np.argsort(hashes)
    hashes, set_ids = hashes[order], set_ids[order]
    # Two sets prove a shingle is shared. Spread the rest across buckets to avoid hot keys.
    is_excess = np.zeros(len(hashes), bool)
    is_excess[2:] = hashes[2:] == hashes[:-2]
    keys = np.where(is_excess, _SHARED_SENTINEL, hashes.astype(np.int32))
    bucket_ids = np.where(is_excess, set_ids, hashes >> 32) % n_buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    packed = [
        to_binary_array(values[order], counts_to_bounds(counts))
        for values in (keys, set_ids)
    ]
    return pa.record_batch(
        [nonempty_buckets, *packed], names=["bucket", "keys", "holders"]
    )


def _find_shared_key_holders(bucket: pa.Table) -> pa.Table:
    keys, set_ids = (
        get_bytes_and_bounds(bucket[name].cast(pa.binary()).combine_chunks())[0].view(
            dtype
        )
        for name, dtype in (("keys", np.int32), ("holders", np.int64))
    )
    order = np.argsort(keys)
    keys, set_ids = keys[order], set_ids[order]
    starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    in_multiple_sets = np.minimum.reduceat(set_ids, starts) != np.maximum.reduceat(
        set_ids, starts
    )
    is_shared = in_multiple_sets[owners(np.append(starts, len(keys)))] | (
        keys == _SHARED_SENTINEL
    )
    return pa.table({"holder": set_ids[is_shared]})
