"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.sources.scratch import materialize

# A key with more rows than this is hot: its rows should not all go to one task.
HOT_KEY_ROWS = 10_000

_KEY_HASH = "_key_hash"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values with more than ``HOT_KEY_ROWS`` rows, scanning only the key columns."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return key_counts.filter(col("_rows") > HOT_KEY_ROWS).select(*keys)


def join_per_key(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffles and no downstream step relies on its partitioning. An aggregation on
    ``keys`` just before or after the join breaks that, and the hot key ends up in one task. Adding
    a hash of the keys to the join keys gives the join its own partitioning. Spark still broadcasts
    ``lookup`` when its runtime size allows.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def join_hot_keys_in_place(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join materialized tables like :func:`join_per_key`, without shuffling hot-key rows.

    AQE splits a partition based on its compressed size before the join, which misses skew when the
    join fans out. Hot-key rows therefore use a broadcast join against their lookup rows. The
    broadcast stays small, since it takes ``HOT_KEY_ROWS`` rows to make one key hot.
    """
    keys = list(keys)
    hot_keys = broadcast(materialize(find_hot_keys(df, keys)))
    hot_joined = df.join(broadcast(lookup.join(hot_keys, keys, "left_semi")), keys)
    return hot_joined.unionByName(
        join_per_key(df.join(hot_keys, keys, "left_anti"), lookup, keys)
    )


def generate_tiled_pairs(
    df: DataFrame, keys: Sequence[str], member: Column, size: str, tile_size: int = 128
) -> DataFrame:
    """Self-join on ``keys`` to generate pairs of distinct members, as columns ``a`` < ``b``.

    Callers should first filter out rows that cannot match. Column ``size`` is an upper bound on the
    row count of each key. Large groups are split into tiles of about ``tile_size`` members, and
    each pair of tiles gets its own join key, which spreads the work across tasks.
    """
    num_tiles = ceil(col(size) / tile_size)
    tiled = df.select(
        *keys,
        member.alias("a"),
        pmod(xxhash64(member), num_tiles).alias("own"),
        num_tiles.alias("of"),
    )
    tile = col("own")
    left = tiled.select(
        *keys,
        "a",
        tile.alias("low"),
        explode(sequence(tile, col("of") - 1)).alias("high"),
    )
    right = tiled.select(
        *keys,
        col("a").alias("b"),
        explode(sequence(lit(0), tile)).alias("low"),
        tile.alias("high"),
    )
    pairs = left.join(right.hint("merge"), [*keys, "low", "high"]).filter(
        "low < high OR a < b"
    )
    return pairs.select(
        *keys, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
