"""Connected components, for grouping transitively linked records."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillbook.operators.skew import join_per_key
from tillbook.sources.scratch import materialize


def build_edges_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node`` values that share a ``key``.

    Each node links only to its key's minimum node, so n nodes give n - 1 edges plus a self-loop.
    The keys are never broadcast. They often come from an ``explode``, whose output Spark
    underestimates as being the size of its input.
    """
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.count("*").alias("nodes")
    )
    edges = join_per_key(node_keys, hubs.filter("nodes > 1").hint("merge"), ["key"])
    return edges.select("a", col("node").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Each iteration assigns random priorities and merges each node into the highest-priority node
    within two hops. This collapses stars in one step and shortens paths by a constant factor, so
    the iteration count is logarithmic in component size (local contraction; Łącki, Mirrokni
    and Włodarczyk, 2018). Each iteration is materialized to the shared scratch directory.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_best_within_two_hops(edges, seed)))
        edges = _deduplicate_edges(
            _merged(_merged(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = _merged(mappings.pop(), "component", components)
    return components.select("node", "component")


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return _merged(
        df.withColumn("component", col("node")),
        "component",
        connected_components(edges),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct())


def _find_best_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("component")
    )
    representative = min_by("component", xxhash64("component", lit(seed))).alias(
        "component"
    )
    one_hop_mapping = neighbours.groupBy("node").agg(representative)
    return (
        _merged(neighbours, "component", one_hop_mapping)
        .groupBy("node")
        .agg(representative)
    )


def _merged(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``mapping``, if it has one."""
    targets = mapping.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    joined = join_per_key(df, targets, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_target", node_col)).drop("_target")
