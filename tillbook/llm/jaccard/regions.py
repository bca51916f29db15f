"""Distributed metric-space join: regions are partitioned by pivots until each fits in one task.

Each recursion level computes the distance from every member of an oversized region to that region's
pivots and assigns the members to Voronoi cells, which become the next level's regions. Only node
ids are materialized between levels. Tasks continue the same recursion in memory.

Pivots cannot split a region whose members all fall within each other's windows, such as a dense
cluster of near-duplicates. It is divided into blocks instead, and each block pair becomes a region.
When only connected components are needed, members that match connected pivots are not compared with
each other, so such a cluster takes a single pass.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tillbook.llm.jaccard import voronoi
from tillbook.operators.skew import join_per_key
from tillbook.sources.scratch import materialize

# Load budget per task. A set's load is its shingle count plus a fixed overhead, which bounds both
# the memory used by the sets and the number of pairs.
TASK_LOAD = 2**19
SET_LOAD = 1024


@dataclass(frozen=True)
class MetricJoin:
    """Similarity self-join over materialized ``sets`` with ``node`` and ``shingles`` columns.

    Its methods take the initial region assignments as ``region``, ``node`` and ``size`` rows.
    """

    sets: DataFrame
    percent: int
    task_load: int = TASK_LOAD

    def all_links(self, members: DataFrame) -> DataFrame:
        """Return the distinct matching node pairs ``a`` < ``b`` with their ``similarity``."""
        percent = self.percent

        def join_region(region: pa.Table) -> pa.Table:
            nodes, a, b, similarity = _join_in_memory(region, percent)
            return pa.table({"a": nodes[a], "b": nodes[b], "similarity": similarity})

        regions, _ = self._small_regions(members, use_anchors=False)
        pairs = regions.groupBy("region").applyInArrow(
            join_region, "a long, b long, similarity double"
        )
        return pairs.distinct()

    def connections(self, members: DataFrame) -> DataFrame:
        """Return a sparse edge list ``a``, ``b`` with the same components as the full join."""
        percent = self.percent

        def join_region(region: pa.Table) -> pa.Table:
            nodes, a, b, _ = _join_in_memory(region, percent)
            roots = nodes[voronoi.label_components(len(nodes), a, b)]
            return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)

        regions, anchor_edges = self._small_regions(members, use_anchors=True)
        region_edges = regions.groupBy("region").applyInArrow(
            join_region, "a long, b long"
        )
        return reduce(DataFrame.union, anchor_edges, region_edges)

    def _small_regions(
        self, members: DataFrame, use_anchors: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split regions to fit a task; return their sets and each level's anchor-member edges."""
        small_regions, anchor_edges = [], []
        for level in count():
            members = materialize(members)
            sizes = members.groupBy("region").agg(
                F.count("*").alias("n"), _num_blocks(self.task_load).alias("blocks")
            )
            sizes = materialize(sizes.filter("n > 1"))
            fits_task = expr("blocks = 1 OR n = 2")
            small_regions.append(
                join_per_key(members, sizes.filter(fits_task), ["region"], "left_semi")
            )
            if sizes.filter(~fits_task).isEmpty():
                break
            oversized = join_per_key(members, sizes.filter(~fits_task), ["region"])
            assignments = materialize(self._placed(oversized, level, use_anchors))
            anchor_edges.append(
                assignments.filter("anchor != node").select("anchor", "node")
            )

            cell_members = assignments.withColumn("cell", explode("cells"))
            splittable = materialize(_select_regions_to_split(cell_members, sizes))
            small_regions.append(
                self._tiled(
                    join_per_key(assignments, splittable, ["region"], "left_anti")
                )
            )
            members = join_per_key(
                cell_members, splittable, ["region"], "left_semi"
            ).select(xxhash64("region", "cell").alias("region"), "node", "size")
        regions = reduce(
            DataFrame.union, [df.select("region", "node") for df in small_regions]
        )
        return self._with_shingles(regions), anchor_edges

    def _with_shingles(self, df: DataFrame) -> DataFrame:
        return join_per_key(df, self.sets.select("node", "shingles"), ["node"])

    def _placed(self, members: DataFrame, level: int, use_anchors: bool) -> DataFrame:
        """Assign each member its ``cells`` and ``anchor``. A region's blocks share their pivots."""
        percent = self.percent
        sample_hash = xxhash64("node", lit(level))
        pivots = (
            members.groupBy(
                "region", "blocks", pmod(sample_hash, lit(voronoi.NUM_PIVOTS))
            )
            .agg(min_by("node", sample_hash).alias("node"))
            .selectExpr("region", "explode(sequence(0, blocks - 1))", "node", "true")
        )
        block_members = members.selectExpr(
            "region",
            "pmod(xxhash64(node), blocks) AS block",
            "node",
            "false AS is_pivot",
        )

        def assign_cells(block: pa.Table) -> pa.Table:
            return _assign_to_cells(block, percent, use_anchors)

        # Materialize so Spark sees how small this is before deciding whether to shuffle all sets.
        blocks = self._with_shingles(materialize(block_members.union(pivots))).groupBy(
            "region", "block"
        )
        return blocks.applyInArrow(
            assign_cells,
            "region long, node long, size long, cells array<long>, anchor long",
        )

    def _tiled(self, assignments: DataFrame) -> DataFrame:
        """Create one region per block pair, skipping pairs that share an anchor."""
        region_window = Window.partitionBy("region")
        keyed_by_anchor = assignments.withColumn("crowd", struct("anchor"))
        block_ranges = (
            keyed_by_anchor.groupBy("region", "crowd")
            .agg(_num_blocks(self.task_load // 2).alias("blocks"))
            .withColumn("end", F.sum("blocks").over(region_window.orderBy("crowd")))
            .withColumn("total", F.sum("blocks").over(region_window))
        )
        tile_id = xxhash64("region", least("own", "other"), greatest("own", "other"))
        other_blocks = "concat(array_remove(sequence(-1, end - blocks - 1), -1), sequence(end, total))"
        return (
            join_per_key(keyed_by_anchor, block_ranges, ["region", "crowd"])
            .selectExpr(
                "*",
                "end - 1 - pmod(xxhash64(node), blocks) AS own",
                f"explode(if(anchor IS NULL, sequence(0, total), {other_blocks})) AS other",
            )
            .filter("other < total")
            .select(tile_id.alias("region"), "node")
        )


def _num_blocks(target_load: int) -> Column:
    """Return the number of blocks needed to hold a group at roughly ``target_load`` per block."""
    return least(ceil(F.sum(col("size") + SET_LOAD) / target_load), F.count("*"))


def _select_regions_to_split(cell_members: DataFrame, sizes: DataFrame) -> DataFrame:
    cell_counts = cell_members.groupBy("region", "cell").count()
    pair_counts = cell_counts.groupBy("region").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    should_split = col("pairs") <= voronoi.MAX_SPLIT_COST_RATIO * F.pow("n", 2)
    return pair_counts.join(sizes, "region").filter(should_split).select("region")


def _extract_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    lists = table["shingles"].combine_chunks()
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()[:-1])
    )


def _join_in_memory(region: pa.Table, percent: int) -> tuple[np.ndarray, ...]:
    """Return the region's sorted nodes, plus each match's two indices into them and similarity."""
    nodes = region["node"].to_numpy()
    sets = _extract_shingle_sets(region)
    order = np.argsort(nodes)
    pair_batches = voronoi.find_similar_pairs([sets[row] for row in order], percent)
    return nodes[order], *map(np.concatenate, zip(*pair_batches))


def _assign_to_cells(block: pa.Table, percent: int, use_anchors: bool) -> pa.Table:
    """Assign cells, anchoring members that match a pivot to the first pivot in its component."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    is_pivot = block["is_pivot"].to_numpy()
    sets = _extract_shingle_sets(block)
    pivots = np.flatnonzero(is_pivot)
    overlaps = voronoi.compute_overlaps(sets, pivots)
    matches = overlaps.linked(percent) & use_anchors
    roots = nodes[
        pivots[voronoi.label_components(len(pivots), *np.nonzero(matches[pivots]))]
    ]
    assignments = {
        "region": block["region"],
        "node": nodes,
        "size": [len(shingle_set) for shingle_set in sets],
        "cells": [
            np.flatnonzero(row) for row in voronoi.cells(overlaps.distances(), percent)
        ],
        "anchor": pa.array(roots[matches.argmax(axis=1)], mask=~matches.any(axis=1)),
    }
    return pa.table(assignments).filter(~is_pivot)
