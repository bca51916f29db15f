"""Running aggregates over ordered groups of any size.

A window processes each group in a single task, which works for most groups. Groups with hot keys
are range-partitioned into blocks instead. Each block is windowed independently, then combined with
the other blocks' partial aggregates from a summary with one row per block.

Keys must not be null, and the sort order must have no ties within a group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillbook.functions.money import zero_if_null
from tillbook.operators.skew import find_hot_keys, join_per_key
from tillbook.sources.scratch import materialize

Order = Sequence[Column | str]

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over each row's preceding rows, or over its whole group.

    ``combine`` merges the partial aggregate of the other blocks with that of the current block.
    """

    function: Callable[[Column | str], Column]
    value: Column | str
    combine: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(self, value: Column | str, keys: Sequence[str], order_by: Order) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.function(value).over(frame)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows. The result is zero for the first row."""
    return RunningAggregate(
        F.sum, value, lambda offset, local: zero_if_null(offset) + zero_if_null(local)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over preceding rows. A struct led by the sort key gives the previous row."""
    return RunningAggregate(F.max, value, greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum over preceding rows."""
    return RunningAggregate(F.min, value, least)


def sum_over_group(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all rows of the group."""
    return RunningAggregate(F.sum, value, coalesce, Window.unboundedFollowing)


@dataclass(frozen=True)
class Groups:
    """Groups that each fit in a single task. Consecutive transformations share one shuffle."""

    keys: Sequence[str]

    def with_running(
        self, df: DataFrame, order_by: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add each of ``aggregates`` as a new column."""
        return df.withColumns(
            {
                name: agg.combine(lit(None), agg.over(agg.value, self.keys, order_by))
                for name, agg in aggregates.items()
            }
        )


class SplitGroups(Groups):
    """Groups range-partitioned into evenly sized blocks, regardless of value distribution.

    Spark determines the partition boundaries by sampling, so the blocks are materialized once to
    keep them consistent across downstream steps and retries.
    """

    def with_running(
        self, df: DataFrame, order_by: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        block_keys = [*self.keys, _BLOCK_COLUMN]
        partitioned = df.repartitionByRange(*self.keys, *order_by)
        blocks = materialize(
            partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())
        )
        summary = blocks.groupBy(*block_keys).agg(
            *[agg.function(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        cross_block_aggs = summary.withColumns(
            {
                name: agg.over(name, self.keys, [_BLOCK_COLUMN])
                for name, agg in aggregates.items()
            }
        )
        combined = {
            name: agg.combine(col(name), agg.over(agg.value, block_keys, order_by))
            for name, agg in aggregates.items()
        }
        return (
            blocks.join(cross_block_aggs, block_keys)
            .withColumns(combined)
            .select(*df.columns, *aggregates)
        )


def apply_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to regular and hot-key groups, splitting only the latter.

    Detecting hot keys takes an extra scan, so materialize ``df`` first if it is costly to compute.
    """
    if not keys:
        return transform(df, SplitGroups(keys))
    hot_keys = materialize(find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return transform(df, Groups(keys))
    regular_result = transform(
        join_per_key(df, hot_keys, keys, "left_anti"), Groups(keys)
    )
    hot_result = transform(
        join_per_key(df, hot_keys, keys, "left_semi"), SplitGroups(keys)
    )
    return regular_result.unionByName(hot_result)


def with_running(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add each of ``aggregates`` as a new column; without ``keys`` all rows are one group."""
    result = apply_over_groups(
        df,
        keys,
        lambda subset, groups: groups.with_running(subset, order_by, **aggregates),
    )
    return result.select(*df.columns, *aggregates)
