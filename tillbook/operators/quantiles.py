"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tillbook.operators.ordered import sum_before, sum_over_group, with_running
from tillbook.sources.scratch import materialize


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    min_count: int = 1,
) -> DataFrame:
    """Compute linearly interpolated quantiles for each group with at least ``min_count`` values.

    Results match Spark's ``percentile``, which holds all distinct values of a group in one task.
    This implementation counts and ranks them across tasks instead. Null values are ignored.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked = with_running(
        materialize(histogram),
        keys,
        [value_col],
        copies_before=sum_before("copies"),
        copies_all=sum_over_group("copies"),
    )
    first_position = col("copies_before")
    last_position = first_position + col("copies") - 1

    def value_at(position: Column) -> Column:
        return F.max(
            when(position.between(first_position, last_position), col(value_col))
        )

    def quantile(probability: float) -> Column:
        position = (col("copies_all") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    groups = ranked.filter(col("copies_all") >= min_count).groupBy(*keys)
    return groups.agg(*[quantile(p).alias(name) for name, p in probabilities.items()])
