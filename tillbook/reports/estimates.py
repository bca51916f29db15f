"""Single-pass estimates from fixed-size sketches, for when exact aggregation is too expensive."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import zero_if_null
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.folders import write_parquet_atomic
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table

# Maps each distinct-count metric to its source column.
_DISTINCT_COUNT_COLUMNS = {"bills": "bill_id", "issuers": "issuer", "names": "name"}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# KLL sketches of this size have a rank error below 0.02% with 99% confidence. They are randomized,
# so estimates vary slightly between runs once the row count exceeds the sketch size.
_QUANTILE_SKETCH_SIZE = 2**14
_SPEND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the error in a name's count is below 0.05% of the total row count.
_FREQUENCY_SKETCH_SIZE = 6_000

# Number of intermediate merge groups, so that no single task merges every scan task's sketch.
_MERGE_GROUPS = 256


def build_activity_sketches(items: DataFrame) -> DataFrame:
    """Build one compact row of HLL sketches per update month. Later loads can append their rows."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_PRECISION_BITS
        )

    sketches = [
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    month = truncate_to_month("updated_at").alias("month")
    partial = items.groupBy(month, spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("item_rows"), *sketches
    )
    merged = [hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS]
    return partial.groupBy("month").agg(F.sum("item_rows").alias("item_rows"), *merged)


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bills, issuers and names per month and overall, using only the sketches."""
    estimates = [zero_if_null(F.sum("item_rows")).alias("item_rows")] + [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    monthly_groups = sketches.groupBy(date_format("month", "yyyy-MM").alias("period"))
    overall = sketches.agg(lit("all").alias("period"), *estimates)
    return monthly_groups.agg(*estimates).unionByName(overall)


def estimate_spend_quantiles(items: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of item totals per expense type."""
    partial = items.groupBy("type", spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("item_rows"),
        kll_sketch_agg_double("total", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial.groupBy("type").agg(
        F.sum("item_rows").alias("item_rows"),
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def estimate_quantile(quantile: float) -> Column:
        has_totals = kll_sketch_get_n_double("sketch") > 0
        return when(has_totals, kll_sketch_get_quantile_double("sketch", lit(quantile)))

    estimates = [
        estimate_quantile(quantile).alias(name)
        for name, quantile in _SPEND_QUANTILES.items()
    ]
    return merged.select("type", "item_rows", *estimates)


def estimate_frequent_names(items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the names estimated to account for at least ``min_share`` of all named items.

    The default reports every name above 0.5% and none below 0.4%. Only sketches are shuffled,
    never the long tail of names. They are merged in two stages to avoid a single-task bottleneck.
    """
    partial = (
        items.filter(col("name") != "")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("input_rows"),
            expr(f"approx_top_k_accumulate(name, {_FREQUENCY_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, a task with no input would emit an empty sketch, making Spark fail.
    merged = partial.groupBy(lit("all")).agg(
        F.sum("input_rows").alias("input_rows"),
        expr(f"approx_top_k_combine(sketch, {_FREQUENCY_SKETCH_SIZE})").alias("sketch"),
    )
    # Upper bound on how many names can reach min_share, even if every count is overestimated.
    top_k = math.ceil(2 / min_share)
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "input_rows"
        )
        .toDF("name", "estimated_rows", "input_rows")
        .filter(col("estimated_rows") >= col("input_rows") * min_share)
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of the item table and estimate distinct counts from them."""
    sketches = build_activity_sketches(read_table(spark, data_dir, BILLS_ITEMS))
    return estimate_distinct_activity(
        write_parquet_atomic(sketches, new_scratch_path(spark, "activity"))
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of item totals per expense type, for setting review thresholds."""
    return estimate_spend_quantiles(read_table(spark, data_dir, BILLS_ITEMS))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently purchased products among a very long tail of item names."""
    return estimate_frequent_names(read_table(spark, data_dir, BILLS_ITEMS))
