"""Anomaly scoring to prioritize bills for review.

Every signal ranges from 0 to 1. Bills are compared with leave-one-out group statistics, so an
outlier cannot mask itself by shifting the mean. These use sums that Spark can pre-aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    nullif,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.functions.money import zero_if_null
from tillbook.functions.spelling import lower_without_whitespace
from tillbook.operators.bills import is_eligible
from tillbook.operators.items import explode_lines, line_fields
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS, BILLS_EXTRACTED
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# Each weight is the score a bill gets when that signal is 1 and all others are 0.
SIGNAL_WEIGHTS = {
    "unusual_total": 0.9,
    "unusual_price": 0.8,
    "items_mismatch": 0.7,
    "edited": 0.6,
    "rare_issuer": 0.4,
    "new_items": 0.3,
}

# The prior standard deviation of log amounts, and the weight of that prior as a number of
# pseudo-observations.
_PRIOR_DEVIATION = 0.7
_PRIOR_OBSERVATIONS = 4

# The z-score at which a signal reaches 0.5.
_HALF_SIGNAL_DEVIATIONS = 3.0

# A store needs about this many bills before a new issuer or item is a meaningful signal.
_ESTABLISHED_STORE_BILLS = 30


def compute_suspicion_scores(bills: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the ``score`` (0 to 1), ``main_reason`` and all signals for each eligible bill."""
    eligible = bills.filter(is_eligible()).withColumn(
        "store_id", zero_if_null("store_id")
    )
    signals = (
        _compute_header_signals(eligible)
        .join(_compute_item_signals(eligible), "id", "left")
        .join(_compute_edit_signals(eligible, landed), "id", "left")
        .withColumn("new_items", F.col("new_share") * F.col("settled"))
        .fillna(0.0, subset=list(SIGNAL_WEIGHTS))
    )
    weighted = {name: F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items()}
    benign_probability = lit(1.0)
    for signal in weighted.values():
        benign_probability *= 1 - signal
    top_signal = greatest(
        *[
            struct(col.alias("by"), lit(name).alias("name"))
            for name, col in weighted.items()
        ]
    )
    return signals.select(
        "id",
        "store_id",
        F.round(1 - benign_probability, 4).alias("score"),
        when(top_signal["by"] > 0, top_signal["name"]).alias("main_reason"),
        *[F.round(name, 4).alias(name) for name in SIGNAL_WEIGHTS],
    )


def _with_outlier_score(
    df: DataFrame, output_col: str, amount_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add an outlier signal from the log of a positive amount, z-scored against its group peers."""
    log_amount = log(amount_col)
    group_stats = df.groupBy(*keys).agg(
        struct(
            count(log_amount).alias("n"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount**2).alias("squares"),
        ).alias("group")
    )
    peer_count = nullif(F.col("group.n") - 1, lit(0))
    mean = (F.col("group.sum") - log_amount) / peer_count
    sum_sq_dev = F.col("group.squares") - log_amount**2 - peer_count * mean**2
    prior_sum_sq_dev = _PRIOR_OBSERVATIONS * _PRIOR_DEVIATION**2
    variance = (sum_sq_dev + prior_sum_sq_dev) / (peer_count + _PRIOR_OBSERVATIONS)
    z_squared = (log_amount - mean) ** 2 / (variance * (1 + 1 / peer_count))
    signal = 1 - 1 / (1 + (z_squared / _HALF_SIGNAL_DEVIATIONS**2) ** 2)
    return (
        join_per_key(df, group_stats, keys).withColumn(output_col, signal).drop("group")
    )


def _relative_difference(left: Column, right: Column) -> Column:
    ratio = try_divide(F.abs(left - right), greatest(F.abs(left), F.abs(right)))
    return least(zero_if_null(ratio), lit(1.0))


def _compute_header_signals(bills: DataFrame) -> DataFrame:
    supplier = lower_without_whitespace(coalesce("issuer", lit(""))).alias("supplier")
    headers = bills.select("id", "store_id", "total_price", supplier)
    scored = _with_outlier_score(headers, "unusual_total", "total_price", ["store_id"])
    for name, keys in {
        "others": ["store_id"],
        "alike": ["store_id", "supplier"],
    }.items():
        counts = headers.groupBy(*keys).agg((count("*") - 1).alias(name))
        scored = join_per_key(scored, counts, keys)
    history_weight = F.col("others") / (F.col("others") + _ESTABLISHED_STORE_BILLS)
    return scored.withColumns(
        {
            "settled": history_weight,
            "rare_issuer": history_weight / (F.col("alike") + 1),
        }
    )


def _compute_item_signals(bills: DataFrame) -> DataFrame:
    fields = line_fields(F.col("line"))
    lines = materialize(
        explode_lines(bills)
        .filter(~F.col("total_only"))
        .select(
            "id",
            "store_id",
            F.col("price").alias("printed_sum"),
            xxhash64(lower_without_whitespace(fields["name"])).alias("product"),
            when(fields["name"] != "", fields["price"]).alias("price"),
            fields["total"].alias("total"),
        )
    )
    purchases = lines.groupBy("store_id", "product").agg(
        (F.min("id") == F.max("id")).cast("int").alias("is_new")
    )
    scored_lines = _with_outlier_score(lines, "unusual_price", "price", ["product"])
    return (
        join_per_key(scored_lines, purchases, ["store_id", "product"])
        .groupBy("id")
        .agg(
            F.max("unusual_price").alias("unusual_price"),
            avg("is_new").alias("new_share"),
            _relative_difference(F.sum("total"), F.max("printed_sum")).alias(
                "items_mismatch"
            ),
        )
    )


def _compute_edit_signals(bills: DataFrame, landed: DataFrame) -> DataFrame:
    """Score how much a bill's versions differ, discounted by the store's edit rate."""
    columns = ["id", "store_id", "date", "issuer", "total_price"]
    versions = (
        landed.select(*columns)
        .fillna(0, "store_id")
        .unionByName(bills.select(*columns))
    )
    header_hash = xxhash64("store_id", "date", "issuer")
    header_change = when(F.min(header_hash) != F.max(header_hash), 0.5).otherwise(0.0)
    change = greatest(
        header_change, _relative_difference(F.min("total_price"), F.max("total_price"))
    )
    changes = bills.select("id", "store_id").join(
        versions.groupBy("id").agg(change.alias("change")), "id"
    )
    edit_rates = changes.groupBy("store_id").agg(
        (count_if(F.col("change") > 0) / (count("*") + _ESTABLISHED_STORE_BILLS)).alias(
            "edit_rate"
        )
    )
    edit_signal = F.col("change") * (1 - F.col("edit_rate"))
    return join_per_key(changes, edit_rates, ["store_id"]).select(
        "id", edit_signal.alias("edited")
    )


def suspicious_bill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bills by how unusual their issuer, amounts, items and edits are for the store."""
    landed = read_table(spark, data_dir, BILLS_EXTRACTED)
    return compute_suspicion_scores(read_table(spark, data_dir, BILLS), landed)
