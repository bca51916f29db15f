"""Reports on recurring monthly expenses and missing payments.

Items are aggregated by month first, so a window partition holds at most one row per calendar month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    months_between,
    sequence,
    when,
)

from tillbook.functions.dates import (
    to_gregorian_month,
    truncate_to_month,
    previous_month_value,
)
from tillbook.functions.money import sum_money, to_wide_cents
from tillbook.operators.loads import get_current_items
from tillbook.operators.outcome import filter_counted_items
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

_SERIES_KEYS = ["store_id", "issuer", "type"]


def find_recurring_payments(
    items: DataFrame, min_months: int = 3, tolerance_percent: int = 10
) -> DataFrame:
    """Find streaks of consecutive months with similar spend per store, issuer and expense type."""
    grouped = filter_counted_items(items).groupBy(
        *_SERIES_KEYS, truncate_to_month("date").alias("month")
    )
    monthly_spend = grouped.agg(sum_money("total").alias("spend"))
    return _find_streaks(monthly_spend, min_months, tolerance_percent).drop(
        "next_paid_month"
    )


def find_missing_payments(
    items: DataFrame, min_months: int = 3, tolerance_percent: int = 10
) -> DataFrame:
    """Find the months with no payment after a streak, provided the store recorded later bills.

    If ``next_paid_month`` is set, a bill was probably not entered; if null, the expense may have
    ended. Only each bill's latest load is used, and Buddhist years are converted to Gregorian.
    """
    month = col("month")
    monthly_spend = materialize(
        filter_counted_items(get_current_items(items))
        .groupBy(*_SERIES_KEYS, to_gregorian_month("date").alias("month"))
        .agg(sum_money("total").alias("spend"), F.max("updated_at").alias("entered_at"))
    )
    valid_months = monthly_spend.filter(month <= truncate_to_month("entered_at"))
    last_active = valid_months.groupBy("store_id").agg(
        F.max(month).alias("active_until")
    )
    streaks = join_per_key(
        _find_streaks(monthly_spend, min_months, tolerance_percent),
        last_active,
        ["store_id"],
    )
    gap_months = (
        months_between(least("next_paid_month", "active_until"), "last_month").cast(
            "int"
        )
        - 1
    )
    return (
        streaks.filter(gap_months > 0)
        .withColumn("months_on", explode(sequence(lit(1), gap_months)))
        .select(
            *_SERIES_KEYS,
            add_months("last_month", "months_on").alias("month"),
            col("months").alias("steady_months"),
            col("mean_spend").alias("expected_spend"),
            "next_paid_month",
        )
    )


def _find_streaks(
    monthly_spend: DataFrame, min_months: int, tolerance_percent: int
) -> DataFrame:
    monthly_spend = monthly_spend.filter("spend > 0").withColumn(
        "cents", to_wide_cents("spend")
    )
    previous_cents = previous_month_value("cents", _SERIES_KEYS)
    continues_streak = (
        F.abs(col("cents") - previous_cents) * 100 <= previous_cents * tolerance_percent
    )
    streak_start = when(continues_streak, lit(None)).otherwise(col("month"))
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month")
    return (
        monthly_spend.withColumns(
            {
                "start": streak_start,
                "next_paid_month": lead("month").over(series_window),
            }
        )
        .withColumn("first_month", F.max("start").over(series_window))
        .groupBy(*_SERIES_KEYS, "first_month")
        .agg(
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            avg("spend").alias("mean_spend"),
            max_by("next_paid_month", "month").alias("next_paid_month"),
        )
        .filter(col("months") >= min_months)
    )


def recurring_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fixed monthly costs such as rent and wages."""
    return find_recurring_payments(read_table(spark, data_dir, BILLS_ITEMS))


def recurring_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months in which a store's fixed cost is missing, with the amount to accrue."""
    return find_missing_payments(read_table(spark, data_dir, BILLS_ITEMS))
