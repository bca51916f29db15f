"""Audit load history and measure how appended bill edits distort reported totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import to_money, sum_money, zero_if_null
from tillbook.operators.loads import LOAD_ORDER, load_version, with_superseded
from tillbook.operators.ordered import max_before, with_running
from tillbook.operators.outcome import OUTCOME_KEY, filter_counted_items
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# An accounting month closes at the start of this day of the following month.
CLOSING_DAY = 10

_RUN_COLUMN = BILLS_ITEMS.stamp_column


def summarize_runs(items: DataFrame) -> DataFrame:
    """Return each run's row counts, new, edited and reloaded bill counts, and final high-water mark."""
    updated_at = col("updated_at")
    prior_max_updated_at = col("known_until")
    bill_loads = items.groupBy("bill_id", _RUN_COLUMN).agg(
        count("*").alias("item_rows"),
        count_if(col("date").isNull()).alias("undated_rows"),
        F.max(updated_at).alias("updated_at"),
    )
    run_stats = (
        with_running(
            materialize(bill_loads),
            ["bill_id"],
            [_RUN_COLUMN],
            known_until=max_before(updated_at),
        )
        .groupBy(_RUN_COLUMN)
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum("undated_rows").alias("undated_rows"),
            count_if(prior_max_updated_at.isNull()).alias("new_bills"),
            count_if(updated_at > prior_max_updated_at).alias("edited_bills"),
            count_if(updated_at <= prior_max_updated_at).alias("reloaded_bills"),
            F.max(updated_at).alias("mark_after"),
        )
    )
    run_history = with_running(
        run_stats,
        [],
        [_RUN_COLUMN],
        mark_before=max_before("mark_after"),
        previous_run=max_before(_RUN_COLUMN),
    )
    watermark_after = greatest("mark_before", "mark_after")
    return run_history.withColumn("mark_after", watermark_after).drop("mark_before")


def find_overcounts(items: DataFrame) -> DataFrame:
    """Return store-days whose totals include superseded bill loads, with the overcounted amount."""
    spend = (
        filter_counted_items(items)
        .groupBy("bill_id", *LOAD_ORDER, *OUTCOME_KEY)
        .agg(count("*").alias("item_rows"), F.sum("total").alias("total"))
    )
    is_superseded = col("superseded")
    total = col("total")
    return (
        with_superseded(spend, items)
        .groupBy(*OUTCOME_KEY)
        .agg(
            F.sum(when(is_superseded, col("item_rows"))).alias("superseded_rows"),
            count_distinct(when(is_superseded, col("bill_id"))).alias(
                "superseded_bills"
            ),
            sum_money(when(is_superseded, total)).alias("overcount"),
            sum_money(total).alias("reported_total"),
            sum_money(when(~is_superseded, total)).alias("current_total"),
        )
        .filter(col("superseded_bills") > 0)
    )


def compute_restatements(items: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Compare each store's monthly spend as of the month's close with its current value."""
    spend = (
        filter_counted_items(items)
        .groupBy(
            "bill_id", *LOAD_ORDER, "store_id", truncate_to_month("date").alias("month")
        )
        .agg(F.sum("total").alias("total"))
    )
    is_latest_at_close = load_version() == col("latest_at_close")
    is_latest = load_version() == col("latest")
    closed_total = zero_if_null(F.sum(when(is_latest_at_close, col("total"))))
    final_total = zero_if_null(F.sum(when(is_latest, col("total"))))
    return (
        join_per_key(
            spend, _get_latest_loads_by_month(items, closing_day), ["bill_id", "month"]
        )
        .filter(is_latest_at_close | is_latest)
        .groupBy("store_id", "month")
        .agg(
            to_money(closed_total).alias("closed_total"),
            to_money(final_total).alias("final_total"),
            to_money(final_total - closed_total).alias("restated"),
        )
    )


def _get_latest_loads_by_month(items: DataFrame, closing_day: int) -> DataFrame:
    """For each bill and month, return the latest load as of the close and the latest load overall.

    A load takes effect from the first month that closes after it, so a running maximum over each
    bill's months avoids joining every month to every load.
    """
    first_open_month = truncate_to_month(
        date_sub(col(_RUN_COLUMN).cast("date"), closing_day - 1)
    )
    month_entries = array(
        struct(first_open_month.alias("month"), load_version().alias("load")),
        struct(truncate_to_month("date").alias("month"), lit(None).alias("load")),
    )
    bill_months = items.select("bill_id", inline(month_entries)).groupBy(
        "bill_id", "month"
    )
    bill_window = Window.partitionBy("bill_id")
    return bill_months.agg(F.max("load").alias("load")).select(
        "bill_id",
        "month",
        F.max("load").over(bill_window.orderBy("month")).alias("latest_at_close"),
        F.max("load").over(bill_window).alias("latest"),
    )


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past load of the item table."""
    return summarize_runs(read_table(spark, data_dir, BILLS_ITEMS))


def outcome_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily expenses are overstated by edited or reloaded bills."""
    return find_overcounts(read_table(spark, data_dir, BILLS_ITEMS))


def outcome_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving bills and edits changed each store's monthly spend after the close."""
    return compute_restatements(read_table(spark, data_dir, BILLS_ITEMS))
