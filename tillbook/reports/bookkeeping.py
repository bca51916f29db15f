"""Reports on bill headers: tax and charges, entry delays and store retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, months_between, when

from tillbook.functions.dates import bill_date, truncate_to_month
from tillbook.functions.money import sum_money, zero_if_null
from tillbook.operators.bills import is_eligible
from tillbook.operators.parsing import with_pushdown_barrier
from tillbook.schemas import BILLS, BILLS_EXTRACTED, BILLS_ITEMS
from tillbook.sources.tables import read_table

_HEADER_AMOUNTS = (
    "price",
    "discount_price",
    "service_price",
    "transport_price",
    "vat_price",
    "total_price",
)


def summarize_vat(bills: DataFrame) -> DataFrame:
    """Sum the header amounts and VAT base of eligible, dated bills per store and month."""
    has_vat = col("vat_price") > 0
    return (
        with_pushdown_barrier(
            bills.filter(is_eligible()),
            "month",
            truncate_to_month(bill_date(col("date"))),
        )
        .dropna(subset="month")
        .groupBy(zero_if_null("store_id").alias("store_id"), "month")
        .agg(
            count("*").alias("bills"),
            count_if(has_vat).alias("vat_bills"),
            *[sum_money(name).alias(name) for name in _HEADER_AMOUNTS],
            sum_money(
                when(has_vat, zero_if_null("total_price") - col("vat_price"))
            ).alias("vat_base"),
        )
    )


def compute_entry_delays(bills: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute per-store statistics on the days between a bill's printed date and its upload.

    Exact quantiles are computed from a histogram of delays, so each store's window size depends on
    the number of distinct delays rather than the number of bills.
    """
    delay = col("delay")
    days_to_upload = datediff(col("created_at").cast("date"), bill_date(col("date")))
    histogram = (
        with_pushdown_barrier(
            bills.filter(col("deleted_at").isNull()), "delay", days_to_upload
        )
        .dropna(subset=["store_id", "delay"])
        .groupBy("store_id", "delay")
        .count()
    )

    def count_bills_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def compute_delay_decile(decile: int) -> Column:
        reaches_decile = col("so_far") * 10 >= col("in_all") * decile
        return F.min(when((delay >= 0) & reaches_decile, delay))

    store_window = Window.partitionBy("store_id")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": count_bills_if(delay >= 0).over(store_window.orderBy(delay)),
            "in_all": count_bills_if(delay >= 0).over(store_window),
        }
    )
    return cumulative_counts.groupBy("store_id").agg(
        F.sum("count").alias("bills"),
        count_bills_if(delay < 0).alias("future_dated"),
        count_bills_if(delay > late_after_days).alias("late_bills"),
        compute_delay_decile(5).alias("median_days"),
        compute_delay_decile(9).alias("p90_days"),
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute monthly store retention, with cohorts defined by each store's first active month.

    ``activity`` has a ``store_id`` and an ``updated_at`` for each activity event.
    """
    active_months = (
        activity.filter(col("store_id") != 0)
        .select("store_id", truncate_to_month("updated_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("store_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_stores")
    )
    # Every store in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_stores").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_stores", cohort_size).withColumn(
        "retention", col("active_stores") / col("cohort_stores")
    )


def vat_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly purchase tax, discounts and surcharges per store."""
    return summarize_vat(read_table(spark, data_dir, BILLS))


def bill_entry_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bill entry delays per store, to determine when a day's expenses are complete."""
    return compute_entry_delays(read_table(spark, data_dir, BILLS))


def store_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stores keep recording bills in each month after their first."""
    loaded, landed = (
        read_table(spark, data_dir, table).select("store_id", "updated_at")
        for table in (BILLS_ITEMS, BILLS_EXTRACTED)
    )
    return compute_cohort_retention(loaded.unionByName(landed))
