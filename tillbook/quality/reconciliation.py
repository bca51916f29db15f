"""Reconciliation between the source application and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.dates import bill_date, has_date_text, timestamp_literal
from tillbook.functions.money import sum_money, zero_if_null
from tillbook.operators.bills import (
    INITIAL_WATERMARK,
    UNKNOWN_ISSUER,
    high_water_mark,
    is_eligible,
)
from tillbook.operators.loads import summarize_loaded_bills
from tillbook.schemas import BILLS, BILLS_ITEMS
from tillbook.sources.tables import read_table


def build_extract_funnel(bills: DataFrame, watermark: datetime) -> DataFrame:
    """Count and total bills per store by the first filter that excludes them from the next run."""
    updated_at = col("updated_at")
    raw_date = col("date")
    not_after_watermark = (updated_at <= timestamp_literal(watermark)) & lit(
        watermark != INITIAL_WATERMARK
    )
    stage = (
        when(~col("is_analyzed").eqNullSafe(1), "not_analyzed")
        .when(col("bill_path").isNull(), "no_path")
        .when(col("deleted_at").isNotNull(), "deleted")
        .when(updated_at.isNull(), "no_update_time")
        .when(not_after_watermark, "not_after_mark")
        .when(~has_date_text(raw_date), "date_missing")
        .when(bill_date(raw_date).isNull(), "date_unreadable")
        .when(col("issuer").isNull() | (col("issuer") == UNKNOWN_ISSUER), "no_issuer")
        .otherwise("passed")
    )
    return bills.groupBy(
        zero_if_null("store_id").alias("store_id"), stage.alias("stage")
    ).agg(count("*").alias("bills"), sum_money("total_price").alias("total_price"))


def reconcile(bills: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per bill in either the source or the warehouse, with its sync status."""
    source = bills.select(
        "id",
        col("updated_at").alias("source_updated_at"),
        (is_eligible() & col("updated_at").isNotNull()).alias("eligible"),
    )
    source_updated_at = col("source_updated_at")
    loaded_updated_at = col("loaded_updated_at")
    eligible = col("eligible")
    status = (
        when(eligible.isNull(), "warehouse_only")
        .when(~eligible & loaded_updated_at.isNotNull(), "withdrawn")
        .when(~eligible, "not_eligible")
        .when(loaded_updated_at.isNull(), "not_loaded")
        .when(source_updated_at > loaded_updated_at, "outdated")
        .when(source_updated_at < loaded_updated_at, "ahead")
        .otherwise("in_sync")
    )
    return source.join(summarize_loaded_bills(items), "id", "full").select(
        col("id").alias("bill_id"),
        source_updated_at,
        loaded_updated_at,
        zero_if_null("loaded_rows").alias("loaded_rows"),
        status.alias("status"),
    )


def bills_extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which filters exclude each store's bills from the next run's daily expenses."""
    watermark = high_water_mark(read_table(spark, data_dir, BILLS_ITEMS))
    return build_extract_funnel(read_table(spark, data_dir, BILLS), watermark)


def source_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare application and warehouse to find missing, outdated and withdrawn bills."""
    return reconcile(
        read_table(spark, data_dir, BILLS), read_table(spark, data_dir, BILLS_ITEMS)
    )
