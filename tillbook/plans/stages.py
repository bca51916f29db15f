"""Stages shared by the ETL jobs.

Each stage writes one Parquet directory and returns the stored data. A stage is skipped if its
output already exists, which lets an interrupted job resume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillbook.functions.dates import timestamp_literal, utc_now
from tillbook.operators.bills import high_water_mark, is_eligible
from tillbook.operators.items import DEFAULT_RULES, ItemRules, build_bill_items
from tillbook.operators.outcome import compute_daily_outcome
from tillbook.schemas import BILLS, BILLS_EXTRACTED, BILLS_ITEMS, OUTCOME_DAILY
from tillbook.sources.application import Application, FrameApplication
from tillbook.sources.folders import write_parquet_if_absent
from tillbook.sources.lake import LANDING, Lake, Run
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import (
    LEGACY_LANDING_TABLE,
    read_with_merged_schema,
    read_landed,
    read_table,
    repartition_for_parallelism,
    get_table_path,
)


def with_run_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add the run timestamp as a literal, so it is identical across rows and task retries."""
    return df.withColumn(column, timestamp_literal(timestamp or utc_now()))


def run_extract_stage(
    application: Application,
    watermark: datetime,
    lake: Lake,
    run: Run,
    timestamp_column: str = "extract_timestamp",
) -> DataFrame:
    """Write the raw bills changed after ``watermark`` to this run's own landing directory."""
    bills = with_run_timestamp(
        application.changed_bills(watermark), timestamp_column, run.started_at
    )
    return write_parquet_if_absent(bills, lake.folder(LANDING, run))


def run_item_stage(
    spark: SparkSession,
    landed_path: str,
    items_path: str,
    rules: ItemRules = DEFAULT_RULES,
) -> DataFrame:
    """Explode landed bills of any layout into item rows."""
    landed_bills = repartition_for_parallelism(
        read_landed(spark, landed_path, absent_issuer="")
    )
    items = build_bill_items(landed_bills, ["extract_timestamp"], rules)
    return write_parquet_if_absent(
        with_run_timestamp(items, BILLS_ITEMS.stamp_column), items_path
    )


def run_outcome_stage(
    spark: SparkSession, items_path: str, outcome_path: str
) -> DataFrame:
    """Aggregate item files into daily expenses per store."""
    outcome = compute_daily_outcome(read_with_merged_schema(spark, items_path))
    return write_parquet_if_absent(
        with_run_timestamp(outcome, OUTCOME_DAILY.stamp_column), outcome_path
    )


def count_pending_bills(bills: DataFrame, watermark: datetime) -> DataFrame:
    """Return one row with ``watermark`` and the counts of eligible bills updated after and at it.

    Incremental runs skip bills updated exactly at the high-water mark.
    """
    watermark_lit = timestamp_literal(watermark)
    updated_at = col("updated_at")
    return bills.filter(is_eligible() & (updated_at >= watermark_lit)).agg(
        watermark_lit.alias("high_water_mark"),
        count_if(updated_at > watermark_lit).alias("pending_bills"),
        count_if(updated_at == watermark_lit).alias("tied_bills"),
    )


def warehouse_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark and pending bill count for the next incremental run."""
    watermark = high_water_mark(read_table(spark, data_dir, BILLS_ITEMS))
    return count_pending_bills(read_table(spark, data_dir, BILLS), watermark)


def bills_extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eligible bills changed since the last load to the landing zone."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    application = FrameApplication(read_table(spark, data_dir, BILLS))
    watermark = high_water_mark(read_table(spark, data_dir, BILLS_ITEMS))
    return run_extract_stage(application, watermark, lake, lake.due_run()).drop(
        "extract_timestamp"
    )


def _build_landed_items(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    items = run_item_stage(
        spark, get_table_path(data_dir, table_name), new_scratch_path(spark, "items")
    )
    return items.drop(BILLS_ITEMS.stamp_column)


def bill_items_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform landed bills into typed item rows with defaults and expense types."""
    return _build_landed_items(spark, data_dir, BILLS_EXTRACTED.name)


def legacy_items_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform landed bills in the legacy layout, which has no issuer column, into item rows."""
    return _build_landed_items(spark, data_dir, LEGACY_LANDING_TABLE)


def outcome_daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full item table into daily expenses per store, pivoted by expense type."""
    items_path = get_table_path(data_dir, BILLS_ITEMS.name)
    outcome = run_outcome_stage(spark, items_path, new_scratch_path(spark, "outcome"))
    return outcome.drop(OUTCOME_DAILY.stamp_column)
