"""Maintenance jobs that apply bill updates and deletes to the otherwise append-only item table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.dates import timestamp_literal
from tillbook.operators.bills import get_latest_landed
from tillbook.operators.items import (
    ITEM_INPUT_COLUMNS,
    DEFAULT_RULES,
    ItemRules,
    build_bill_items,
)
from tillbook.operators.loads import get_current_items, filter_newer_than_loaded
from tillbook.operators.outcome import OUTCOME_SUM_COLUMNS, compute_daily_outcome
from tillbook.operators.skew import join_per_key
from tillbook.plans.stages import with_run_timestamp
from tillbook.schemas import BILLS, BILLS_EXTRACTED, BILLS_ITEMS, ITEM_SCHEMA
from tillbook.sources.folders import (
    create_empty_df,
    write_parquet_atomic,
    write_parquet_if_absent,
)
from tillbook.sources.keyed_table import KeyedTable, partition_by_id_range
from tillbook.sources.lake import Run
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import read_table


def item_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Open an item table keyed by ``bill_id``, seeding it with ``initial`` if it is new."""
    table = KeyedTable(
        spark, path, BILLS_ITEMS.schema, ["bill_id"], partition_by_id_range("bill_id")
    )
    if initial is not None and table.is_new():
        table.overwrite(initial)
    return table


def find_bills_to_upsert(table: KeyedTable, landed: DataFrame) -> DataFrame:
    """Return the latest landed row of each bill that is missing or stale in the table."""
    latest_bills = get_latest_landed(
        landed.select(*ITEM_INPUT_COLUMNS, "extract_timestamp")
    )
    # Older rows cannot supersede a landed bill, so filter them out to let the scan skip old files.
    min_updated_at = landed.agg(F.min("updated_at")).first()[0] or datetime.max
    recent_items = table.read().filter(
        col("updated_at") >= timestamp_literal(min_updated_at)
    )
    return materialize(filter_newer_than_loaded(latest_bills, recent_items))


def replace_items(
    table: KeyedTable, bills: DataFrame, rules: ItemRules = DEFAULT_RULES
) -> None:
    """Atomically replace the items of the landed ``bills``, which must have one row per id."""
    run = Run()
    items = build_bill_items(bills, ["extract_timestamp"], rules)
    items = with_run_timestamp(items, BILLS_ITEMS.stamp_column, run.started_at)
    table.replace(items, run.id, clear=bills.select(col("id").alias("bill_id")))


def upsert_bills(
    table: KeyedTable, landed: DataFrame, rules: ItemRules = DEFAULT_RULES
) -> None:
    """Upsert the items of every landed bill that is missing or stale in the table.

    A bill whose latest version yields no items is deleted. All changes are applied atomically.
    """
    replace_items(table, find_bills_to_upsert(table, landed), rules)


def purge_deleted_bills(
    table: KeyedTable, bills: DataFrame, corrections_path: str
) -> DataFrame:
    """Remove soft-deleted bills and write the negative outcome rows that reverse their spend.

    The removed rows are staged first and everything else is derived from them, so an interrupted
    purge can be rerun with the same ``corrections_path``.
    """
    # Materialize so Spark knows this side is small before deciding whether to shuffle the items.
    deleted_ids = materialize(
        bills.dropna(subset="deleted_at").select(col("id").alias("bill_id"))
    )
    removed_items = write_parquet_if_absent(
        join_per_key(table.read(), deleted_ids, ["bill_id"], "left_semi"),
        f"{corrections_path}/items",
    )
    reversals = compute_daily_outcome(removed_items).withColumns(
        {name: 0 - col(name) for name in OUTCOME_SUM_COLUMNS}
    )
    corrections = write_parquet_if_absent(reversals, f"{corrections_path}/outcome")
    removed_bill_ids = removed_items.select("bill_id").distinct()
    table.replace(
        create_empty_df(table.spark, table.schema), Run().id, clear=removed_bill_ids
    )
    return corrections


def _copy_item_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    items = read_table(spark, data_dir, BILLS_ITEMS)
    return item_table(spark, new_scratch_path(spark, BILLS_ITEMS.name), items)


def bills_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed bills into a copy of the item table, replacing edited bills' items."""
    table = _copy_item_table(spark, data_dir)
    upsert_bills(table, read_table(spark, data_dir, BILLS_EXTRACTED))
    return table.read().select(*ITEM_SCHEMA.names)


def bills_items_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item table with only the latest load of each bill."""
    items = read_table(spark, data_dir, BILLS_ITEMS)
    return write_parquet_atomic(
        get_current_items(items), new_scratch_path(spark, BILLS_ITEMS.name)
    )


def deleted_bills_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge soft-deleted bills from a copy of the item table and return the correction rows."""
    table = _copy_item_table(spark, data_dir)
    bills = read_table(spark, data_dir, BILLS)
    corrections = purge_deleted_bills(
        table, bills, new_scratch_path(spark, "corrections")
    )
    table.compact()
    return corrections
