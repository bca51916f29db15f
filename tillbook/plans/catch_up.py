"""Catch-up load for bills skipped by the strict watermark comparison."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import timestamp_literal
from tillbook.operators.bills import INITIAL_WATERMARK, is_eligible
from tillbook.operators.items import DEFAULT_RULES, ItemRules
from tillbook.operators.loads import filter_newer_than_loaded
from tillbook.plans.expense_etl import run_expense_etl, sandbox
from tillbook.schemas import BILLS, BILLS_ITEMS, ITEM_SCHEMA
from tillbook.sources.application import FrameApplication
from tillbook.sources.folders import read_parquet
from tillbook.sources.lake import Lake
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def find_missed_bills(
    bills: DataFrame, items: DataFrame, watermark: datetime
) -> DataFrame:
    """Return eligible bills at or before ``watermark`` whose latest update was never loaded.

    They were committed late or tied with the watermark, so no incremental run will pick them up.
    """
    if watermark == INITIAL_WATERMARK:
        return bills.limit(0)
    candidates = bills.filter(
        is_eligible() & (col("updated_at") <= timestamp_literal(watermark))
    )
    # Find the few missed ids from just two columns to avoid shuffling the item text.
    missed = materialize(
        filter_newer_than_loaded(candidates.select("id", "updated_at"), items)
    )
    return candidates.join(missed, "id", "left_semi")


@dataclass(frozen=True)
class _MissedBillsSource(FrameApplication):
    """Source that returns the bills the watermark skipped instead of those changed after it."""

    warehouse: Warehouse

    def changed_bills(self, watermark: datetime) -> DataFrame:
        return find_missed_bills(
            self.all_bills(), self.warehouse.read(BILLS_ITEMS), watermark
        )


def catch_up(
    bills: DataFrame, warehouse: Warehouse, lake: Lake, rules: ItemRules = DEFAULT_RULES
) -> DataFrame:
    """Run the expense ETL on all missed bills and return their items; the watermark is unchanged.

    Reusing the main job means their daily expenses are appended too, and an interrupted catch-up
    can be rerun. Requires a dedicated ``lake``.
    """
    run = run_expense_etl(_MissedBillsSource(bills, warehouse), warehouse, lake, rules)
    return read_parquet(
        lake.spark, BILLS_ITEMS.schema, lake.folder(BILLS_ITEMS.name, run)
    )


def missed_bills_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bills the watermark skipped into a copy of the warehouse and return their items."""
    recovered_items = catch_up(
        read_table(spark, data_dir, BILLS), *sandbox(spark, data_dir)
    )
    return recovered_items.select(*ITEM_SCHEMA.names)
