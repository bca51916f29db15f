"""Record-keeping ETL: land a raw copy of changed bills and load their items with string dates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.items import DEFAULT_RULES, ItemRules, record_items
from tillbook.plans.expense_etl import sandbox
from tillbook.plans.stages import run_extract_stage, with_run_timestamp
from tillbook.schemas import (
    BILLS,
    BILLS_ITEMS,
    ITEM_SCHEMA,
    RECORD_ITEMS,
    WarehouseTable,
)
from tillbook.sources.application import Application, FrameApplication
from tillbook.sources.folders import exists
from tillbook.sources.lake import LANDING, Lake, Run
from tillbook.sources.tables import (
    read_with_merged_schema,
    read_table,
    repartition_for_parallelism,
)
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXTRACTED_AT = "extracted_timestamp"


def run_record_items_etl(
    application: Application,
    warehouse: Warehouse,
    lake: Lake,
    rules: ItemRules = DEFAULT_RULES,
    watermark_table: WarehouseTable = BILLS_ITEMS,
    watermark_warehouse: Warehouse | None = None,
) -> Run:
    """Append the items of changed bills to ``record_items``, or resume an interrupted run.

    By default this job uses the main job's high-water mark, so run it once just before each main
    run. Set ``watermark_warehouse`` if the main job uses a different warehouse. With ``RECORD_ITEMS``
    as ``watermark_table``, it tracks its own high-water mark and can run on any schedule.
    """
    run = lake.due_run()
    landed_path = lake.folder(LANDING, run)
    if not exists(lake.spark, landed_path):
        watermark = (watermark_warehouse or warehouse).high_water_mark(watermark_table)
        run_extract_stage(application, watermark, lake, run, _EXTRACTED_AT)
    items = record_items(
        repartition_for_parallelism(read_with_merged_schema(lake.spark, landed_path)),
        [_EXTRACTED_AT],
        rules,
    )
    items = with_run_timestamp(items, RECORD_ITEMS.stamp_column, run.started_at)
    warehouse.append(RECORD_ITEMS, items, run.id)
    lake.finish(run)
    log.info("run %s: %s is loaded", run.id, RECORD_ITEMS.name)
    return run


def record_items_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the record-keeping job on a copy of the warehouse and return the appended items."""
    warehouse, lake = sandbox(spark, data_dir)
    run_record_items_etl(
        FrameApplication(read_table(spark, data_dir, BILLS)), warehouse, lake
    )
    return warehouse.read(RECORD_ITEMS).select(*ITEM_SCHEMA.names)
