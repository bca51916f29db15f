"""Rebuild a lost or corrupted warehouse from landed files, without querying the application."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillbook.operators.items import DEFAULT_RULES, ItemRules, build_bill_items
from tillbook.operators.outcome import compute_daily_outcome
from tillbook.plans.expense_etl import sandbox
from tillbook.plans.stages import with_run_timestamp
from tillbook.schemas import BILLS_EXTRACTED, BILLS_ITEMS, OUTCOME_SCHEMA, OUTCOME_DAILY
from tillbook.sources.lake import Run
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import LEGACY_LANDING_TABLE, read_landed, get_table_path
from tillbook.sources.warehouse import Warehouse

# Sort order for deduplicating a bill's landed rows. The legacy layout has only day precision, so
# both timestamps can tie. The content columns then break the tie independently of file order.
_VERSION_ORDER = ("updated_at", "extract_timestamp", "precedence")
_CONTENT_COLUMNS = ("items", "date", "store_id", "total_price", "issuer")


def get_last_known_states(landed_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the latest row per bill across ``landed_dfs``, preferring earlier inputs on ties.

    Uses an aggregation so that duplicates are combined map-side, before the shuffle.
    """
    state = struct(*_VERSION_ORDER, *_CONTENT_COLUMNS)
    ranked_dfs = [
        df.withColumn("precedence", lit(-index)) for index, df in enumerate(landed_dfs)
    ]
    latest_states = (
        reduce(DataFrame.unionByName, ranked_dfs)
        .groupBy("id")
        .agg(F.max(state).alias("state"))
    )
    return latest_states.select("id", "state.*").drop("precedence")


def rebuild_warehouse(
    spark: SparkSession,
    landed_paths: Sequence[str],
    warehouse: Warehouse,
    rules: ItemRules = DEFAULT_RULES,
) -> None:
    """Create or replace the item and outcome tables from the latest landed version of each bill.

    ``landed_paths`` lists one directory per file layout, current layout first; none is modified.
    If a bill's latest version yields no items, there is no fallback to an older one. A bill deleted
    after its last extract reappears, because deletes are never landed.

    All items are materialized before writing to the warehouse, and a failed rebuild is safe to
    rerun. Complete any unfinished nightly run first, or it will append its bills a second time.
    """
    run = Run()
    landed_dfs = [read_landed(spark, path, absent_issuer="") for path in landed_paths]
    items = materialize(
        build_bill_items(
            get_last_known_states(landed_dfs), ["extract_timestamp"], rules
        )
    )
    for table, df in (
        (BILLS_ITEMS, items),
        (OUTCOME_DAILY, compute_daily_outcome(items)),
    ):
        warehouse.replace(
            table, with_run_timestamp(df, table.stamp_column, run.started_at), run.id
        )


def warehouse_rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from current and legacy landed files and return its daily expenses."""
    warehouse, _ = sandbox(spark)
    landed_paths = [
        get_table_path(data_dir, name)
        for name in (BILLS_EXTRACTED.name, LEGACY_LANDING_TABLE)
    ]
    rebuild_warehouse(spark, landed_paths, warehouse)
    return warehouse.read(OUTCOME_DAILY).select(*OUTCOME_SCHEMA.names)
