"""Incremental merges and backfills that maintain one outcome row per store and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from tillbook.operators.bills import filter_changed_since, high_water_mark, is_eligible
from tillbook.operators.items import DEFAULT_RULES, ItemRules, build_bill_items
from tillbook.operators.outcome import (
    OUTCOME_KEY,
    round_outcome_sums,
    filter_counted_items,
    compute_daily_outcome,
    sum_by_type,
)
from tillbook.operators.skew import join_per_key
from tillbook.plans.item_upkeep import find_bills_to_upsert, replace_items
from tillbook.schemas import BILLS, BILLS_ITEMS, OUTCOME_SCHEMA, OUTCOME_DAILY
from tillbook.sources.keyed_table import KeyedTable, partition_by_month
from tillbook.sources.lake import Run
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import read_table


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return an outcome table keyed by store and day and partitioned by month."""
    return KeyedTable(
        spark, path, OUTCOME_SCHEMA, OUTCOME_KEY, partition_by_month("date")
    )


def merge_landed_bills(
    target_table: KeyedTable,
    items_table: KeyedTable,
    landed_bills: DataFrame,
    rules: ItemRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the nightly merge of ``landed_bills`` into the outcome and item tables.

    The item table is updated last, so an interrupted merge can be completed by rerunning it with
    the same bills. Returns the result of :func:`merge_changed_bills`.
    """
    changed_bills = find_bills_to_upsert(items_table, landed_bills)
    changes = merge_changed_bills(
        target_table, items_table.read(), changed_bills, rules
    )
    replace_items(items_table, changed_bills, rules)
    return changes


def merge_changed_bills(
    target_table: KeyedTable,
    items: DataFrame,
    changed_bills: DataFrame,
    rules: ItemRules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the previous amounts of ``changed_bills`` in the outcome table with the current ones.

    ``items`` must be the rows the table currently aggregates. Only store-days containing the old
    or new version of a changed bill are recomputed. They are aggregated from scratch, so the merge
    is idempotent and errors do not accumulate. Returns the affected keys with their ``change``:
    inserted, updated or deleted.
    """
    required_columns = ["bill_id", *OUTCOME_KEY, "type", "total"]
    counted_items = filter_counted_items(items).select(required_columns)
    changed_ids = materialize(changed_bills.select(col("id").alias("bill_id")))
    added_items = materialize(
        filter_counted_items(build_bill_items(changed_bills, rules=rules)).select(
            required_columns
        )
    )
    removed_items = join_per_key(counted_items, changed_ids, ["bill_id"], "left_semi")
    affected_keys = materialize(
        removed_items.unionByName(added_items).select(*OUTCOME_KEY).distinct()
    )
    existing_items = join_per_key(
        join_per_key(counted_items, affected_keys, OUTCOME_KEY, "left_semi"),
        changed_ids.withColumn("fate", lit("taken_out")),
        ["bill_id"],
        "left",
    ).fillna({"fate": "stays"})
    added_items = added_items.withColumn("fate", lit("added"))
    merge_action = col("fate")
    spend = when(merge_action == "taken_out", 0.0).otherwise(col("total"))
    change_type = (
        when(bool_and(merge_action == "added"), "inserted")
        .when(bool_and(merge_action == "taken_out"), "deleted")
        .when(bool_or(merge_action != "stays"), "updated")
    )
    merged_items = existing_items.unionByName(added_items).withColumn("total", spend)
    daily_totals = sum_by_type(merged_items, OUTCOME_KEY, change_type.alias("change"))
    changes = materialize(round_outcome_sums(daily_totals.dropna(subset="change")))
    is_deleted = col("change") == "deleted"
    target_table.replace(
        changes.filter(~is_deleted), Run().id, clear=changes.filter(is_deleted)
    )
    return changes.select(*OUTCOME_KEY, "change")


def backfill(
    target_table: KeyedTable,
    bills: DataFrame,
    first_day: date,
    last_day: date,
    rules: ItemRules = DEFAULT_RULES,
) -> None:
    """Recompute all outcome rows in an inclusive date range from the application's ``bills``.

    Bills outside the range are filtered out before their items are parsed, and no existing file
    is rewritten.
    """
    in_period = col("date").between(first_day, last_day)
    daily_totals = compute_daily_outcome(
        build_bill_items(bills.filter(is_eligible()), rules=rules).filter(in_period)
    )
    target_table.replace(
        daily_totals, Run().id, clear=target_table.read().filter(in_period)
    )


def _create_outcome_table(items: DataFrame) -> KeyedTable:
    spark = items.sparkSession
    target_table = outcome_table(spark, new_scratch_path(spark, OUTCOME_DAILY.name))
    target_table.overwrite(compute_daily_outcome(items))
    return target_table


def outcome_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and edited bills into the outcome table and return each row with its change type."""
    items = read_table(spark, data_dir, BILLS_ITEMS)
    changed_bills = filter_changed_since(
        read_table(spark, data_dir, BILLS), high_water_mark(items)
    )
    target_table = _create_outcome_table(items)
    changes = merge_changed_bills(target_table, items, changed_bills)
    return (
        target_table.read()
        .join(changes, [*OUTCOME_KEY], "left")
        .fillna({"change": "kept"})
    )


def outcome_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 5, 1),
    last_day: date = date(2021, 6, 30),
) -> DataFrame:
    """Backfill a date range of the outcome table from the application's bills."""
    target_table = _create_outcome_table(read_table(spark, data_dir, BILLS_ITEMS))
    backfill(target_table, read_table(spark, data_dir, BILLS), first_day, last_day)
    return target_table.read()
