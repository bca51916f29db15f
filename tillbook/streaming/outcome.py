"""Streaming jobs that aggregate landed bills into daily expenses per store."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DateType, LongType, TimestampNTZType

from tillbook.functions.money import sum_money
from tillbook.operators.bills import filter_newer_than_stored, get_latest_landed
from tillbook.operators.items import ITEM_INPUT_COLUMNS, ItemRules, build_bill_items
from tillbook.operators.outcome import (
    OUTCOME_KEY,
    OUTCOME_SUM_COLUMNS,
    filter_counted_items,
    compute_daily_outcome,
    sum_by_type,
)
from tillbook.plans.outcome_upkeep import outcome_table
from tillbook.schemas import BILLS_EXTRACTED, OUTCOME_SCHEMA, build_schema
from tillbook.sources.keyed_table import (
    KeyedTable,
    partition_by_id_range,
    partition_by_month,
)
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.streaming.runner import ItemJob, cached, replay, upsert_to_table

# The amounts a bill's latest version contributes, if any, and the previous version's outcome key.
CONTRIBUTION_SCHEMA = build_schema(
    OUTCOME_SCHEMA,
    id=LongType(),
    updated_at=TimestampNTZType(),
    extract_timestamp=TimestampNTZType(),
    previous_store_id=LongType(),
    previous_date=DateType(),
)

# A store's daily totals, with one id for each contributions partition that holds that day's bills.
OUTCOME_WITH_ID_RANGES_SCHEMA = build_schema(
    OUTCOME_SCHEMA, id_ranges=ArrayType(LongType())
)


class OutcomeStream(ItemJob):
    """Aggregates all landed rows by store and date, matching the batch job.

    No watermark is used: printed dates can be months old or, if misread, centuries in the future.
    """

    @cached_property
    def outcome(self) -> KeyedTable:
        return outcome_table(self.spark, f"{self.path}/outcome")

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        return upsert_to_table(
            compute_daily_outcome(build_bill_items(bills_df, rules=self.rules)),
            self.outcome,
        )

    def result(self) -> DataFrame:
        return self.outcome.read()


class RevisedOutcomeStream(ItemJob):
    """Aggregates only each bill's latest landed version, retracting amounts from older ones."""

    @cached_property
    def contributions(self) -> KeyedTable:
        path = f"{self.path}/contributions"
        return KeyedTable(
            self.spark, path, CONTRIBUTION_SCHEMA, ["id"], partition_by_id_range("id")
        )

    @cached_property
    def outcome(self) -> KeyedTable:
        path = f"{self.path}/outcome"
        return KeyedTable(
            self.spark,
            path,
            OUTCOME_WITH_ID_RANGES_SCHEMA,
            OUTCOME_KEY,
            partition_by_month("date"),
        )

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        return bills_df.select(
            *ITEM_INPUT_COLUMNS, "extract_timestamp"
        ).writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Retries are idempotent, even after a partial failure.

        Totals for a bill's old and new (store, date) keys are recomputed from the current
        contributions, so retractions introduce no floating-point drift. Only the affected id
        range and month partitions are read.
        """
        with cached(_compute_contributions(batch_df, self.rules)) as incoming_df:
            stored_df = self.contributions.read(
                matching=incoming_df.select("id"), near=incoming_df
            )
            previous_key_columns = {
                f"previous_{name}": col(f"stored.{name}") for name in OUTCOME_KEY
            }
            updates_df = filter_newer_than_stored(incoming_df, stored_df).withColumns(
                previous_key_columns
            )
            upserted_df = self.contributions.replace(updates_df, batch_id)
        previous_keys_df = upserted_df.select("previous_store_id", "previous_date")
        affected_keys_df = (
            upserted_df.select(*OUTCOME_KEY).union(previous_keys_df).dropna()
        )
        stored_totals_df = self.outcome.read(
            matching=affected_keys_df, near=affected_keys_df
        )
        id_ranges_df = upserted_df.select("id").union(
            stored_totals_df.select(explode("id_ranges"))
        )
        totals_df = (
            self.contributions.read(matching=affected_keys_df, near=id_ranges_df)
            .groupBy(*OUTCOME_KEY)
            .agg(
                *[sum_money(name).alias(name) for name in OUTCOME_SUM_COLUMNS],
                collect_set(expr(self.contributions.part)).alias("id_ranges"),
            )
        )
        self.outcome.replace(totals_df, batch_id, clear=affected_keys_df)

    def result(self) -> DataFrame:
        return self.outcome.read().drop("id_ranges")


def _compute_contributions(landed_df: DataFrame, rules: ItemRules) -> DataFrame:
    """Sum each bill's latest version by type; store and date are null if no items qualify."""
    # Applying this filter to both sides of the join lets Spark reuse one shuffle of the batch.
    latest_df = get_latest_landed(landed_df.filter(col("id").isNotNull()))
    items_df = filter_counted_items(build_bill_items(latest_df, rules=rules))
    totals_df = sum_by_type(items_df, [col("bill_id").alias("id"), *OUTCOME_KEY])
    return latest_df.select("id", "updated_at", "extract_timestamp").join(
        totals_df, "id", "left"
    )


def stream_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that keeps daily expenses per store up to date."""
    job = OutcomeStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))


def stream_outcome_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that recomputes daily expenses when bills change."""
    job = RevisedOutcomeStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))
