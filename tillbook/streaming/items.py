"""Streaming jobs that maintain item tables from landed bills."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.bills import get_latest_landed
from tillbook.operators.items import ITEM_INPUT_COLUMNS, build_bill_items
from tillbook.schemas import BILLS_EXTRACTED, LANDED_ITEM_SCHEMA
from tillbook.sources.keyed_table import KeyedTable, partition_by_id_range
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.streaming.runner import ItemJob, cached, replay


class ItemStream(ItemJob):
    """Appends the items of every landed row, using the same logic as the batch item stage."""

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        items_df = build_bill_items(bills_df, ["extract_timestamp"], self.rules)
        return items_df.writeStream.format("parquet").option("path", self._output())

    def result(self) -> DataFrame:
        return self.spark.read.schema(LANDED_ITEM_SCHEMA).parquet(self._output())

    def _output(self) -> str:
        return f"{self.path}/items"


class NewestItemsStream(ItemJob):
    """Keeps only the items from the latest landed version of each bill.

    The state store tracks that version, so a micro-batch never reads the item table, and
    late-arriving older versions are ignored even if the latest version has no items.
    """

    @cached_property
    def items(self) -> KeyedTable:
        path = f"{self.path}/items"
        partition_expr = partition_by_id_range("bill_id")
        return KeyedTable(
            self.spark,
            path,
            LANDED_ITEM_SCHEMA,
            ["bill_id"],
            partition_expr,
            lists_keys=True,
        )

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        latest_df = get_latest_landed(
            bills_df.select(*ITEM_INPUT_COLUMNS, "extract_timestamp")
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self.merge)

    def merge(self, latest_df: DataFrame, batch_id: int) -> None:
        """Idempotently replace the items of the bills in a micro-batch."""
        # Spark fails to cache a stateful micro-batch directly, so wrap it in a struct first.
        with cached(latest_df.select(struct("*").alias("bill"))) as wrapped_df:
            bills_df = wrapped_df.select("bill.*")
            items_df = build_bill_items(bills_df, ["extract_timestamp"], self.rules)
            self.items.replace(
                items_df, batch_id, clear=bills_df.select(col("id").alias("bill_id"))
            )

    def result(self) -> DataFrame:
        return self.items.read()


def stream_bill_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that transforms them into item rows."""
    job = ItemStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))


def stream_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that upserts the items of each bill's latest version."""
    job = NewestItemsStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))
