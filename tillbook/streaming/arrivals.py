"""Streaming jobs that deduplicate landed bills and monitor extract lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tillbook.functions.text import fingerprint
from tillbook.schemas import BILL_SCHEMA, BILLS_EXTRACTED, build_schema
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.streaming.runner import StreamJob, replay, upsert_to_table

# A change is late if it takes more than two nightly extract cycles to land.
LATE_AFTER_SECONDS = 172_800

LAG_WINDOW_SCHEMA = build_schema(
    window_start=TimestampNTZType(),
    window_end=TimestampNTZType(),
    landed_rows=LongType(),
    late_rows=LongType(),
    max_lag_seconds=LongType(),
)


class DistinctStatesStream(StreamJob):
    """Emits each distinct version of a bill once, regardless of how late duplicates arrive.

    The state store holds only a fingerprint of each version.
    """

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        # Adding zero normalizes -0.0 to 0.0 so that both produce the same fingerprint.
        normalized_columns = [
            col(field.name) + 0 if field.dataType == DoubleType() else col(field.name)
            for field in BILL_SCHEMA
        ]
        fingerprinted_df = bills_df.select(
            *BILL_SCHEMA.names, fingerprint(*normalized_columns).alias("state")
        )
        deduplicated_df = fingerprinted_df.dropDuplicates(["state"])
        return (
            deduplicated_df.drop("state")
            .writeStream.format("parquet")
            .option("path", self._output())
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(BILL_SCHEMA).parquet(self._output())

    def _output(self) -> str:
        return f"{self.path}/states"


class ExtractLagStream(StreamJob):
    """Counts landed and late changes in 24-hour windows that slide every 6 hours."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.windows = KeyedTable(
            spark, f"{path}/windows", LAG_WINDOW_SCHEMA, ["window_start"]
        )

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        lag_seconds = floor(
            (col("extract_timestamp") - col("updated_at")).cast("decimal(18, 6)")
        )
        windows_df = bills_df.groupBy(window("updated_at", "24 hours", "6 hours")).agg(
            count("*").alias("landed_rows"),
            count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late_rows"),
            F.max(lag_seconds.cast("long")).alias("max_lag_seconds"),
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        return upsert_to_table(windows_df.withColumns(window_bounds), self.windows)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that deduplicates bill versions."""
    job = DistinctStatesStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))


def stream_extract_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed bills as a stream that counts late arrivals in sliding windows."""
    job = ExtractLagStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS_EXTRACTED))
