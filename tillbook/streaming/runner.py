"""Base classes and helpers for running streaming jobs over a Parquet file source."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.operators.items import DEFAULT_RULES, ItemRules
from tillbook.schemas import LANDED_BILL_SCHEMA
from tillbook.sources.folders import list_entries, make_folder, move
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import get_scan_size_bytes

# Bills can arrive months late and must not be dropped, so state never expires. RocksDB keeps it on
# disk, and changelog checkpointing saves only each batch's changes. Session settings take priority.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()

# Target input size per state partition, since each one writes files in every micro-batch.
_BYTES_PER_PARTITION = 2**20


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Restarting with the same ``path`` resumes the job without losing or duplicating input.
    """

    input_schema: StructType = LANDED_BILL_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink for the ``bills_df`` stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the files under ``input_dir``.

        With a ``trigger_interval`` such as ``"5 minutes"`` the job runs indefinitely; otherwise it
        stops after processing all available input. ``partitions`` sets the state partition count,
        which defaults to the session's shuffle partition count and is fixed after the first start.
        """
        reader = self.spark.readStream.schema(self.input_schema).options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(reader.parquet(input_dir)).trigger(**trigger)
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_STORE_SETTINGS.items()
        }
        if partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(partitions)
        with _override_session_settings(self.spark, settings):
            return writer.option("checkpointLocation", f"{self.path}/progress").start()


class ItemJob(StreamJob):
    """Base class for streaming jobs that split bills into items according to ``rules``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ItemRules = DEFAULT_RULES
    ):
        super().__init__(spark, path)
        self.rules = rules


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the context. Lost partitions are recomputed from source files."""
    rows.persist()
    try:
        # Materializing every partition also makes Spark commit the micro-batch's state.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them on start, so restoring is safe."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def upsert_to_table(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_change(batch_id):
            # Spark commits a micro-batch's state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.replace(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def replay(job: StreamJob, history_df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay historical bills through ``job`` and return its result.

    Rows are hash-partitioned into ``num_batches`` batches regardless of order, and the job is
    restarted before the last one. A replay therefore both backfills a new job's tables and shows
    that they do not depend on late arrivals, batch boundaries or restarts.
    """
    spark = job.spark
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    batch_index = pmod(xxhash64(*history_df.columns), num_batches)
    history_df.withColumn("delivery", batch_index).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    make_folder(spark, input_dir)
    batch_dirs = list_entries(spark, staging_dir)
    target_partitions = get_scan_size_bytes(history_df) // _BYTES_PER_PARTITION + 1
    partitions = min(
        target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )
    for incoming_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
        for name in incoming_dirs:
            move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        max_files = max(
            (len(list_entries(spark, f"{input_dir}/{name}")) for name in incoming_dirs),
            default=1,
        )
        job.start(
            input_dir, files_per_batch=max_files, partitions=partitions
        ).awaitTermination()
    return job.result()
