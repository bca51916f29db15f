"""Streaming jobs that sessionize bill uploads and alert on monthly spending limits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import to_money, zero_if_null
from tillbook.operators.ordered import Groups, count_before, sum_before
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILL_SCHEMA, BILLS, build_schema
from tillbook.sources.keyed_table import KeyedTable, partition_by_month
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.streaming.runner import StreamJob, cached, replay

MONTHLY_SPEND_LIMIT = 20_000.0

SESSION_SCHEMA = build_schema(
    store_id=LongType(),
    first_at=TimestampNTZType(),
    last_at=TimestampNTZType(),
    bills=LongType(),
    total_price=DoubleType(),
)

STORE_MONTH_SCHEMA = build_schema(store_id=LongType(), month=DateType())

RUNNING_SPEND_SCHEMA = build_schema(
    STORE_MONTH_SCHEMA,
    id=LongType(),
    created_at=TimestampNTZType(),
    total_price=DoubleType(),
    spend=DoubleType(),
    bills=LongType(),
)

ALERT_SCHEMA = build_schema(
    STORE_MONTH_SCHEMA,
    bill_id=LongType(),
    crossed_at=TimestampNTZType(),
    spend=DoubleType(),
    bills=LongType(),
)


class UploadSessionStream(StreamJob):
    """Groups a store's uploads into sessions that end after inactivity longer than ``gap``.

    Spark's session windows either drop late rows or emit every session in every batch. This job
    merges each batch into the stored sessions, so an arbitrarily late bill can bridge two of them.
    Stored sessions are split at month boundaries so a batch reads only its own month partitions.
    """

    input_schema = BILL_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self.gap = gap
        keys = ["store_id", "first_at"]
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            SESSION_SCHEMA,
            keys,
            partition_by_month("first_at"),
        )

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        uploads_df = bills_df.select("store_id", "created_at", "total_price")
        return uploads_df.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch, writing only the sessions that it changes.

        Uploads in a time bucket of length ``gap`` always share a session, so they are aggregated
        first. This limits each window partition to one month's buckets and stored sessions.
        """
        time_bucket = window("created_at", f"{self.gap.total_seconds()} seconds")
        buckets_df = (
            batch_df.dropna(subset=["store_id", "created_at"])
            .groupBy("store_id", truncate_to_month("created_at"), time_bucket)
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("bills"),
                F.sum(zero_if_null("total_price")).alias("total_price"),
            )
            .select(*SESSION_SCHEMA.names, lit(True).alias("is_new"))
        )
        stored_df = self.sessions.read(
            matching=buckets_df.select("store_id"), near=buckets_df
        )
        spans_df = buckets_df.unionByName(stored_df.withColumn("is_new", lit(False)))
        session_window = Window.partitionBy(*STORE_MONTH_SCHEMA.names, "start")
        changed_df = (
            self._with_start(
                spans_df.withColumn("month", truncate_to_month("first_at")),
                STORE_MONTH_SCHEMA.names,
            )
            .withColumn("is_changed", F.max("is_new").over(session_window))
            .filter("is_changed")
        )
        self.sessions.replace(
            _merge_session_spans(changed_df),
            batch_id,
            clear=changed_df.filter(~col("is_new")),
        )

    def result(self) -> DataFrame:
        stored_df = self.sessions.read()
        gap = lit(self.gap)
        near_month_boundary = truncate_to_month(
            col("first_at") - gap
        ) != truncate_to_month(col("last_at") + gap)
        merged_df = _merge_session_spans(
            self._with_start(stored_df.filter(near_month_boundary), ["store_id"])
        )
        sessions_df = stored_df.filter(~near_month_boundary).unionByName(merged_df)
        return sessions_df.withColumn("total_price", to_money("total_price"))

    def _with_start(self, spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = col("first_at") <= max_previous_end + lit(self.gap)
        session_start = when(continues_session, lit(None)).otherwise(col("first_at"))
        return spans_df.withColumn("start", session_start).withColumn(
            "start", F.max("start").over(window_spec)
        )


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans with the same store and ``start`` into a single session."""
    return spans_df.groupBy("store_id", col("start").alias("first_at")).agg(
        F.max("last_at").alias("last_at"),
        F.sum("bills").alias("bills"),
        F.sum("total_price").alias("total_price"),
    )


class SpendLimitStream(StreamJob):
    """Maintains one alert per store and month for the bill at which spend first reaches ``limit``.

    A late bill can only move that point earlier, so subsequent bills are not stored.
    """

    input_schema = BILL_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, limit: float = MONTHLY_SPEND_LIMIT
    ):
        super().__init__(spark, path)
        self.limit = limit
        keys = STORE_MONTH_SCHEMA.names
        partition_expr = partition_by_month("month")
        self.running = KeyedTable(
            spark, f"{path}/running", RUNNING_SPEND_SCHEMA, keys, partition_expr
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, keys, partition_expr
        )

    def writer(self, bills_df: DataFrame) -> DataStreamWriter:
        uploads_df = bills_df.select(
            "id", "store_id", "created_at", "deleted_at", "total_price"
        )
        return uploads_df.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Retries are idempotent, even after a partial failure."""
        month = truncate_to_month("created_at").alias("month")
        incoming_df = (
            batch_df.filter(col("deleted_at").isNull() & (col("total_price") > 0))
            .select("store_id", month, "created_at", "id", "total_price")
            .dropna()
        )
        stored_df = self.running.read(
            matching=incoming_df.select(STORE_MONTH_SCHEMA.names), near=incoming_df
        )
        with cached(
            incoming_df.unionByName(stored_df.select(incoming_df.columns))
        ) as bills_df:
            running_totals_df = self.running.replace(
                self._up_to_limit(bills_df), batch_id
            )
        limit_reached_df = running_totals_df.filter(col("spend") >= self.limit)
        alerts_df = limit_reached_df.withColumnsRenamed(
            {"id": "bill_id", "created_at": "crossed_at"}
        )
        self.alerts.replace(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _up_to_limit(self, bills_df: DataFrame) -> DataFrame:
        """Return bills with running totals, up to and including the one that reaches the limit.

        Totals are computed across minutes and then within each minute, so no window partition
        holds all of a store's bills for a month.
        """
        keys = [*STORE_MONTH_SCHEMA.names, "minute"]
        price = col("total_price")
        bills_df = bills_df.withColumn(
            "minute", window("created_at", "1 minute")["start"]
        )
        minute_totals_df = Groups(STORE_MONTH_SCHEMA.names).with_running(
            bills_df.groupBy(keys).agg(
                F.sum(price).alias("sum"), count("*").alias("count")
            ),
            ["minute"],
            spend_earlier=sum_before("sum"),
            bills_earlier=sum_before("count"),
        )
        candidates_df = join_per_key(
            bills_df,
            minute_totals_df.filter(to_money("spend_earlier") < self.limit),
            keys,
        )
        prior_spend = col("spend_earlier") + col("spend")
        return (
            Groups(keys)
            .with_running(
                candidates_df,
                ["created_at", "id"],
                spend=sum_before(price),
                bills=count_before(),
            )
            .filter(to_money(prior_spend) < self.limit)
            .withColumn("spend", to_money(prior_spend + price))
            .withColumn("bills", col("bills_earlier") + col("bills") + 1)
        )


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bills as a stream that groups each store's uploads into sessions."""
    job = UploadSessionStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, BILLS))


def stream_spend_limit_alerts(
    spark: SparkSession, data_dir: str, limit: float = MONTHLY_SPEND_LIMIT
) -> DataFrame:
    """Replay the bills as a stream that flags the bill at which each monthly limit is reached."""
    job = SpendLimitStream(spark, new_scratch_path(spark, "stream"), limit)
    return replay(job, read_table(spark, data_dir, BILLS))
