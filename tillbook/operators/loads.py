"""Reading the append-only item table, in which one bill may have been loaded many times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillbook.operators.skew import join_per_key

# Loads are ordered by the bill's update time, with the run timestamp as the tiebreaker.
LOAD_ORDER = ("updated_at", "transform_timestamp")


def has_product_name() -> Column:
    """Check that the name is neither empty nor the issuer, which total-only bills use as a name."""
    name = col("name")
    return (name != "") & ~name.eqNullSafe(col("issuer"))


def load_version() -> Column:
    """Return the sort key for a bill's loads."""
    return struct(*LOAD_ORDER)


def reloaded_bills(items: DataFrame) -> DataFrame:
    """Return each ``bill_id`` loaded more than once, with its ``latest`` load version."""
    version_ranges = items.groupBy("bill_id").agg(
        F.min(load_version()).alias("earliest"), F.max(load_version()).alias("latest")
    )
    return version_ranges.filter("earliest < latest").drop("earliest")


def with_superseded(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag, true when ``items`` contains a later load of the row's bill.

    Most bills are loaded only once and are excluded from the right side of the join.
    """
    joined = join_per_key(df, reloaded_bills(items), ["bill_id"], "left")
    is_superseded = coalesce(load_version() < col("latest"), lit(False))
    return joined.select(*df.columns, is_superseded.alias("superseded"))


def get_current_items(items: DataFrame) -> DataFrame:
    """Return the rows of each bill's latest load, preserving duplicates."""
    return with_superseded(items, items).filter("NOT superseded").drop("superseded")


def summarize_loaded_bills(items: DataFrame) -> DataFrame:
    """Return the latest update time and the row count for each loaded bill ``id``."""
    return items.groupBy(col("bill_id").alias("id")).agg(
        F.max("updated_at").alias("loaded_updated_at"), count("*").alias("loaded_rows")
    )


def filter_newer_than_loaded(bills: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``bills`` (one row per id) that are new or newer than their rows in ``items``."""
    loaded = summarize_loaded_bills(items).withColumnRenamed("id", "loaded_id")
    is_already_loaded = (col("id") == col("loaded_id")) & (
        col("updated_at") <= col("loaded_updated_at")
    )
    return bills.join(loaded, is_already_loaded, "left_anti")
