"""Bill eligibility filters, change detection and deduplication of landed rows."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from tillbook.functions.dates import timestamp_literal

# Placeholder issuer for a bill whose supplier the application could not read.
UNKNOWN_ISSUER = "unknown"

# The high-water mark used when the warehouse has no items.
INITIAL_WATERMARK = datetime.min


def is_eligible() -> Column:
    """Check that a bill is analysed, has an image and is not deleted. Never null."""
    return (
        col("is_analyzed").eqNullSafe(1)
        & col("bill_path").isNotNull()
        & col("deleted_at").isNull()
    )


def has_known_issuer() -> Column:
    """Check that the issuer is not null, empty or unknown. Never null."""
    return ~coalesce("issuer", lit("")).isin("", UNKNOWN_ISSUER)


def high_water_mark(
    items: DataFrame, write: Callable[[DataFrame], None] | None = None
) -> datetime:
    """Return the latest ``updated_at`` in ``items``, or ``INITIAL_WATERMARK`` if there is none.

    If given, ``write`` is called with the items and must write every row. The watermark is then
    collected as an observed metric during the write, avoiding a separate scan.
    """
    max_updated_at = F.max("updated_at").alias("mark")
    if write is None:
        return items.agg(max_updated_at).first()["mark"] or INITIAL_WATERMARK
    observation = Observation()
    write(items.observe(observation, max_updated_at))
    return observation.get["mark"] or INITIAL_WATERMARK


def filter_changed_since(bills: DataFrame, watermark: datetime) -> DataFrame:
    """Return eligible bills updated strictly after ``watermark``. All filters are pushed down."""
    return bills.filter(
        is_eligible() & (col("updated_at") > timestamp_literal(watermark))
    )


def landed_version() -> Column:
    """Return the sort key for a bill's landed rows: update time, then extraction time."""
    return struct("updated_at", "extract_timestamp")


def get_latest_landed(landed: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest landed row for each combination of ``keys``.

    Uses an aggregate instead of a window so rows are partially deduplicated before the shuffle.
    """
    values = struct(*[name for name in landed.columns if name not in keys])
    latest = landed.groupBy(*keys).agg(max_by(values, landed_version()).alias("newest"))
    return latest.select(
        *[name if name in keys else f"newest.{name}" for name in landed.columns]
    )


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` bills that are new or newer than their ``stored`` version.

    Both inputs must have one row per bill. Column ``stored`` holds the superseded row, if any.
    """
    stored_versions = stored.select(
        "id", landed_version().alias("stored_version"), struct("*").alias("stored")
    )
    is_newer = col("stored_version").isNull() | (
        landed_version() > col("stored_version")
    )
    return (
        incoming.join(stored_versions, "id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )
