"""Tables built from the landing zone: merged schema, latest snapshot, and change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    when,
)

from tillbook.functions.money import to_money
from tillbook.functions.text import fingerprint
from tillbook.operators.bills import get_latest_landed
from tillbook.operators.items import explode_lines, line_fields
from tillbook.operators.ordered import (
    Groups,
    max_before,
    min_before,
    apply_over_groups,
    count_before,
)
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_EXTRACTED
from tillbook.sources.folders import write_parquet_atomic
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import (
    LEGACY_LANDING_TABLE,
    read_landed,
    read_table,
    get_table_path,
)

_VERSION_KEY = ["id", "updated_at"]
_TRACKED_COLUMNS = ["store_id", "date", "issuer", "total_price"]


def merge_layouts(
    spark: SparkSession, current_path: str, legacy_path: str
) -> DataFrame:
    """Union the current and legacy landing data into one schema, tagging rows with ``layout``.

    The layouts are read separately because Parquet schema merging cannot widen a column's type.
    """
    current_df = read_landed(spark, current_path).withColumn("layout", lit("current"))
    legacy_df = read_landed(spark, legacy_path).withColumn("layout", lit("legacy"))
    return current_df.unionByName(legacy_df)


def get_latest_states(landed: DataFrame) -> DataFrame:
    """Return the latest landed record for each bill, with its row and distinct version counts."""
    counts_df = landed.groupBy("id").agg(
        count("*").alias("landed_rows"), count_distinct("updated_at").alias("versions")
    )
    return get_latest_landed(landed).join(counts_df, "id")


def build_version_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per bill and validity period.

    A new period starts when the bill's store, date, issuer, items or total changes.
    Periods are ordered by ``updated_at``, regardless of ingestion order.
    """
    return apply_over_groups(landed, ["id"], _build_validity_periods)


def _build_validity_periods(landed: DataFrame, bills: Groups) -> DataFrame:
    projected_df = landed.select(
        *_VERSION_KEY,
        "extract_timestamp",
        *_TRACKED_COLUMNS,
        fingerprint("items").alias("items"),
    )
    versions_df = get_latest_landed(projected_df, _VERSION_KEY).withColumnRenamed(
        "updated_at", "valid_from"
    )
    tracked_values = struct(*_TRACKED_COLUMNS, "items")
    previous_version = max_before(struct("valid_from", tracked_values.alias("content")))
    with_previous_df = bills.with_running(
        versions_df, ["valid_from"], previous=previous_version
    )
    has_changed = ~tracked_values.eqNullSafe(col("previous.content"))
    period_starts_df = with_previous_df.filter(has_changed).drop("previous", "items")
    numbered_df = bills.with_running(
        period_starts_df, ["valid_from"], earlier=count_before()
    )
    periods_df = bills.with_running(
        numbered_df, [desc("valid_from")], valid_to=min_before("valid_from")
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return periods_df.select(
        "id", version_no, "valid_from", "valid_to", *_TRACKED_COLUMNS
    )


def compute_item_changes(landed: DataFrame) -> DataFrame:
    """Return the items, by name, that each bill edit added, removed or changed in amount or total.

    Edits are first detected from the two version key columns, so only the items of edited bills
    are compared.
    """
    # Materialize so Spark knows how small the edit set is before deciding to shuffle item arrays.
    edits_df = materialize(
        apply_over_groups(landed.select(*_VERSION_KEY), ["id"], _find_edits)
    )
    edit_version_keys_df = edits_df.select(
        "id",
        col("updated_at").alias("edited_at"),
        explode(array("previous_at", "updated_at")).alias("updated_at"),
    )
    bills_df = landed.select(
        *_VERSION_KEY, "extract_timestamp", "issuer", "items", "total_price"
    )
    edited_bills_df = join_per_key(
        bills_df, edits_df.select("id").distinct(), ["id"], "left_semi"
    )
    versions_df = get_latest_landed(edited_bills_df, _VERSION_KEY).join(
        edit_version_keys_df, _VERSION_KEY
    )
    fields = line_fields(col("line"))
    line_items_df = explode_lines(versions_df).select(
        col("id").alias("bill_id"),
        col("edited_at").alias("updated_at"),
        (col("updated_at") == col("edited_at")).alias("is_new"),
        coalesce(fields["name"], lit("")).alias("name"),
        fields["amount"].alias("amount"),
        fields["total"].alias("total"),
    )
    item_totals_df = line_items_df.groupBy("bill_id", "updated_at", "name").agg(
        *_build_side_aggregates("old", ~col("is_new")),
        *_build_side_aggregates("new", col("is_new")),
    )
    old_total = col("old_total")
    new_total = col("new_total")
    change_type = (
        when(old_total.isNull(), "added")
        .when(new_total.isNull(), "removed")
        .when(
            (old_total != new_total) | (col("old_amount") != col("new_amount")),
            "changed",
        )
    )
    sum_columns = ["old_amount", "old_total", "new_amount", "new_total"]
    changes_df = item_totals_df.select(
        "bill_id", "updated_at", "name", change_type.alias("change"), *sum_columns
    )
    return changes_df.dropna(subset="change")


def _find_edits(versions: DataFrame, bills: Groups) -> DataFrame:
    previous_at = max_before("updated_at")
    return bills.with_running(
        versions.distinct(), ["updated_at"], previous_at=previous_at
    ).dropna()


def _build_side_aggregates(prefix: str, condition: Column) -> list[Column]:
    return [
        to_money(F.sum(when(condition, col(col_name)))).alias(f"{prefix}_{col_name}")
        for col_name in ("amount", "total")
    ]


def landing_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed bills from the legacy and current file layouts as a single table."""
    paths = get_table_path(data_dir, BILLS_EXTRACTED.name), get_table_path(
        data_dir, LEGACY_LANDING_TABLE
    )
    return write_parquet_atomic(
        merge_layouts(spark, *paths), new_scratch_path(spark, "landing")
    )


def landing_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot containing the latest landed record for each bill."""
    landed = read_table(spark, data_dir, BILLS_EXTRACTED)
    return write_parquet_atomic(
        get_latest_states(landed), new_scratch_path(spark, "snapshot")
    )


def bill_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of bill versions and their validity periods."""
    landed = read_table(spark, data_dir, BILLS_EXTRACTED)
    return write_parquet_atomic(
        build_version_history(landed), new_scratch_path(spark, "history")
    )


def bill_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, removed or changed by each edit of a landed bill."""
    return compute_item_changes(read_table(spark, data_dir, BILLS_EXTRACTED))
