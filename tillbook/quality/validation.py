"""Bill-level validation for errors the item stage would mask and for inconsistent totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    greatest,
    isnull,
    lit,
    trim,
    when,
)

from tillbook.functions.dates import bill_date, has_date_text
from tillbook.functions.money import to_money, zero_if_null
from tillbook.functions.text import number
from tillbook.operators.bills import is_eligible
from tillbook.operators.items import (
    EMPTY_ITEMS_JSON,
    line_total,
    with_item_lines,
    with_item_objects,
)
from tillbook.operators.parsing import with_pushdown_barrier
from tillbook.schemas import BILLS, BILLS_EXTRACTED
from tillbook.sources.folders import write_parquet_atomic, read_partition
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table, repartition_for_parallelism

# Maximum difference between two totals that is attributed to rounding on the printed bill.
MISMATCH_TOLERANCE = 0.01


def with_rejection_reason(landed_bills: DataFrame) -> DataFrame:
    """Add ``reason``: the first error that the item stage would mask, or null for a valid bill."""
    raw_date = col("date")
    items_json = col("items")
    objects = col("objects")
    reason = (
        when(col("store_id").isNull(), "no_store")
        .when(~has_date_text(raw_date), "date_missing")
        .when(bill_date(raw_date).isNull(), "date_unreadable")
        .when(items_json.isNull() | (trim(items_json) == ""), "items_missing")
        .when(objects.isNull() | exists(objects, isnull), "items_malformed")
        .when(exists(objects, _has_invalid_number), "bad_number")
        .when(
            (items_json == EMPTY_ITEMS_JSON) & col("total_price").isNull(), "no_total"
        )
    )
    return with_item_objects(landed_bills).select(
        *landed_bills.columns, reason.alias("reason")
    )


def _has_invalid_number(item: Column) -> Column:
    invalid_amount, invalid_price, invalid_total = (
        (item[name] != "") & number(item[name]).isNull()
        for name in ("amount", "price", "total")
    )
    return invalid_amount | invalid_price | invalid_total


def quarantine(landed_bills: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write landed bills to the ``verdict=accepted`` and ``verdict=quarantined`` partitions.

    Both are written in one pass, so their union always equals the input. Returns the accepted and
    quarantined bills, read back from storage.
    """
    validated = with_rejection_reason(landed_bills)
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    write_parquet_atomic(
        validated.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )
    return (
        read_partition(
            landed_bills.sparkSession, landed_bills.schema, f"{path}/verdict=accepted"
        ),
        read_partition(
            landed_bills.sparkSession, validated.schema, f"{path}/verdict=quarantined"
        ),
    )


def find_inconsistent_totals(bills: DataFrame) -> DataFrame:
    """Return eligible bills whose items don't sum to ``price`` or header amounts to ``total_price``.

    Items are summed within each bill's row to avoid a shuffle.
    """
    items_total = aggregate("lines", lit(0.0), lambda acc, line: acc + line_total(line))
    bills_with_totals = with_pushdown_barrier(
        with_item_lines(bills.filter(is_eligible())),
        "items_total",
        when(~col("total_only"), items_total),
    )
    expected_total = (
        zero_if_null("price")
        - zero_if_null("discount_price")
        + zero_if_null("service_price")
        + zero_if_null("transport_price")
        + zero_if_null("vat_price")
    )
    differences = bills_with_totals.select(
        "id",
        "store_id",
        to_money("items_total").alias("items_total"),
        to_money(zero_if_null("price") - col("items_total")).alias("items_gap"),
        to_money(zero_if_null("total_price") - expected_total).alias("header_gap"),
    )
    return differences.filter(
        greatest(F.abs("items_gap"), F.abs("header_gap")) > MISMATCH_TOLERANCE
    )


def landed_bills_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, with a reason, the landed bills that would be dropped or filled with defaults."""
    landed_bills = repartition_for_parallelism(
        read_table(spark, data_dir, BILLS_EXTRACTED)
    )
    _, quarantined = quarantine(landed_bills, new_scratch_path(spark, "validated"))
    return quarantined.select("id", "extract_timestamp", "reason")


def bill_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bills with inconsistent item or header totals."""
    return find_inconsistent_totals(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS))
    )
