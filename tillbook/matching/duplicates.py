"""Detect duplicate and near-duplicate receipts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, when, xxhash64

from tillbook.functions.dates import bill_date
from tillbook.functions.text import fingerprint
from tillbook.operators.bills import has_known_issuer
from tillbook.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tillbook.operators.loads import LOAD_ORDER, get_current_items
from tillbook.operators.similar_sets import SimilarSets, find_similar_sets
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS, BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def find_duplicate_receipts(bills: DataFrame) -> DataFrame:
    """Group non-deleted bills that share an image, or a store, known issuer, total and date."""
    image_path = col("bill_path")
    active_bills = bills.filter(col("deleted_at").isNull())
    has_header = has_known_issuer() & isnotnull("store_id") & isnotnull("total_price")
    # Adding zero normalizes -0.0 to 0.0, so that both produce the same fingerprint.
    header_key = fingerprint("store_id", "issuer", col("total_price") + 0, "day")
    match_keys = array(
        when(image_path != "", fingerprint(image_path)),
        when(has_header & isnotnull("day"), header_key),
    )
    keyed_bills = active_bills.withColumn("day", bill_date(col("date"))).select(
        col("id").alias("node"), explode(match_keys).alias("key")
    )
    return _build_duplicate_groups(
        build_edges_by_shared_key(materialize(keyed_bills.dropna()))
    )


def _build_duplicate_groups(edges: DataFrame) -> DataFrame:
    members = connected_components(edges).withColumnRenamed("node", "id")
    groups = members.groupBy("component").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_bills")
    )
    return join_per_key(members, groups, ["component"]).select(
        "id",
        "keep_id",
        "group_bills",
        (col("id") != col("keep_id")).alias("is_duplicate"),
    )


def find_bills_with_similar_items(
    items: DataFrame, min_similarity: Fraction = Fraction(7, 10), min_lines: int = 3
) -> SimilarSets:
    """Find bills from the same store whose latest loads have similar sets of (name, total)."""
    token = when(col("name") != "", xxhash64("name", "total")).alias("token")
    current_items = get_current_items(
        items.select("bill_id", "store_id", token, *LOAD_ORDER)
    )
    bill_tokens = current_items.withColumnsRenamed(
        {"bill_id": "owner", "store_id": "scope"}
    )
    return find_similar_sets(bill_tokens, min_similarity, min_lines)


def duplicate_bill_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate bills and the bill to keep from each group."""
    return find_duplicate_receipts(read_table(spark, data_dir, BILLS))


def near_duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all same-store bill pairs with nearly identical items, and their exact similarity."""
    matches = find_bills_with_similar_items(
        read_table(spark, data_dir, BILLS_ITEMS)
    ).pairs()
    return matches.toDF("bill_a", "bill_b", "store_id", "similarity")


def near_duplicate_bill_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bills with nearly identical items, with one row per bill regardless of group size."""
    return _build_duplicate_groups(
        find_bills_with_similar_items(read_table(spark, data_dir, BILLS_ITEMS)).links()
    )
