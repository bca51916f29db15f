"""Purchasing reports: top suppliers, ABC classes, reorder intervals and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    floor,
    lag,
    row_number,
    when,
)

from tillbook.functions.money import sum_money, to_wide_cents
from tillbook.operators.baskets import find_frequent_pairs
from tillbook.operators.ordered import (
    count_before,
    sum_before,
    sum_over_group,
    with_running,
)
from tillbook.operators.outcome import filter_counted_items
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# Upper bounds of classes A and B, as cumulative percentages of a store's spend.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

RESTOCKED_TYPES = ("inventory", "material")


def get_top_issuers(items: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's ``top_n`` suppliers by spend, with its supplier concentration.

    Concentration is the sum of the squared shares of all its suppliers (the Herfindahl index).
    Spark applies the rank limit before the shuffle, so a store's window gets at most ``top_n`` rows
    from each task. Store totals use a separate aggregation to preserve this optimization.
    """
    spend = col("spend")
    issuer_totals = materialize(
        filter_counted_items(items)
        .groupBy("store_id", "issuer")
        .agg(
            sum_money("total").alias("spend"), count_distinct("bill_id").alias("bills")
        )
        .filter(spend > 0)
    )
    store_totals = issuer_totals.groupBy("store_id").agg(
        F.sum(spend).alias("store_spend"),
        (F.sum(spend * spend) / F.sum(spend) ** 2).alias("concentration"),
    )
    rank = row_number().over(
        Window.partitionBy("store_id").orderBy(spend.desc(), "issuer")
    )
    top_issuers = issuer_totals.withColumn("rank", rank).filter(col("rank") <= top_n)
    share = (spend / col("store_spend")).alias("share")
    return top_issuers.join(store_totals, "store_id").select(
        "store_id", "rank", "issuer", spend, "bills", share, "concentration"
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank each store's products by spend and assign ABC classes.

    A product's class depends on the cumulative spend of the products ranked above it.
    """
    product_totals = materialize(
        items.filter(col("name") != "")
        .groupBy("store_id", "name")
        .agg(sum_money("total").alias("spend"))
        .filter("spend > 0")
        .withColumn("cents", to_wide_cents("spend"))
    )
    ranked = with_running(
        product_totals,
        ["store_id"],
        [desc("spend"), "name"],
        names_before=count_before(),
        cents_before=sum_before("cents"),
        store_cents=sum_over_group("cents"),
    )
    cents_before = col("cents_before")
    store_cents = col("store_cents")
    abc_class = (
        when(cents_before * 100 < store_cents * CLASS_A_PERCENT, "A")
        .when(cents_before * 100 < store_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "store_id",
        "name",
        "spend",
        (col("names_before") + 1).cast("int").alias("rank"),
        ((cents_before + col("cents")).cast("double") / store_cents).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_restock_intervals(
    items: DataFrame, min_purchase_days: int = 4
) -> DataFrame:
    """Compute the median purchase interval and next due date per store and stocked product.

    Dates later than the bill's entry date are treated as misread and excluded. Each window
    partition holds one row per day.
    """
    purchase_date = col("date")
    product_keys = ["store_id", "name"]
    is_restock = (
        col("type").isin(*RESTOCKED_TYPES) & (col("name") != "") & (col("amount") > 0)
    )
    window = Window.partitionBy(*product_keys)
    gaps = (
        items.filter(is_restock & (purchase_date <= col("updated_at").cast("date")))
        .select(*product_keys, purchase_date)
        .distinct()
        .select(
            *product_keys,
            count("*").over(window).cast("int").alias("purchase_days"),
            F.max(purchase_date).over(window).alias("last_date"),
            datediff(
                purchase_date, lag(purchase_date).over(window.orderBy(purchase_date))
            ).alias("gap"),
        )
        .filter(col("gap").isNotNull() & (col("purchase_days") >= min_purchase_days))
    )
    is_median = row_number().over(window.orderBy("gap")) == floor(
        col("purchase_days") / 2
    )
    return (
        gaps.withColumn("is_median", is_median)
        .filter("is_median")
        .select(
            *product_keys,
            "purchase_days",
            "last_date",
            col("gap").alias("median_gap_days"),
            date_add("last_date", "gap").alias("next_due"),
        )
    )


def find_frequent_item_pairs(items: DataFrame, min_bills: int = 5) -> DataFrame:
    """Find product pairs that co-occur on at least ``min_bills`` bills and compute their lift."""
    basket_items = items.filter(col("name") != "").select(
        col("bill_id").alias("basket"), "name"
    )
    bill_count = basket_items.agg(count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_items, min_bills).select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("baskets").alias("bills"),
        col("a.baskets").alias("bills_a"),
        col("b.baskets").alias("bills_b"),
        (col("baskets") / col("a.baskets") * bill_count / col("b.baskets")).alias(
            "lift"
        ),
    )


def top_issuers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's five largest suppliers and its supplier concentration."""
    return get_top_issuers(read_table(spark, data_dir, BILLS_ITEMS))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ABC class of each store's products to help prioritize cost control."""
    return assign_abc_classes(read_table(spark, data_dir, BILLS_ITEMS))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each store restocks each ingredient or material, and when it is next due."""
    return compute_restock_intervals(read_table(spark, data_dir, BILLS_ITEMS))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products frequently bought together, as a basis for order lists and bundles."""
    return find_frequent_item_pairs(read_table(spark, data_dir, BILLS_ITEMS))
