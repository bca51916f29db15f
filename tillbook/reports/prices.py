"""Unit price reports: cross-store benchmarks, price trends and price-volume variance."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lag,
    log,
    struct,
    when,
)

from tillbook.functions.dates import (
    to_gregorian_month,
    truncate_to_month,
    previous_month_value,
)
from tillbook.functions.money import zero_if_null
from tillbook.operators.loads import get_current_items
from tillbook.operators.outcome import filter_counted_items
from tillbook.operators.quantiles import compute_exact_quantiles
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.tables import read_table

PRICE_QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}


def filter_priced_items(items: DataFrame) -> DataFrame:
    """Return the counted items that have a non-empty name and a positive unit price."""
    return filter_counted_items(items).filter((col("name") != "") & (col("price") > 0))


def compute_market_prices(items: DataFrame, min_stores: int = 3) -> DataFrame:
    """Compute exact price quartiles and the cheapest issuer per product and month.

    Only products bought by at least ``min_stores`` stores in that month are included.
    """
    group_keys = ["name", "unit", "month"]
    purchases = (
        filter_priced_items(items)
        .filter("amount > 0")
        .withColumn("month", truncate_to_month("date"))
    )
    summary = purchases.groupBy(*group_keys).agg(
        count("*").alias("item_rows"),
        count_distinct("store_id").alias("stores"),
        F.min(struct("price", "issuer")).alias("cheapest"),
    )
    return (
        summary.filter(col("stores") >= min_stores)
        .join(
            compute_exact_quantiles(purchases, group_keys, "price", PRICE_QUARTILES),
            group_keys,
        )
        .select(
            *group_keys,
            "item_rows",
            "stores",
            *PRICE_QUARTILES,
            col("cheapest.price").alias("min_price"),
            col("cheapest.issuer").alias("cheapest_issuer"),
        )
    )


def detect_price_changes(items: DataFrame) -> DataFrame:
    """Return the dates on which the daily maximum price changed, per store, issuer and product."""
    series_keys = ["store_id", "issuer", "name", "unit"]
    series_window = Window.partitionBy(*series_keys).orderBy("date")
    price = col("price")
    previous_price = col("previous_price")
    return (
        filter_priced_items(items)
        .groupBy(*series_keys, "date")
        .agg(F.max(price).alias("price"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(series_window)
                for name in ("date", "price")
            }
        )
        .filter(price != previous_price)
        .withColumn("price_ratio", price / previous_price)
    )


def compute_price_and_volume_indices(items: DataFrame) -> DataFrame:
    """Decompose a store's monthly cost change into Paasche price and Laspeyres volume indices.

    Only products that the store bought in both months are included.
    """
    product_keys = ["store_id", "name", "unit"]
    is_purchase = (col("name") != "") & (col("amount") > 0) & (col("total") > 0)
    matched = (
        items.filter(is_purchase & col("date").isNotNull())
        .groupBy(*product_keys, truncate_to_month("date").alias("month"))
        .agg(F.sum("amount").alias("quantity"), F.sum("total").alias("spend"))
        .withColumn(
            "before", previous_month_value(struct("quantity", "spend"), product_keys)
        )
        .dropna(subset="before")
    )
    previous_unit_cost = col("before.spend") / col("before.quantity")
    previous_spend = F.sum("before.spend")
    current_spend = F.sum("spend")
    spend_at_old_prices = F.sum(col("quantity") * previous_unit_cost)
    return matched.groupBy("store_id", "month").agg(
        count("*").alias("products"),
        previous_spend.alias("previous_spend"),
        current_spend.alias("current_spend"),
        spend_at_old_prices.alias("spend_at_old_prices"),
        (current_spend / spend_at_old_prices).alias("price_index"),
        (spend_at_old_prices / previous_spend).alias("volume_index"),
    )


def compute_chained_price_index(
    items: DataFrame, max_ratio: float = 4.0, min_offers: int = 10
) -> DataFrame:
    """Compute a chained monthly price index per expense type across all stores.

    An offer is one issuer's product. ``change`` is the geometric mean of the price ratios of
    offers that were also bought in the previous month (a Jevons index). Ratios above ``max_ratio``
    or below its reciprocal are treated as misread prices: counted, but excluded from the mean.
    Months with fewer than ``min_offers`` valid ratios are flagged ``is_thin``; their change is
    reported but does not affect ``price_index``. The index chains the remaining changes, starting
    at 1 in ``base_month`` (the month before the first such change), and is null before that.
    Only each bill's latest load is used, and Buddhist years are converted to Gregorian.
    """
    offer_keys = ["type", "issuer", "name", "unit"]
    log_ratio = col("log_price") - previous_month_value("log_price", offer_keys)
    # The epsilon prevents floating-point error from rejecting a ratio of exactly ``max_ratio``.
    is_plausible = F.abs("log_ratio") <= math.log(max_ratio) + 1e-9
    monthly_changes = (
        filter_priced_items(get_current_items(items))
        .groupBy(*offer_keys, to_gregorian_month("date").alias("month"))
        .agg(avg(log("price")).alias("log_price"))
        .select("type", "month", log_ratio.alias("log_ratio"))
        .groupBy("type", "month")
        .agg(
            count_if(is_plausible).alias("matched_offers"),
            count_if(~is_plausible).alias("misread_offers"),
            avg(when(is_plausible, col("log_ratio"))).alias("log_change"),
        )
    )
    type_window = Window.partitionBy("type")
    is_thin = col("matched_offers") < min_offers
    base_month = add_months(F.min(when(~is_thin, col("month"))).over(type_window), -1)
    log_index = zero_if_null(
        F.sum(when(~is_thin, col("log_change"))).over(type_window.orderBy("month"))
    )
    index_columns = {
        "change": exp("log_change"),
        "is_thin": is_thin,
        "base_month": base_month,
        "price_index": when(col("month") >= base_month, exp(log_index)),
    }
    return monthly_changes.withColumns(index_columns).drop("log_change")


def item_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly market prices per product across all stores, with the cheapest supplier."""
    return compute_market_prices(read_table(spark, data_dir, BILLS_ITEMS))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each change in the unit price that a supplier charged a store."""
    return detect_price_changes(read_table(spark, data_dir, BILLS_ITEMS))


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's month-over-month cost change as price and volume effects."""
    return compute_price_and_volume_indices(read_table(spark, data_dir, BILLS_ITEMS))


def purchase_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly inflation per expense type, based on offers bought in consecutive months."""
    return compute_chained_price_index(read_table(spark, data_dir, BILLS_ITEMS))
