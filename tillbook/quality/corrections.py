"""Detect correctable errors in loaded items and measure their impact on reported spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnotnull, lit, stack, when, year

from tillbook.functions.dates import (
    BUDDHIST_YEAR_OFFSET,
    MIN_BUDDHIST_YEAR,
    truncate_to_month,
)
from tillbook.functions.money import sum_money
from tillbook.operators.loads import (
    LOAD_ORDER,
    get_current_items,
    has_product_name,
    with_superseded,
)
from tillbook.operators.outcome import filter_counted_items
from tillbook.operators.quantiles import compute_exact_quantiles
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS, BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# A price with two decimals is off by this factor if its decimal point is dropped or inserted.
DECIMAL_SHIFT = 100

_BRIDGE_STEPS = ("reported_total", "superseded", "deleted", "redated")


def find_decimal_errors(
    items: DataFrame, min_purchases: int = 5, tolerance: float = 2.0
) -> DataFrame:
    """Return current items priced at about 100 times or 1/100 of the product's median price.

    The median is used because it is robust to these outliers. An item is reported if shifting its
    decimal point brings the price within a factor of ``tolerance`` of the median.
    """
    product_key = ["name", "unit"]
    output_columns = ["bill_id", "store_id", "name", "unit", "total", "price"]
    price = col("price")
    median_price = col("usual_price")
    current_items = get_current_items(
        items.select(*output_columns, "issuer", *LOAD_ORDER)
    )
    purchases = materialize(
        current_items.filter(has_product_name() & (price > 0)).select(*output_columns)
    )
    medians = compute_exact_quantiles(
        purchases, product_key, "price", {"usual_price": 0.5}, min_purchases
    )
    repaired_price = when(price > median_price, price / DECIMAL_SHIFT).otherwise(
        price * DECIMAL_SHIFT
    )
    return (
        join_per_key(purchases, medians, product_key)
        .filter(
            repaired_price.between(median_price / tolerance, median_price * tolerance)
        )
        .select(*output_columns, median_price, repaired_price.alias("repaired_price"))
    )


def build_correction_bridge(items: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the adjustments that reconcile reported to corrected spend per store and month.

    Superseded loads are subtracted first, then bills deleted since loading. Remaining spend dated
    in an unconverted Buddhist year moves to its Gregorian month, so ``redated`` nets to zero for
    each store.
    """
    month, total = col("month"), col("total")
    load_totals = (
        filter_counted_items(items)
        .groupBy(
            "bill_id", *LOAD_ORDER, "store_id", truncate_to_month("date").alias("month")
        )
        .agg(F.sum(total).alias("total"))
    )
    deleted_bills = bills.select(col("id").alias("bill_id"), "deleted_at").dropna()
    correction_type = (
        when(col("superseded"), "superseded")
        .when(isnotnull("deleted_at"), "deleted")
        .when(year(month) >= MIN_BUDDHIST_YEAR, "redated")
    )
    gregorian_month = when(
        correction_type == "redated", add_months(month, -12 * BUDDHIST_YEAR_OFFSET)
    )
    bridge_entries = stack(
        lit(3),
        *(month, lit("reported_total"), total),
        *(month, correction_type, -total),
        *(gregorian_month, correction_type, total),
    )
    step_totals = [
        sum_money(when(col("step") == step, total)).alias(step)
        for step in _BRIDGE_STEPS
    ]
    return (
        join_per_key(
            with_superseded(load_totals, items), deleted_bills, ["bill_id"], "left"
        )
        .select("store_id", bridge_entries.alias("month", "step", "total"))
        .dropna()
        .groupBy("store_id", "month")
        .agg(*step_totals, sum_money(total).alias("corrected_total"))
    )


def item_decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose price has a misplaced decimal point, with the likely correct price."""
    return find_decimal_errors(read_table(spark, data_dir, BILLS_ITEMS))


def spend_correction_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per store before and after correcting for edits, deletes and wrong years."""
    bills = read_table(spark, data_dir, BILLS)
    return build_correction_bridge(read_table(spark, data_dir, BILLS_ITEMS), bills)
