"""Estimate suppliers' relative price levels, controlling for product mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from tillbook.operators.bills import has_known_issuer
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize, add_row_ids
from tillbook.sources.tables import read_table

_CHECKPOINT_INTERVAL = 5


def fit_price_levels(items: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit log price as a product effect plus an issuer effect, using alternating mean residuals.

    ``price_level`` is the issuer effect as a multiplier, where 1 means typical prices. Items are
    aggregated per issuer and product once, and the iterations shuffle only numeric columns.
    """
    aggregated = materialize(
        items.filter((col("price") > 0) & (col("name") != "") & has_known_issuer())
        .groupBy("issuer", "name", "unit")
        .agg(count("*").alias("item_rows"), F.sum(log("price")).alias("logs"))
    )
    issuer_counts = aggregated.groupBy("issuer").agg(
        F.sum("item_rows").alias("item_rows"), count("*").alias("products")
    )
    issuers = add_row_ids(issuer_counts, "issuer_no")
    products = add_row_ids(aggregated.select("name", "unit").distinct(), "product_no")
    encoded = join_per_key(aggregated, products, ["name", "unit"])
    encoded = join_per_key(encoded, issuers.select("issuer", "issuer_no"), ["issuer"])
    price_stats = materialize(
        encoded.select("issuer_no", "product_no", "item_rows", "logs")
    )

    issuer_effects = issuers.select("issuer_no", lit(0.0).alias("effect"))
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            issuer_effects = materialize(issuer_effects)
        product_effects = _compute_mean_residual(
            price_stats, issuer_effects, "issuer_no", "product_no"
        )
        issuer_effects = _compute_mean_residual(
            price_stats, product_effects, "product_no", "issuer_no"
        )
    price_levels = issuer_effects.select(
        "issuer_no", exp("effect").alias("price_level")
    )
    return issuers.join(price_levels, "issuer_no").drop("issuer_no")


def _compute_mean_residual(
    price_stats: DataFrame, effects: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    residual = col("logs") - col("item_rows") * col("effect")
    return (
        join_per_key(price_stats, effects, [join_key])
        .groupBy(group_key)
        .agg((F.sum(residual) / F.sum("item_rows")).alias("effect"))
    )


def issuer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's price level, where 1 means typical prices for its products."""
    return fit_price_levels(read_table(spark, data_dir, BILLS_ITEMS))
