"""Predict a bill's supplier from its line items.

The model has one rule per store and feature: the most frequent issuer on the store's earlier bills
with that feature. Matching rules cast weighted votes, so one precise rule outweighs many weak ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.text import weighted_mode
from tillbook.operators.bills import has_known_issuer
from tillbook.operators.loads import LOAD_ORDER
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# A rule's vote is its smoothed precision raised to this power.
_VOTE_EXPONENT = 4
_SMOOTHING = 0.5

_LOAD_KEY = ["bill_id", *LOAD_ORDER]
_STORE_FEATURE_KEY = ["store_id", "clue"]
_STORE_ISSUER_KEY = ["store_id", "issuer_hash"]


def infer_issuers(items: DataFrame, trained_until: datetime) -> DataFrame:
    """Train on known-issuer bills updated before ``trained_until`` and predict for all others.

    Held-out bills with a known issuer also get a prediction, so accuracy can be measured. Stores
    with no training bills get no predictions.
    """
    bills = materialize(_get_latest_headers(items))
    is_training = col("is_known") & (
        col("updated_at") < timestamp_literal(trained_until)
    )
    issuer_names = (
        bills.filter(is_training)
        .groupBy(*_STORE_ISSUER_KEY)
        .agg(F.min("issuer").alias("issuer"))
    )
    lines = join_per_key(_hash_lines(items), bills.drop("issuer"), _LOAD_KEY)
    rules = _learn_rules(_extract_features(lines.filter(is_training), "issuer_hash"))
    features = _extract_features(
        lines.filter(~is_training), "bill_id", "is_known"
    ).distinct()
    predictions = (
        join_per_key(features, rules, _STORE_FEATURE_KEY)
        .groupBy("bill_id", "store_id", "is_known", "issuer_hash")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("bill_id", "store_id", "is_known")
        .agg(weighted_mode("issuer_hash", "votes").alias("issuer_hash"))
    )
    return join_per_key(predictions, issuer_names, _STORE_ISSUER_KEY).select(
        "bill_id", "store_id", "is_known", col("issuer").alias("predicted_issuer")
    )


def _get_latest_headers(items: DataFrame) -> DataFrame:
    """Return the latest load for each bill, with that load's store and issuer."""
    header_cols = ("store_id", "issuer")
    return (
        items.groupBy(*_LOAD_KEY)
        .agg(*[F.min(col_name).alias(col_name) for col_name in header_cols])
        .groupBy("bill_id")
        .agg(F.max(struct(*LOAD_ORDER, *header_cols)).alias("latest"))
        .select("bill_id", "latest.*")
        .withColumns(
            {"is_known": has_known_issuer(), "issuer_hash": xxhash64("issuer")}
        )
    )


def _hash_lines(items: DataFrame) -> DataFrame:
    """Hash the line item attributes used as features, to avoid shuffling text."""
    normalized_name = lower(trim("name"))
    return items.select(
        *_LOAD_KEY,
        when(col("name") != "", xxhash64("name")).alias("name_hash"),
        xxhash64(lit("product"), normalized_name).alias("product"),
        xxhash64(lit("family"), substring_index(normalized_name, " ", 1)).alias(
            "family"
        ),
        xxhash64(lit("kind"), "type", "unit").alias("kind"),
    )


def _extract_features(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract each line's features: its category and, unless its name is the issuer, its product.

    All lines share one constant feature, so the store's most frequent issuer is the fallback.
    """
    base_features = [lit(0).cast("long"), col("kind")]
    is_product = col("name_hash") != col("issuer_hash")
    features = when(is_product, array(*base_features, "product", "family")).otherwise(
        array(*base_features)
    )
    return lines.select("store_id", *passthrough_cols, explode(features).alias("clue"))


def _learn_rules(examples: DataFrame) -> DataFrame:
    precision = F.max("count") / (F.sum("count") + _SMOOTHING)
    # Integer sums do not depend on order, which keeps tie-breaking deterministic across runs.
    vote = F.round(precision**_VOTE_EXPONENT * 1e9).cast("long")
    return (
        examples.groupBy(*_STORE_FEATURE_KEY, "issuer_hash")
        .count()
        .groupBy(*_STORE_FEATURE_KEY)
        .agg(
            weighted_mode("issuer_hash", "count").alias("issuer_hash"),
            vote.alias("vote"),
        )
    )


def unknown_issuer_inference(
    spark: SparkSession, data_dir: str, trained_until: datetime = datetime(2021, 3, 1)
) -> DataFrame:
    """Predict the supplier of bills with an unknown issuer, so their spend can be attributed."""
    return infer_issuers(read_table(spark, data_dir, BILLS_ITEMS), trained_until)
