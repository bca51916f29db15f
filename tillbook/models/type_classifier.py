"""Weighted naive Bayes classifier for item expense types.

The model is a table built from feature counts and applied with a join, so it scales with the
vocabulary and never has to fit on one machine. An item's name and its offer (issuer and unit) are
scored separately, since each has much lower cardinality than their combination.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    get,
    inline,
    lit,
    log,
    log1p,
    map_entries,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.expense_types import UNTYPED
from tillbook.functions.money import zero_if_null
from tillbook.functions.spelling import product_words
from tillbook.functions.text import fingerprint
from tillbook.operators.parsing import with_pushdown_barrier
from tillbook.operators.skew import join_hot_keys_in_place, join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

_NAME_COLUMNS = ("name",)
_OFFER_COLUMNS = ("issuer", "unit")
_DESCRIPTION_COLUMNS = (*_NAME_COLUMNS, *_OFFER_COLUMNS)

# Weight of each feature kind. The features are correlated, so all weights are below 1.
FEATURE_WEIGHTS = {
    "name": 0.7,
    "form": 0.4,
    "word": 0.4,
    "issuer": 0.15,
    "unit": 0.3,
    "offer": 0.15,
}

# Pseudo-count added to each feature, distributed across types according to the class priors.
_SMOOTHING = 0.5


def _fill_null_descriptions(items: DataFrame) -> DataFrame:
    return items.fillna("", subset=_DESCRIPTION_COLUMNS)


def _make_feature(kind: str, value: Column, weight_divisor: Column | int = 1) -> Column:
    weight = lit(FEATURE_WEIGHTS.get(kind, 1.0)) / weight_divisor
    return struct(lit(kind).alias("kind"), value.alias("value"), weight.alias("weight"))


def _with_name_features(names: DataFrame) -> DataFrame:
    words = col("words")
    features = concat(
        array(
            _make_feature("name", col("name")),
            _make_feature("form", array_join(words, "")),
        ),
        transform(words, lambda word: _make_feature("word", word, size(words))),
    )
    tokenized = with_pushdown_barrier(names, "words", product_words(col("name")))
    return tokenized.select(*names.columns, inline(features))


def _with_offer_features(offers: DataFrame) -> DataFrame:
    features = array(
        _make_feature("prior", lit("")),
        _make_feature("issuer", col("issuer")),
        _make_feature("unit", col("unit")),
        _make_feature("offer", concat_ws("\n", *_OFFER_COLUMNS)),
    )
    return offers.select(*offers.columns, inline(features))


def train(labelled_items: DataFrame) -> DataFrame:
    """Fit the model, returning the ``evidence`` for each observed feature and type pair.

    Unobserved pairs contribute no evidence and are omitted.
    """
    examples = _fill_null_descriptions(labelled_items)
    features = _with_name_features(
        examples.groupBy(*_NAME_COLUMNS, "type").count()
    ).unionByName(
        _with_offer_features(examples.groupBy(*_OFFER_COLUMNS, "type").count()),
        allowMissingColumns=True,
    )
    counts = materialize(
        features.groupBy("kind", "value", "type").agg(F.sum("count").alias("seen"))
    )
    is_prior = col("kind") == "prior"
    frequency = col("seen")
    total_count = counts.filter(is_prior).agg(F.sum(frequency)).scalar()
    priors = counts.filter(is_prior).select(
        "type", (frequency / total_count).alias("prior")
    )
    log_lift = log1p(frequency / (col("prior") * _SMOOTHING))
    evidence = when(is_prior, log("prior")).otherwise(log_lift).alias("evidence")
    return counts.join(broadcast(priors), "type").select(
        "kind", "value", "type", evidence
    )


def predict_types(model: DataFrame, items: DataFrame) -> DataFrame:
    """Predict the most likely type and its probability for each distinct name, issuer and unit."""
    descriptions = materialize(
        _fill_null_descriptions(items).select(*_DESCRIPTION_COLUMNS).distinct()
    )
    scored = descriptions
    feature_groups = {
        "by_name": (_NAME_COLUMNS, _with_name_features),
        "by_offer": (_OFFER_COLUMNS, _with_offer_features),
    }
    for score_col, (input_cols, with_features) in feature_groups.items():
        # Use a fingerprint as the join key to avoid copying a long name to its many feature rows.
        join_key = fingerprint(*input_cols)
        features = with_features(
            descriptions.select(*input_cols).distinct().withColumn("key", join_key)
        )
        features = materialize(features.drop(*input_cols))
        # Skewed join: every offer has the prior feature; some units and words are nearly as common.
        scores = (
            join_hot_keys_in_place(features, model, ["kind", "value"])
            .groupBy("key", "type")
            .agg(F.sum(col("weight") * col("evidence")).alias("score"))
            .groupBy("key")
            .agg(
                map_from_entries(collect_list(struct("type", "score"))).alias(score_col)
            )
        )
        scored = join_per_key(
            scored.withColumn("key", join_key), scores, ["key"], "left"
        )

    def to_sort_key(entry: Column) -> Column:
        score = entry["value"] + zero_if_null(try_element_at("by_name", entry["key"]))
        return struct((-score).alias("doubt"), entry["key"].alias("type"))

    # Offer features include the priors, so every offer has a score for every type.
    ranking = sort_array(transform(map_entries("by_offer"), to_sort_key))
    best = get("ranking", 0)
    softmax_denominator = aggregate(
        "ranking.doubt", lit(0.0), lambda acc, x: acc + exp(best["doubt"] - x)
    )
    return (
        with_pushdown_barrier(scored.dropna(subset="by_offer"), "ranking", ranking)
        .withColumns(
            {"predicted_type": best["type"], "confidence": 1 / softmax_denominator}
        )
        .select(*_DESCRIPTION_COLUMNS, "predicted_type", "confidence")
    )


def expense_type_classifier(
    spark: SparkSession, data_dir: str, trained_until: datetime = datetime(2021, 3, 1)
) -> DataFrame:
    """Train on items labelled before ``trained_until`` and predict a type for all others."""
    items = read_table(spark, data_dir, BILLS_ITEMS)
    is_train = (col("type") != UNTYPED) & (
        col("updated_at") < timestamp_literal(trained_until)
    )
    return predict_types(
        materialize(train(items.filter(is_train))), items.filter(~is_train)
    )
