"""Forecast each store's monthly spend with a single regression fitted on all stores' history."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    explode,
    greatest,
    lit,
    median,
    months_between,
    sequence,
    when,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import to_money, zero_if_null
from tillbook.operators.outcome import filter_counted_items
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

RECENT_MONTHS = 3
LOOKBACK_MONTHS = 12

# The ridge penalty, as a fraction of an average example's contribution to the Gram diagonal.
_RIDGE_PENALTY = 0.01

_FEATURE_COLUMNS = ("recent_mean", "last_month", "usual_median", "usual_mean")


def forecast_month(items: DataFrame, month: date) -> DataFrame:
    """Forecast the month starting on ``month`` for stores with spend in the prior three months.

    The weights for a store's recent and long-term spend are fitted on all earlier months.
    ``actual`` is only reported for comparison: no data from ``month`` onward is used for training.
    """
    features = materialize(_build_monthly_features(items, month))
    prediction = _fit_ridge_regression(features.filter("target < 0"))
    return features.filter("target = 0").select(
        "store_id",
        to_money("recent_mean").alias("recent_mean"),
        to_money("actual").alias("actual"),
        to_money(greatest(prediction, lit(0.0))).alias("forecast"),
    )


def _build_monthly_features(items: DataFrame, month: date) -> DataFrame:
    """Build lagged spend features per store and ``target`` month (an offset from ``month``)."""
    spend, offset = col("spend"), col("offset")
    monthly_spend = (
        filter_counted_items(items)
        .withColumn(
            "offset", months_between(truncate_to_month("date"), lit(month)).cast("int")
        )
        .filter(offset <= 0)
        .groupBy("store_id", offset)
        .agg(F.sum("total").alias("spend"))
    )
    lag = col("target") - offset
    is_recent = lag.between(1, RECENT_MONTHS)
    # A store with no records last month has probably churned, regardless of its earlier spend.
    is_active = bool_or(lag == 1).cast("int")
    return (
        monthly_spend.withColumn(
            "target", explode(sequence(offset, offset + LOOKBACK_MONTHS))
        )
        .filter("target <= 0")
        .groupBy("store_id", "target")
        .agg(
            bool_or(is_recent).alias("spent_recently"),
            zero_if_null(F.sum(when(lag == 0, spend))).alias("actual"),
            (F.sum(when(is_recent, spend)) / RECENT_MONTHS).alias("recent_mean"),
            zero_if_null(F.sum(when(lag == 1, spend))).alias("last_month"),
            (median(when(lag > 0, spend)) * is_active).alias("usual_median"),
            (avg(when(lag > 0, spend)) * is_active).alias("usual_mean"),
        )
        .filter("spent_recently")
    )


def _fit_ridge_regression(examples: DataFrame) -> Column:
    """Return a column predicting ``actual`` as the recent mean plus a weighted ridge correction.

    Dividing each squared error by the example's magnitude approximates absolute error, so one
    misread total or very large store cannot dominate the fit. A single aggregation computes the
    normal equations for any number of examples; with no examples the correction is zero.
    """
    recent_mean = col("recent_mean")
    actual = col("actual")
    features = [col(col_name) for col_name in _FEATURE_COLUMNS]
    scale = F.abs(recent_mean) + F.abs(actual) + 1
    moments = [
        array(
            *[
                zero_if_null(F.sum(feature / scale * other))
                for other in (*features, actual - recent_mean)
            ]
        )
        for feature in features
    ]
    num_examples, *rows = examples.agg(count("*"), *moments).first()
    gram = np.array(rows)[:, :-1]
    rhs = np.array(rows)[:, -1]
    penalty = _RIDGE_PENALTY * np.diag(gram.diagonal()) / max(num_examples, 1)
    weights, *_ = np.linalg.lstsq(gram + penalty, rhs, rcond=None)
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        start=recent_mean,
    )


def store_spend_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2021, 4, 1)
) -> DataFrame:
    """Forecast each store's spend in ``month``, alongside its recent mean and actual spend."""
    return forecast_month(read_table(spark, data_dir, BILLS_ITEMS), month)
