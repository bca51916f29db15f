"""Measure the coverage of the label-to-expense-type mapping and the impact of extending it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tillbook.functions.expense_types import UNTYPED, expense_type
from tillbook.functions.money import sum_money, zero_if_null
from tillbook.functions.text import weighted_mode
from tillbook.operators.bills import is_eligible
from tillbook.operators.items import (
    explode_lines,
    line_total,
    filter_has_date_text,
    with_item_objects,
)
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS, EXTRA_LABELS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, repartition_for_parallelism


def count_label_usage(bills: DataFrame) -> DataFrame:
    """Return the expense type and item count for each label in well-formed item lists."""
    item_objects = (
        with_item_objects(bills).select(explode("objects").alias("object")).dropna()
    )
    label = coalesce("object.type", lit("")).alias("label")
    label_counts = item_objects.groupBy(label).agg(count("*").alias("item_rows"))
    return label_counts.select(
        "label", expense_type(col("label")).alias("type"), "item_rows"
    )


def suggest_label_types(bills: DataFrame) -> DataFrame:
    """Suggest a type for each unmapped label based on how its products are classified elsewhere.

    Each item votes for the most frequent type of its product name under mapped labels, if any.
    ``agreement`` is the suggested type's share of the votes; it is low for a catch-all label.
    """
    item_objects = (
        with_item_objects(bills).select(inline("objects")).filter("type != ''")
    )
    usage_counts = materialize(
        item_objects.groupBy("name", col("type").alias("label")).count()
    )
    mapped_type = expense_type(col("label"))
    most_frequent_types = (
        usage_counts.filter((mapped_type != UNTYPED) & (col("name") != ""))
        .groupBy("name", mapped_type.alias("type"))
        .agg(F.sum("count").alias("count"))
        .groupBy("name")
        .agg(weighted_mode("type", "count").alias("type"))
    )
    vote_counts = (
        join_per_key(
            usage_counts.filter(mapped_type == UNTYPED),
            most_frequent_types,
            ["name"],
            "left",
        )
        .groupBy("label", "type")
        .agg(F.sum("count").alias("count"))
        .withColumn("votes", when(isnotnull("type"), col("count")).otherwise(0))
    )
    return vote_counts.groupBy("label").agg(
        F.sum("count").alias("item_rows"),
        F.sum("votes").alias("votes"),
        weighted_mode("type", "votes").alias("suggested_type"),
        try_divide(F.max("votes"), F.sum("votes")).alias("agreement"),
    )


def compute_reclassified_spend(bills: DataFrame, extra_labels: DataFrame) -> DataFrame:
    """Aggregate item counts and spend by store, current type and new type under ``extra_labels``.

    Items are pre-aggregated by label before the join, so the lookup table can be any size.
    """
    line = col("line")
    label_totals = (
        explode_lines(filter_has_date_text(bills.filter(is_eligible())))
        .groupBy(
            zero_if_null("store_id").alias("store_id"), line["type"].alias("label")
        )
        .agg(count("*").alias("item_rows"), F.sum(line_total(line)).alias("total"))
        .withColumn("old_type", expense_type(col("label")))
    )
    return (
        label_totals.join(extra_labels, "label", "left")
        .groupBy("store_id", "old_type", coalesce("type", "old_type").alias("new_type"))
        .agg(F.sum("item_rows").alias("item_rows"), sum_money("total").alias("total"))
    )


def expense_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense type of each label in use, or ``none`` for unmapped labels."""
    return count_label_usage(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS))
    )


def expense_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest expense types for unmapped labels based on the products purchased under them."""
    return suggest_label_types(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS))
    )


def expense_types_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spend is reclassified under the extended label mapping."""
    extra_labels = read_table(spark, data_dir, EXTRA_LABELS)
    return compute_reclassified_spend(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS)), extra_labels
    )
