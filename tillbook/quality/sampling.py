"""Monetary-unit sampling of bills for auditors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillbook.functions.money import cents, integer_divide
from tillbook.operators.bills import is_eligible
from tillbook.operators.ordered import sum_before, with_running
from tillbook.schemas import BILLS
from tillbook.sources.tables import read_table


def draw_monetary_unit_sample(
    bills: DataFrame, start_cents: int = 1_234_567, interval_cents: int = 5_000_000
) -> DataFrame:
    """Sample eligible bills at fixed intervals of their cumulative amount, ordered by id.

    Selection probability grows with the amount; a bill of at least one interval is always selected.
    """

    def count_sample_points(cumulative_cents: Column) -> Column:
        point_count = (
            integer_divide(cumulative_cents - start_cents, lit(interval_cents)) + 1
        )
        return when(cumulative_cents >= start_cents, point_count).otherwise(0)

    amounts = bills.filter(is_eligible()).select(
        "id", "store_id", cents("total_price").alias("cents")
    )
    running_totals = with_running(
        amounts.filter("cents > 0"), [], ["id"], before=sum_before("cents")
    )
    range_start = col("before")
    range_end = col("before") + col("cents")
    return running_totals.select(
        *amounts.columns,
        range_end.alias("running_cents"),
        (count_sample_points(range_end) - count_sample_points(range_start)).alias(
            "hits"
        ),
    ).filter("hits > 0")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample of the application's bills."""
    return draw_monetary_unit_sample(read_table(spark, data_dir, BILLS))
