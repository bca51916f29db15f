"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparison import query
from tests.rows import to_sorted_tuples
from tillbook.reports import estimates
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.tables import read_table


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT coalesce(month, 'all'), count(*),
            count(DISTINCT bill_id), count(DISTINCT issuer), count(DISTINCT name)
        FROM (SELECT *, strftime(updated_at, '%Y-%m') AS month FROM bills_items)
        GROUP BY ROLLUP (month) ORDER BY 1"""
    estimated = to_sorted_tuples(estimates.approx_distinct_activity(spark, data_dir))
    for estimate, exact in zip(estimated, query(data_dir, exact_sql), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_sketches_from_separate_loads_are_mergeable(spark, odd_dir):
    items = read_table(spark, odd_dir, BILLS_ITEMS)
    in_first_load = col("type") == "inventory"
    first, second = (
        estimates.build_activity_sketches(items.filter(c))
        for c in (in_first_load, ~in_first_load)
    )
    merged = estimates.estimate_distinct_activity(first.union(second))
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        estimates.approx_distinct_activity(spark, odd_dir)
    )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    exact_sql = "SELECT type, list(total ORDER BY total) FROM bills_items GROUP BY type ORDER BY type"
    estimated = to_sorted_tuples(estimates.approx_spend_quantiles(spark, data_dir))
    for row, (expense_type, totals) in zip(
        estimated, query(data_dir, exact_sql), strict=True
    ):
        assert row[:2] == (expense_type, len(totals)) and list(row[2:]) == sorted(
            row[2:]
        )
        tolerance = len(totals) / 1000 + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_quantiles_stay_accurate_with_many_partitions_and_rows_beyond_sketch_capacity(
    spark,
):
    num_rows = 5_000_000
    items = spark.range(0, num_rows, 1, 300).selectExpr(
        "'rent' AS type", "double(id + 1) AS total"
    )
    null_total_df = spark.sql("SELECT 'none', double(NULL)")
    estimated = estimates.estimate_spend_quantiles(items.union(null_total_df))
    null_total_row, (_, item_rows, *quantiles) = to_sorted_tuples(estimated)
    assert null_total_row == ("none", 1, None, None, None) and item_rows == num_rows
    assert quantiles == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=num_rows / 1000
    )


def test_reports_all_frequent_names_and_no_rare_names(spark, data_dir):
    counts_sql = "SELECT name, count(*) FROM bills_items WHERE name <> '' GROUP BY name"
    exact_counts = dict(query(data_dir, counts_sql))
    named_rows = sum(exact_counts.values())
    reported = estimates.approx_frequent_items(spark, data_dir).collect()
    frequent_names = {
        name for name, count in exact_counts.items() if count >= 0.005 * named_rows
    }
    assert frequent_names <= {row.name for row in reported}
    for name, estimated_rows, input_rows in reported:
        assert input_rows == named_rows and exact_counts[name] >= 0.004 * named_rows
        assert abs(estimated_rows - exact_counts[name]) <= 0.001 * named_rows


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    name = when(bucket < 5, "frequent").when(bucket < 8, "rarer").otherwise(F.hex("id"))
    items = spark.range(0, 400_000, 1, 4).select(name.alias("name"))
    ((reported_name, estimated_rows, _),) = estimates.estimate_frequent_names(
        items
    ).collect()
    assert reported_name == "frequent" and estimated_rows == pytest.approx(
        2000, abs=400
    )
