"""Daily expenses per store, with one column per expense type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.functions.money import to_money
from tillbook.operators.bills import UNKNOWN_ISSUER
from tillbook.schemas import EXPENSE_TYPES

OUTCOME_KEY = ("store_id", "date")
OUTCOME_SUM_COLUMNS = (*EXPENSE_TYPES, "total")


def is_counted() -> Column:
    """Return a predicate for items that count as spend: no nulls and a known issuer.

    Only these three item columns are nullable, so reports need not scan the others to check.
    """
    return (
        (col("issuer") != UNKNOWN_ISSUER)
        & col("date").isNotNull()
        & col("name").isNotNull()
    )


def filter_counted_items(items: DataFrame) -> DataFrame:
    """Return the warehouse items that count as spend."""
    return items.filter(is_counted())


def sum_by_type(
    items: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Sum unrounded spend by ``keys``: one column per expense type, the total, and ``extra_aggs``.

    Conditional aggregation over a fixed list needs one shuffle where a pivot needs two, keeps the
    schema stable whichever types occur, and also works on streaming DataFrames.
    """
    type_sums = [
        expr(f"sum(if(type = '{name}', total, 0)) AS {name}") for name in EXPENSE_TYPES
    ]
    return items.groupBy(*keys).agg(
        *type_sums, F.sum("total").alias("total"), *extra_aggs
    )


def round_outcome_sums(df: DataFrame) -> DataFrame:
    """Round the outcome sum columns to two decimal places."""
    return df.withColumns({name: to_money(name) for name in OUTCOME_SUM_COLUMNS})


def compute_daily_outcome(
    items: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spend per store and day, excluding unknown issuers and rows with any null."""
    nullable_columns = [field.name for field in items.schema if field.nullable]
    valid_items = filter_counted_items(items).dropna(subset=nullable_columns)
    return round_outcome_sums(sum_by_type(valid_items, [*OUTCOME_KEY, *extra_keys]))
