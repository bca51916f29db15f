"""Readers for the expense label and month name lookup tables that configure a load."""

from pyspark.sql import SparkSession

from tillbook.functions.expense_types import EXPENSE_LABELS
from tillbook.operators.items import ItemRules
from tillbook.schemas import EXTRA_LABELS, MONTH_NAMES, Table
from tillbook.sources.folders import read_parquet

# Labels and month names are inlined into every query plan, so their tables must be small.
MAX_RULE_ROWS = 10_000


def read_item_rules(
    spark: SparkSession,
    labels_path: str | None = None,
    month_names_path: str | None = None,
) -> ItemRules:
    """Return the default item rules, extended with the optional Parquet lookup tables.

    The labels table (``label``, ``type``) extends and overrides the built-in labels. The month
    table (``month_name``, ``month_number``) enables lenient date parsing. Rows containing nulls
    are ignored.
    """
    labels = _read_lookup(spark, labels_path, EXTRA_LABELS) if labels_path else {}
    months = (
        _read_lookup(spark, month_names_path, MONTH_NAMES) if month_names_path else None
    )
    return ItemRules(expense_labels={**EXPENSE_LABELS, **labels}, month_numbers=months)


def _read_lookup(spark: SparkSession, path: str, table: Table) -> dict:
    rows = read_parquet(spark, table.schema, path).dropna().take(MAX_RULE_ROWS + 1)
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"{path} has more than {MAX_RULE_ROWS} rows")
    return dict(rows)
