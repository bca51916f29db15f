"""CLI options shared by several commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from tillbook.functions.dates import BUDDHIST_YEAR_OFFSET
from tillbook.operators.items import ItemRules, OnMalformed
from tillbook.schemas import BILLS_ITEMS, OUTCOME_DAILY, RECORD_ITEMS
from tillbook.sources.layout import Layout
from tillbook.sources.rule_tables import read_item_rules

# Registers a subcommand from its name, handler and summary, and returns its parser.
AddCommand = Callable[[str, Callable, str], ArgumentParser]

WAREHOUSE_HELP = (
    "a JDBC address, catalog:NAMESPACE[:FORMAT][?OPTION=VALUE&...], or a folder"
)

_TABLE_NAMES = [table.name for table in (BILLS_ITEMS, OUTCOME_DAILY, RECORD_ITEMS)]


def add_application_args(parser: ArgumentParser) -> None:
    """Add the arguments for connecting to the application's bill table."""
    parser.add_argument(
        "--application", required=True, help="a JDBC address or a Parquet path"
    )
    add_connection_args(parser)


def add_connection_args(parser: ArgumentParser) -> None:
    """Add the argument that limits the number of connections per database."""
    parser.add_argument(
        "--connections", type=int, default=8, help="per database (default: 8)"
    )


def add_warehouse_args(parser: ArgumentParser) -> None:
    """Add the arguments for the warehouse location and table layout."""
    parser.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)
    add_repeatable_arg = partial(parser.add_argument, action="append", default=[])
    add_repeatable_arg(
        "--table-name", type=assignment, help="such as bills_items=purchases"
    )
    add_repeatable_arg(
        "--partition-by", help="a column, or its period, such as 'month(updated_at)'"
    )
    add_repeatable_arg(
        "--writer-option", type=assignment, help="such as compression=zstd"
    )


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


def build_warehouse_layout(options: Namespace) -> Layout:
    """Build the table layout from the options added by :func:`add_warehouse_args`."""
    for name, _ in options.table_name:
        if name not in _TABLE_NAMES:
            raise SystemExit(
                f"no table {name!r}; a warehouse has {', '.join(_TABLE_NAMES)}"
            )
    return Layout(
        dict(options.table_name), options.partition_by, dict(options.writer_option)
    )


def add_item_rule_args(parser: ArgumentParser) -> None:
    """Add the arguments that configure how bills are transformed into items."""
    parser.add_argument(
        "--on-malformed", choices=list(OnMalformed), default=OnMalformed.DEFAULT
    )
    parser.add_argument(
        "--labels", help="Parquet rows of label and type, to add or to override"
    )
    parser.add_argument(
        "--month-names", help="Parquet rows of month_name and month_number"
    )
    parser.add_argument(
        "--buddhist-year",
        type=int,
        action="append",
        default=[],
        help="a further year to convert",
    )


def build_item_rules(spark: SparkSession, options: Namespace) -> ItemRules:
    """Extend the default item rules with the options added by :func:`add_item_rule_args`."""
    year_replacements = [
        (str(year), str(year - BUDDHIST_YEAR_OFFSET)) for year in options.buddhist_year
    ]
    rules = read_item_rules(spark, options.labels, options.month_names)
    replacements = [*rules.date_replacements, *year_replacements]
    return replace(
        rules, date_replacements=replacements, on_malformed=options.on_malformed
    )
