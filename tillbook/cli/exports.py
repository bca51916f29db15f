"""CLI commands that export data for bookkeepers and reporting tools."""

from argparse import Namespace

from tillbook.cli.options import (
    AddCommand,
    add_application_args,
    add_item_rule_args,
    build_item_rules,
)
from tillbook.plans.mart import ExpenseMart
from tillbook.reports.journal import export_journal, build_journal_postings
from tillbook.schemas import ITEM_SCHEMA
from tillbook.session import build_session
from tillbook.sources.folders import read_parquet
from tillbook.sources.locations import open_application


def add_commands(add_command: AddCommand) -> None:
    """Register the ``journal`` and ``mart`` subcommands."""
    journal_parser = add_command(
        "journal", _cmd_journal, "export the bills as a double-entry journal"
    )
    add_application_args(journal_parser)
    add_item_rule_args(journal_parser)
    journal_parser.add_argument(
        "--output", required=True, help="a new folder for the monthly CSV files"
    )

    mart_parser = add_command(
        "mart", _cmd_mart, "load a batch of items into the star schema"
    )
    mart_parser.add_argument(
        "--items", required=True, help="Parquet item rows, such as those of one run"
    )
    mart_parser.add_argument(
        "--batch", required=True, type=int, help="a number that is loaded only once"
    )
    mart_parser.add_argument(
        "--path", required=True, help="the folder of the fact and dimension tables"
    )


def _cmd_journal(options: Namespace) -> None:
    spark = build_session(options.command)
    bills = open_application(
        spark, options.application, options.connections
    ).all_bills()
    export_journal(
        build_journal_postings(bills, build_item_rules(spark, options)), options.output
    )


def _cmd_mart(options: Namespace) -> None:
    spark = build_session(options.command)
    ExpenseMart(spark, options.path).load(
        read_parquet(spark, ITEM_SCHEMA, options.items), options.batch
    )
