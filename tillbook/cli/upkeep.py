"""CLI commands for maintaining the stored item and outcome tables."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from tillbook.cli.options import (
    AddCommand,
    add_application_args,
    add_item_rule_args,
    build_item_rules,
)
from tillbook.operators.outcome import compute_daily_outcome
from tillbook.plans.item_upkeep import item_table, purge_deleted_bills, upsert_bills
from tillbook.plans.outcome_upkeep import backfill, merge_landed_bills, outcome_table
from tillbook.session import build_session
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.locations import open_application
from tillbook.sources.tables import read_with_merged_schema, read_landed


def add_commands(add_command: AddCommand) -> None:
    """Register ``upsert``, ``merge``, ``purge`` and ``backfill``."""
    upsert_parser = add_command(
        "upsert", _cmd_upsert, "replace the items of bills landed in a newer state"
    )
    merge_parser = add_command(
        "merge", _cmd_merge, "upsert, and keep the daily expenses in step"
    )
    merge_parser.add_argument(
        "--outcome", required=True, help="the folder of the outcome table"
    )
    for parser in (upsert_parser, merge_parser):
        parser.add_argument("--landed", required=True, help="a folder of landed bills")

    purge_parser = add_command("purge", _cmd_purge, "remove the items of deleted bills")
    add_application_args(purge_parser)
    purge_parser.add_argument(
        "--corrections", required=True, help="a new folder for what is taken out"
    )

    backfill_parser = add_command(
        "backfill", _cmd_backfill, "recompute the daily expenses of a period"
    )
    add_application_args(backfill_parser)
    for flag in ("--first-day", "--last-day"):
        backfill_parser.add_argument(flag, required=True, type=date.fromisoformat)

    for parser in (upsert_parser, merge_parser, backfill_parser):
        add_item_rule_args(parser)
    for parser in (upsert_parser, merge_parser, purge_parser, backfill_parser):
        parser.add_argument(
            "--table", required=True, help="the folder of the table to change"
        )
        parser.add_argument(
            "--initial", help="Parquet rows with which a new table starts"
        )


def _open_table(options: Namespace, kind: Callable[..., KeyedTable]) -> KeyedTable:
    table = kind(build_session(options.command), options.table)
    if options.initial and table.is_new():
        table.overwrite(read_with_merged_schema(table.spark, options.initial))
    return table


def _cmd_upsert(options: Namespace) -> None:
    items = _open_table(options, item_table)
    landed_df = read_landed(items.spark, options.landed, absent_issuer="")
    upsert_bills(items, landed_df, build_item_rules(items.spark, options))


def _cmd_merge(options: Namespace) -> None:
    items = _open_table(options, item_table)
    outcome = outcome_table(items.spark, options.outcome)
    if outcome.is_new():
        outcome.overwrite(compute_daily_outcome(items.read()))
    landed_df = read_landed(items.spark, options.landed, absent_issuer="")
    merge_landed_bills(
        outcome, items, landed_df, build_item_rules(items.spark, options)
    )


def _cmd_purge(options: Namespace) -> None:
    items = _open_table(options, item_table)
    application = open_application(
        items.spark, options.application, options.connections
    )
    purge_deleted_bills(items, application.all_bills(), options.corrections)


def _cmd_backfill(options: Namespace) -> None:
    outcome = _open_table(options, outcome_table)
    application = open_application(
        outcome.spark, options.application, options.connections
    )
    rules = build_item_rules(outcome.spark, options)
    backfill(
        outcome, application.all_bills(), options.first_day, options.last_day, rules
    )
