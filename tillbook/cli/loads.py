"""CLI commands that append the application's bills to the warehouse or rebuild it."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillbook.cli.options import (
    WAREHOUSE_HELP,
    AddCommand,
    add_application_args,
    add_connection_args,
    add_item_rule_args,
    add_warehouse_args,
    build_item_rules,
    build_warehouse_layout,
)
from tillbook.operators.items import ItemRules
from tillbook.plans.catch_up import catch_up
from tillbook.plans.expense_etl import Stage, run_expense_etl
from tillbook.plans.rebuild import rebuild_warehouse
from tillbook.plans.record_items_etl import run_record_items_etl
from tillbook.schemas import BILLS_ITEMS, RECORD_ITEMS
from tillbook.session import build_session
from tillbook.sources.application import Application
from tillbook.sources.lake import Lake
from tillbook.sources.layout import Layout
from tillbook.sources.locations import open_application, open_warehouse
from tillbook.sources.warehouse import Warehouse


def add_commands(add_command: AddCommand) -> None:
    """Register ``expense-etl``, ``record-items-etl``, ``catch-up`` and ``rebuild``."""
    expense_parser = add_command(
        "expense-etl", _cmd_expense_etl, "load items and daily expenses"
    )
    records_parser = add_command(
        "record-items-etl", _cmd_record_items_etl, "load items with dates as text"
    )
    catch_up_parser = add_command(
        "catch-up", _cmd_catch_up, "load the bills that the mark skipped"
    )
    for parser in (expense_parser, records_parser, catch_up_parser):
        add_application_args(parser)
        add_warehouse_args(parser)
        add_item_rule_args(parser)
        parser.add_argument(
            "--lake", required=True, help="this job's own folder for its runs' files"
        )
    expense_parser.add_argument(
        "--stop-after", choices=list(Stage), help="leave the rest to the next run"
    )
    records_parser.add_argument(
        "--follow", help=f"take the mark from the main job in {WAREHOUSE_HELP}"
    )

    rebuild_parser = add_command(
        "rebuild", _cmd_rebuild, "replace both tables from the landed files"
    )
    rebuild_parser.add_argument(
        "--landed",
        required=True,
        action="append",
        help="once per file layout, the current first",
    )
    add_connection_args(rebuild_parser)
    add_warehouse_args(rebuild_parser)
    add_item_rule_args(rebuild_parser)


def _warehouse_from_options(spark: SparkSession, options: Namespace) -> Warehouse:
    layout = build_warehouse_layout(options)
    return open_warehouse(spark, options.warehouse, options.connections, layout=layout)


def _open_resources(
    options: Namespace,
) -> tuple[SparkSession, Application, Warehouse, ItemRules]:
    spark = build_session(options.command)
    return (
        spark,
        open_application(spark, options.application, options.connections),
        _warehouse_from_options(spark, options),
        build_item_rules(spark, options),
    )


def _cmd_expense_etl(options: Namespace) -> None:
    spark, application, warehouse, rules = _open_resources(options)
    run_expense_etl(
        application, warehouse, Lake(spark, options.lake), rules, options.stop_after
    )


def _cmd_record_items_etl(options: Namespace) -> None:
    spark, application, warehouse, rules = _open_resources(options)
    lake = Lake(spark, options.lake)
    if options.follow:
        main_layout = Layout(build_warehouse_layout(options).table_names)
        main_warehouse = open_warehouse(
            spark, options.follow, options.connections, "followed", main_layout
        )
        run_record_items_etl(
            application, warehouse, lake, rules, BILLS_ITEMS, main_warehouse
        )
    else:
        run_record_items_etl(application, warehouse, lake, rules, RECORD_ITEMS)


def _cmd_catch_up(options: Namespace) -> None:
    spark, application, warehouse, rules = _open_resources(options)
    catch_up(application.all_bills(), warehouse, Lake(spark, options.lake), rules)


def _cmd_rebuild(options: Namespace) -> None:
    spark = build_session(options.command)
    rebuild_warehouse(
        spark,
        options.landed,
        _warehouse_from_options(spark, options),
        build_item_rules(spark, options),
    )
