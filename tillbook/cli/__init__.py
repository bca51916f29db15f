"""Command-line interface, run with ``python -m tillbook`` or ``spark-submit tillbook/__main__.py``."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

import tillbook
from tillbook.cli import exports, jobs, loads, upkeep


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = ArgumentParser(prog="tillbook", description=tillbook.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    for module in (loads, upkeep, exports, jobs):
        module.add_commands(add_command)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    options.action(options)
