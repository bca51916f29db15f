"""CLI commands that run a job by name, either on a data directory or as a streaming query."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook import matching, models, plans, quality, reports, streaming
from tillbook.cli.options import AddCommand, add_item_rule_args, build_item_rules
from tillbook.session import build_session
from tillbook.sources.folders import write_parquet_atomic
from tillbook.streaming.arrivals import DistinctStatesStream, ExtractLagStream
from tillbook.streaming.items import ItemStream, NewestItemsStream
from tillbook.streaming.outcome import OutcomeStream, RevisedOutcomeStream
from tillbook.streaming.runner import ItemJob
from tillbook.streaming.uploads import SpendLimitStream, UploadSessionStream

STREAMS = {
    "items": ItemStream,
    "newest-items": NewestItemsStream,
    "outcome": OutcomeStream,
    "revised-outcome": RevisedOutcomeStream,
    "distinct-states": DistinctStatesStream,
    "extract-lag": ExtractLagStream,
    "upload-sessions": UploadSessionStream,
    "spend-limit": SpendLimitStream,
}

# String parsers for job parameters, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def discover_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions that require exactly ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (matching, models, plans, quality, reports, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def add_commands(add_command: AddCommand) -> None:
    """Register the ``list``, ``run`` and ``stream`` subcommands."""
    add_command(
        "list", _list, "list the jobs that read a data folder, with their parameters"
    )

    run_parser = add_command("run", _run, "run one of those jobs")
    run_parser.add_argument("job", choices=discover_table_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a table current while bill files arrive"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--path", required=True, help="where the job keeps tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    add_item_rule_args(stream_parser)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a parameter of the job; durations are in seconds",
        )


def _get_default_parameters(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARAMETER_PARSERS
    }


def _parse_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    defaults = _get_default_parameters(job)
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"no parameter {name!r}; this job has {', '.join(defaults) or 'none'}"
            )
        overrides[name] = _PARAMETER_PARSERS[type(defaults[name])](raw_value)
    return overrides


def _list(_: Namespace) -> None:
    jobs = discover_table_jobs()
    width = max(map(len, jobs))
    for name, job in jobs.items():
        defaults = "".join(
            f" [{key}={value}]" for key, value in _get_default_parameters(job).items()
        )
        print(f"{name:{width}} {inspect.getdoc(job).splitlines()[0]}{defaults}")


def _run(options: Namespace) -> None:
    job = discover_table_jobs()[options.job]
    parameters = _parse_parameters(job, options.set)
    result = job(build_session(options.job), options.data, **parameters)
    if options.output:
        write_parquet_atomic(result, options.output)
    else:
        result.show()


def _stream(options: Namespace) -> None:
    job_class = STREAMS[options.job]
    parameters = _parse_parameters(job_class, options.set)
    spark = build_session(options.job)
    if issubclass(job_class, ItemJob):
        parameters["rules"] = build_item_rules(spark, options)
    job = job_class(spark, options.path, **parameters)
    job.start(options.inbox, options.every, options.files_per_batch).awaitTermination()
