"""Command-line interface that runs registered queries as subcommands and streaming jobs as long-running services."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.catalog import QUERIES
from stallbook.session import build_session
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.catalog import STREAM_JOBS
from stallbook.streaming.runner import start

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
# These parameters default to the current date or time. Other dates are required unless they default to None.
_DEFAULT_FACTORIES = {
    "as_of": date.today,
    "snapshot_date": date.today,
    "business_date": date.today,
    "run_time": datetime.now,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option with the same name and type as a query parameter."""
    flag = "--" + parameter.name.replace("_", "-")
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    default = (
        _DEFAULT_FACTORIES[parameter.name]()
        if parameter.name in _DEFAULT_FACTORIES
        else parameter.default
    )
    if value_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
        return
    is_required = (
        value_type in _PARSERS
        and default is not None
        and parameter.name not in _DEFAULT_FACTORIES
    )
    parser.add_argument(
        flag,
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=default,
        help=None if is_required else f"default: {default}",
    )


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the query's parameters after the Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Keep and analyse the books of a marketplace."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="a folder of raw tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in _get_query_parameters(query):
            _add_option(subparser, parameter)
        subparser.set_defaults(run=_run_query)

    subparser = subparsers.add_parser(
        "follow", help="Run a streaming job on the feed files that arrive in a folder."
    )
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "landing_dir",
        help="the folder that has one subfolder of Parquet files per feed",
    )
    subparser.add_argument("warehouse_dir")
    subparser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job ends once it has caught up",
    )
    subparser.set_defaults(run=_run_stream)
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.command]
    options = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    result_df = query(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(100, truncate=False)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAM_JOBS[arguments.job]()
    warehouse = Warehouse(spark, arguments.warehouse_dir)
    start(job, warehouse, arguments.landing_dir, arguments.interval).awaitTermination()
    job.caught_up(warehouse)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    arguments.run(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )
