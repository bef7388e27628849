"""CLI entry point. Builds the argument parser from the function signatures in `commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, TypeAliasType, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tripyard.catalog import QUERIES
from tripyard.cli.commands import (
    COMMANDS,
    ChecksFailed,
    read_table_or_file,
    resolve_table,
)
from tripyard.schemas import SERVICES, Service
from tripyard.session import build_session, build_local_session
from tripyard.sinks.tables import Database, Table
from tripyard.streaming.topics import Topic, topic_at
from tripyard.workspace import scratch_space


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if data quality checks fail."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    spark = spark or _create_session(args.local)
    database = Database.create(spark, args.database, args.location)
    command = COMMANDS[args.command]
    kwargs = {
        parameter.name: _resolve_argument(
            getattr(args, parameter.name), parameter.annotation, database
        )
        for parameter in _get_command_parameters(command)
    }
    with scratch_space():
        try:
            result_df, exit_code = command(database, **kwargs), 0
        except ChecksFailed as error:
            result_df, exit_code = error.report, 1
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(args.show, truncate=False)
    return exit_code


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripyard", description="Taxi trip jobs on Spark."
    )
    parser.add_argument(
        "--database", default="trips", help="the database that holds the tables"
    )
    parser.add_argument("--location", help="its folder, if it has to be created")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )

    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=command.__doc__
        )
        for parameter in _get_command_parameters(command):
            options = _get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading `database` parameter."""
    return list(inspect.signature(command).parameters.values())[1:]


def _parse_service(name: str) -> Service:
    if name not in SERVICES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SERVICES)}")
    return SERVICES[name]


_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Service: _parse_service,
    Topic: topic_at,
}


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for argparse's `add_argument`."""
    if isinstance(annotation, TypeAliasType):
        return _get_argument_options(annotation.__value__)
    if get_origin(annotation) is UnionType:
        return _get_argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is DataFrame:
        return {"help": "a table, or the path of a .parquet or .csv file"}
    return {"type": _CONVERTERS.get(annotation, str)}


def _resolve_argument(value: Any, annotation: Any, database: Database) -> Any:
    """Resolve DataFrame and Table arguments, which require a SparkSession."""
    if annotation is DataFrame:
        return read_table_or_file(value, database)
    return resolve_table(value, database) if annotation is Table else value


def _create_session(local_cores: int | None) -> SparkSession:
    """Create a session with a Hive metastore so that tables persist between commands."""
    settings = {"spark.sql.catalogImplementation": "hive"}
    return (
        build_local_session(local_cores, settings)
        if local_cores
        else build_session(settings)
    )
