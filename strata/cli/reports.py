"""Commands for querying a lake with SQL and running the built-in jobs."""

from __future__ import annotations

import inspect
from argparse import Action, Namespace
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import SparkSession

from strata.cli.common import (
    add_command,
    add_output_argument,
    assignment,
    write_or_show,
    open_lake_from_options,
)
from strata.queries.registry import discover_jobs
from strata.sources import catalog

# Job parameter parsers, keyed by the type of the default value. Other types stay strings.
_READERS = {
    int: int,
    float: float,
    bytes: str.encode,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def add_commands(subparsers: Action) -> None:
    """Register the ``sql``, ``job`` and ``jobs`` subcommands."""
    parser = add_command(subparsers, sql)
    parser.add_argument("statement")
    add_output_argument(parser)

    parser = add_command(subparsers, job, on_lake=False)
    parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--set",
        nargs="+",
        type=assignment,
        default=[],
        metavar="NAME=VALUE",
        help="parameters",
    )
    add_output_argument(parser)
    # Use an in-memory catalog so a temporary lake leaves no stale tables in a shared catalog.
    parser.set_defaults(settings={"spark.sql.catalogImplementation": "in-memory"})

    parser = subparsers.add_parser("jobs", help=inspect.getdoc(list_jobs))
    parser.add_argument("name", nargs="?", choices=discover_jobs(), metavar="NAME")


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def sql(spark: SparkSession, options: Namespace) -> None:
    """Query silver, anonymised silver and gold with SQL."""
    for layer in open_lake_from_options(spark, options).published.values():
        if layer.exists():
            layer.require_whole()
            catalog.create_table_if_missing(layer)
    write_or_show(spark.sql(options.statement), options)


def job(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job or report on a directory of input tables."""
    job_fn = discover_jobs()[options.name]
    defaults = _get_parameter_defaults(job_fn)
    kwargs = {}
    for name, raw_value in options.set:
        if name not in defaults:
            raise SystemExit(f"{options.name} has no parameter {name}")
        kwargs[name] = _READERS.get(type(defaults[name]), str)(raw_value)
    write_or_show(job_fn(spark, options.data, **kwargs), options)


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs and reports, or describe one and its parameters."""
    jobs = discover_jobs()
    if options.name:
        print(inspect.getdoc(jobs[options.name]))
        for parameter, default in _get_parameter_defaults(jobs[options.name]).items():
            print(f"  --set {parameter}=... (default: {default})")
    else:
        for name, job_fn in jobs.items():
            print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}")
