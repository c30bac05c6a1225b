"""Arguments and helpers shared by the CLI commands."""

from __future__ import annotations

import inspect
import json
from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strata.sources.lake import Lake
from strata.spec import LISTINGS, TableSpec

# Exit code for bad data, which an orchestrator should report instead of retrying.
BAD_DATA = 3

Command = Callable[[SparkSession, Namespace], int | None]


def add_command(
    subparsers: Action, handler: Command, on_lake: bool = True
) -> ArgumentParser:
    """Register a subcommand using the name and docstring of ``handler``."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(run=handler)
    if on_lake:
        parser.add_argument("--lake", required=True, help="root folder of the lake")
        parser.add_argument(
            "--spec", type=Path, help="JSON description of another table"
        )
    return parser


def open_lake_from_options(
    spark: SparkSession, options: Namespace, per_feed: bool = False
) -> Lake:
    """Open the lake at ``--lake`` for the table in ``--spec`` (default: listings)."""
    spec = LISTINGS
    if options.spec:
        spec = TableSpec.from_mapping(json.loads(options.spec.read_text()))
    return Lake(spark, options.lake, spec, per_feed)


def add_secret_argument(parser: ArgumentParser) -> None:
    """Add the ``--secret-file`` argument used by ``read_secret``."""
    parser.add_argument(
        "--secret-file", type=Path, help="anonymise with the key in this file"
    )


def read_secret(options: Namespace) -> bytes | None:
    """The key in ``--secret-file``, without the line break that editors add."""
    return (
        options.secret_file.read_bytes().rstrip(b"\r\n")
        if options.secret_file
        else None
    )


def add_output_argument(parser: ArgumentParser) -> None:
    """Add the ``--output`` argument used by ``write_or_show``."""
    parser.add_argument(
        "--output", help="new Parquet folder for all rows (default: show a few)"
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    """Write ``df`` as Parquet to ``--output`` if set; otherwise show the first rows."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` argument into a ``(name, value)`` tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
