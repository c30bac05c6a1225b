"""Load, maintain and query medallion tables.

The exit code is 0 on success and 3 if a table or feed failed on bad data, which is not retryable.
Invalid arguments exit with code 2. Any other error exits with a traceback and code 1.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from strata.cli import daily, reports, streams, upkeep
from strata.cli.common import BAD_DATA
from strata.session import build_session, temporary_scratch

__all__ = ["BAD_DATA", "main"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.set_defaults(settings={})
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (daily, upkeep, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    if options.command == "jobs":
        reports.list_jobs(options)
        return 0
    spark = build_session(options.master, options.settings)
    with temporary_scratch(spark):
        return options.run(spark, options) or 0
