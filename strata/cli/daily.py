"""Commands for the daily run and its run state."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.cli.common import (
    BAD_DATA,
    add_command,
    add_output_argument,
    add_secret_argument,
    write_or_show,
    open_lake_from_options,
    read_secret,
)
from strata.plans import feed_run, table_run
from strata.sources.bronze import pages_of_files, pages_of_lines
from strata.sources.tables import SCHEMAS
from strata.spec import STAGES


def add_commands(subparsers: Action) -> None:
    """Register the ``run-table``, ``run-feeds``, ``state`` and ``reset`` subcommands."""
    parser = _add_run_arguments(add_command(subparsers, run_table))
    parser.add_argument(
        "--payloads", help="file or folder of files, each one JSON array"
    )
    parser.add_argument(
        "--json-lines", action="store_true", help="they hold an object per line"
    )

    parser = _add_run_arguments(add_command(subparsers, run_feeds))
    parser.add_argument("--responses", help="Parquet table of fetched responses")

    add_output_argument(add_command(subparsers, state))

    parser = add_command(subparsers, reset)
    parser.add_argument("--stages", nargs="+", choices=STAGES, required=True)
    parser.add_argument("--feeds", nargs="+", help="only these feeds (default: all)")


def _add_run_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time to stamp, whose date decides what is due (default: now)",
    )
    parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    add_secret_argument(parser)
    return parser


def run_table(spark: SparkSession, options: Namespace) -> int:
    """Run the due stages on one table's downloaded snapshot."""
    lake = open_lake_from_options(spark, options)

    def fetch() -> DataFrame:
        if not options.payloads:
            raise SystemExit("bronze is due, so --payloads is required")
        read_pages = pages_of_lines if options.json_lines else pages_of_files
        return read_pages(spark, options.payloads, lake.spec.name, lake.spec.schema)

    results = table_run.run_table(
        lake, fetch, options.run_time, options.stages, secret=read_secret(options)
    )
    for result in results:
        print(
            f"{result.stage}: {result.status}"
            + (f" ({result.error})" if result.error else "")
        )
    return BAD_DATA if any(result.error for result in results) else 0


def run_feeds(spark: SparkSession, options: Namespace) -> int:
    """Run the stages for each due feed independently."""
    lake = open_lake_from_options(spark, options, per_feed=True)
    responses_df = None
    if "bronze" in options.stages:
        if not options.responses:
            raise SystemExit("bronze is among the stages, so --responses is required")
        responses_df = spark.read.schema(SCHEMAS["api_responses"]).parquet(
            options.responses
        )
    secret = read_secret(options)
    failures_df = feed_run.run_feeds(
        lake, responses_df, options.run_time, secret, options.stages
    )
    totals = (
        failures_df.groupBy("stage", "reason")
        .count()
        .orderBy("stage", "reason")
        .collect()
    )
    for stage, reason, feed_count in totals:
        print(f"{stage}: {reason}: {feed_count} failed")
    return BAD_DATA if totals else 0


def state(spark: SparkSession, options: Namespace) -> None:
    """Show when each stage last succeeded."""
    write_or_show(open_lake_from_options(spark, options).run_state.read(), options)


def reset(spark: SparkSession, options: Namespace) -> None:
    """Clear the run timestamps of the given stages so they can rerun on the same day."""
    open_lake_from_options(spark, options).run_state.clear(
        options.stages, options.feeds
    )
