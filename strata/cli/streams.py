"""Streaming command that incrementally updates a table from a Parquet landing directory."""

from __future__ import annotations

from argparse import Action, Namespace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from strata.cli.common import (
    add_command,
    add_output_argument,
    add_secret_argument,
    write_or_show,
    open_lake_from_options,
    read_secret,
)
from strata.sources.tables import SCHEMAS, history_schema
from strata.streaming import operations, records, responses

# Maps each stream name to its job builder and the source table that defines its input schema.
_STREAMS = {
    "silver": (responses.current_silver, "api_responses"),
    "archive": (records.anonymized_archive, "listing_history"),
    "records": (records.current_records, "listing_history"),
    "gold": (records.current_gold, "listing_history"),
    "key-violations": (records.key_violations, "listing_history"),
    "stamps": (partial(operations.current_stamps, run_day=date.today()), "run_updates"),
    "failure-rates": (operations.failure_rates, "stage_events"),
    "attempts": (operations.attempt_durations, "stage_events"),
}


def add_commands(subparsers: Action) -> None:
    """Register the ``stream`` subcommand."""
    parser = add_command(subparsers, stream)
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    parser.add_argument("--files-per-batch", type=int, default=1_000)
    add_secret_argument(parser)
    add_output_argument(parser)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a streaming table with the files that have arrived since the last run."""
    lake = open_lake_from_options(spark, options)
    build_job, table = _STREAMS[options.name]
    if options.secret_file:
        if build_job is not records.anonymized_archive:
            raise SystemExit(
                f"the {options.name} stream anonymises nothing and takes no secret"
            )
        build_job = partial(build_job, secret=read_secret(options))
    schema = history_schema(lake.spec) if table == "listing_history" else SCHEMAS[table]
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    job = build_job(reader.parquet(options.inbox), lake)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        write_or_show(job.catch_up(), options)
