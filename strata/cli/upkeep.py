"""Maintenance commands that modify a lake between daily runs."""

from __future__ import annotations

from argparse import Action, Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.cli.common import add_command, assignment, open_lake_from_options
from strata.plans import migration, recovery
from strata.sources import catalog, compaction, merge
from strata.sources.lake import Lake
from strata.sources.tables import history_schema

_HISTORY_HELP = "Parquet archive of delivered records"


def add_commands(subparsers: Action) -> None:
    """Register the maintenance subcommands."""
    add_command(subparsers, repair).add_argument("method", choices=recovery.REPAIRS)

    add_command(subparsers, upsert).add_argument(
        "--history", required=True, help=_HISTORY_HELP
    )

    parser = add_command(subparsers, reload)
    parser.add_argument("partition", nargs="+", type=assignment, metavar="COLUMN=VALUE")

    parser = add_command(subparsers, backfill)
    parser.add_argument("--history", required=True, help=_HISTORY_HELP)
    parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )

    parser = add_command(subparsers, compact)
    parser.add_argument("--history", required=True, help=f"partitioned {_HISTORY_HELP}")
    parser.add_argument("--max-rows-per-file", type=int, default=1_000_000)

    parser = add_command(subparsers, restore)
    parser.add_argument("day", type=date.fromisoformat)
    parser.add_argument("--history", required=True, help=_HISTORY_HELP)

    parser = add_command(subparsers, erase_withdrawn)
    parser.add_argument("--history", required=True, help=f"partitioned {_HISTORY_HELP}")
    parser.add_argument(
        "--recent", type=int, default=3, help="snapshots per feed that count"
    )

    add_command(subparsers, add_columns).add_argument(
        "columns", help='such as "verified boolean"'
    )
    add_command(subparsers, expire)
    add_command(subparsers, recover)


def _read_history(lake: Lake, options: Namespace) -> DataFrame:
    return lake.spark.read.schema(history_schema(lake.spec)).parquet(options.history)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Repair silver in place so a run that failed its quality checks can resume.

    deduplicate keeps the most complete row per key. quarantine moves all rows with a null or
    duplicate key to set_aside/. spellings merges partitions that differ only in case or in leading
    and trailing spaces.
    """
    recovery.REPAIRS[options.method](open_lake_from_options(spark, options))


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest record for each key into silver."""
    lake = open_lake_from_options(spark, options)
    recovery.upsert_latest_records(lake, _read_history(lake, options))


def reload(spark: SparkSession, options: Namespace) -> None:
    """Reload selected silver partitions from bronze, e.g. for one country."""
    lake = open_lake_from_options(spark, options)
    partition_values = {name: value or None for name, value in options.partition}
    merge.reload_partition(
        lake.silver, lake.bronze.records(lake.spec.schema), partition_values
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill historical daily snapshots of gold into gold_by_day/."""
    lake = open_lake_from_options(spark, options)
    recovery.backfill_gold(lake, _read_history(lake, options), options.days)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of an archive to compacted/, in as few files as the limit allows."""
    lake = open_lake_from_options(spark, options)
    target = lake.layer("compacted", history_schema(lake.spec))
    compaction.compact(
        replace(target, path=options.history), target, options.max_rows_per_file
    )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore silver to its state at the end of a given day."""
    lake = open_lake_from_options(spark, options)
    recovery.restore_silver(lake, _read_history(lake, options), options.day)


def erase_withdrawn(spark: SparkSession, options: Namespace) -> None:
    """Rewrite an archive to purge records whose keys no longer appear in any feed."""
    lake = open_lake_from_options(spark, options)
    archive = replace(
        lake.layer("archive", history_schema(lake.spec)), path=options.history
    )
    recovery.erase_withdrawn(archive, lake.spec.key, options.recent)


def add_columns(spark: SparkSession, options: Namespace) -> None:
    """Add typed columns to silver and backfill them from bronze."""
    migration.add_columns(
        open_lake_from_options(spark, options), StructType.fromDDL(options.columns)
    )


def expire(spark: SparkSession, options: Namespace) -> None:
    """Consolidate current bronze snapshots into one directory and list deletable directories."""
    for directory in open_lake_from_options(spark, options).bronze.expire():
        print(directory)


def recover(spark: SparkSession, options: Namespace) -> None:
    """Complete interrupted merges so the affected layers can be read again."""
    for layer in open_lake_from_options(spark, options).published.values():
        if layer.unfinished_merges():
            merge.finish_interrupted_merge(layer)
            catalog.register(layer)
