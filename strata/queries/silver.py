"""Jobs that publish, incrementally update and repair the silver layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.partitions import normalize_partition_spellings
from strata.operators.repair import keep_most_complete
from strata.operators.transform import nullify_empty_partition_values
from strata.plans.migration import add_columns
from strata.plans.recovery import (
    publish_last_good,
    quarantine_bad_keys,
    upsert_latest_records,
)
from strata.plans.table_run import publish_silver
from strata.queries.defaults import COUNTRY, NEW_COLUMNS, RUN_TIME
from strata.session import create_local_df
from strata.sources import merge
from strata.sources.bronze import pages_of_bodies, parse_records
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import LISTINGS, LOCATION


def silver_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the bronze snapshot as a Parquet table partitioned by country and state.

    Each JSON object in a valid payload becomes a row; malformed payloads are reported. No cleaning
    is applied, so quality checks run on the data as delivered. Registers the table, records the run
    timestamp and returns the table read back from storage.
    """
    lake = Lake.scratch(spark)
    payloads_df = read_table(spark, data_dir, "bronze_objects")
    lake.bronze.replace(pages_of_bodies(payloads_df), strict=False)
    publish_silver(lake, run_time)
    return lake.silver.read()


def silver_once_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage twice on one day and once on the next, returning the state after each.

    Demonstrates that retries are safe: the second run receives newer data one second before
    midnight and is still skipped, while the third overwrites the table. Each row contains the run
    status, the stored timestamp, and silver's row and partition counts.
    """
    lake = Lake.scratch(spark)
    newer_df = parse_records(read_table(spark, data_dir, "bronze_objects"))
    runs = [
        (
            datetime(2025, 5, 31, 6, 0, 0),
            read_table(spark, data_dir, "brewery_listings"),
        ),
        (datetime(2025, 5, 31, 23, 59, 59), newer_df),
        (datetime(2025, 6, 1, 0, 0, 0), newer_df),
    ]
    results = []
    for run_number, (run_time, snapshot_df) in enumerate(runs, 1):
        status = publish_silver(lake, run_time, snapshot_df).status
        last_run_ts = lake.run_state.stamps_of(LISTINGS.name)["silver"]
        counts_df = lake.silver.read().agg(
            F.count("*"), F.count_distinct(F.struct(*LOCATION))
        )
        results.append((run_number, status, last_run_ts, *counts_df.first()))
    return create_local_df(
        spark,
        results,
        "start_number int, status string, stamp string, silver_rows bigint, partition_count bigint",
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest archived record for each id into silver instead of overwriting the table.

    The latest record is chosen by snapshot date, then by highest record id. It replaces all rows
    with that id, across partitions. Rows with unmatched or null ids are preserved. Returns silver
    read back from storage.
    """
    lake = Lake.scratch(spark)
    lake.silver.replace(read_table(spark, data_dir, "brewery_listings"))
    upsert_latest_records(lake, read_table(spark, data_dir, "listing_history"))
    return lake.silver.read()


def silver_country_reload(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Reload one country's partitions from bronze and leave all other files untouched.

    This corrects a bad load for one country without a full table rewrite. Its state partitions that
    are no longer in bronze are dropped from storage and the catalog. Returns the full silver table
    read back from storage.
    """
    silver = Lake.scratch(spark).silver
    silver.replace(read_table(spark, data_dir, "brewery_listings"))
    snapshot_df = parse_records(read_table(spark, data_dir, "bronze_objects"))
    merge.reload_partition(silver, snapshot_df, {"country": country})
    return silver.read()


def silver_add_columns(
    spark: SparkSession, data_dir: str, columns: str = NEW_COLUMNS
) -> DataFrame:
    """Add typed columns to the registered silver table and backfill them from bronze.

    Feeds send new fields long before they are added to the silver schema, and bronze retains them
    all. Values whose JSON type does not match the column type become null. Returns the table read
    through the catalog.
    """
    lake = Lake.scratch(spark)
    payloads_df = read_table(spark, data_dir, "bronze_objects")
    lake.bronze.replace(pages_of_bodies(payloads_df), strict=False)
    publish_silver(lake, RUN_TIME)
    migrated_layer = add_columns(lake, StructType.fromDDL(columns))
    return spark.table(migrated_layer.table).select(*migrated_layer.schema.fieldNames())


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail the key checks and return every row with its route.

    Accepted rows pass the checks and can be promoted to gold. All rows with a duplicate id are
    quarantined because the correct one cannot be determined. ``route`` is accepted, null_key or
    duplicate_key.
    """
    listings_df = read_table(spark, data_dir, "brewery_listings")
    accepted, quarantine = quarantine_bad_keys(Lake.scratch(spark), listings_df)
    return (
        accepted.read().withColumn("route", F.lit("accepted")).union(quarantine.read())
    )


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by dropping null ids and keeping the most complete row for each id.

    Keeps the row with the fewest nulls, breaking ties by column values. Values from different rows
    are never combined. The operation is idempotent.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    silver = Lake.scratch(spark).silver
    silver.replace(keep_most_complete(listings_df, LISTINGS.key))
    return silver.read()


def silver_unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each location in silver to its most common spelling so it has a single partition.

    Spellings that differ only in case or surrounding spaces split gold's counts and cause lookups
    to miss rows. All rows are preserved, and only country and state may change. Returns silver read
    back from storage.
    """
    silver = Lake.scratch(spark).silver
    silver.replace(
        normalize_partition_spellings(
            read_table(spark, data_dir, "brewery_listings"), LOCATION
        )
    )
    return silver.read()


def silver_last_good_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's latest snapshot that passes the key checks, skipping failed ones.

    Consumers get slightly stale data instead of invalid data. Returns one row per published record,
    where ``newer_failed`` is the number of snapshots its feed is behind. Feeds with no passing
    snapshot are omitted.
    """
    history_df = read_table(spark, data_dir, "listing_history")
    return publish_last_good(Lake.scratch(spark), history_df).read()
