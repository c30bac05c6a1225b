"""Reports and tables derived from the snapshot archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.operators import history, sketches
from strata.operators.history import DATE
from strata.operators.transform import nullify_empty_partition_values
from strata.plans.recovery import erase_withdrawn, restore_silver
from strata.queries.defaults import RESTORED_DAY
from strata.sources import catalog
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import LISTINGS

ROLLUP_LEVELS = {
    "day_country": (DATE, "country"),
    "day": (DATE,),
    "country": ("country",),
    "all": (),
}


def quality_verdict_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on every archived snapshot of every feed at once.

    Shows which feeds fail and when they started failing. Returns one row per feed and date with the
    same metrics and verdict as ``quality_gate``. Redelivered records are counted once.
    """
    return history.validate_snapshots(
        read_table(spark, data_dir, "listing_history"), LISTINGS.key
    )


def snapshot_volume_anomalies(
    spark: SparkSession, data_dir: str, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Flag snapshots whose row count deviates sharply from their feed's recent baseline.

    A truncated or doubled delivery can pass every key check. Returns one row per snapshot.
    ``baseline`` is the median row count of up to seven preceding snapshots and requires at least
    three. A snapshot is low below ``min_ratio * baseline`` and high above ``max_ratio * baseline``.
    """
    return history.detect_volume_anomalies(
        read_table(spark, data_dir, "listing_history"), min_ratio, max_ratio
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change data feed of added, removed and changed listings from full daily snapshots.

    Consumers can apply the changes incrementally instead of reloading. Each snapshot is
    deduplicated to the last record per id and compared with its feed's previous snapshot. Returns
    one row per id that differs, with the changed columns.
    """
    return history.detect_changes(
        read_table(spark, data_dir, "listing_history"), LISTINGS
    )


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with one row per listing version and its validity period.

    This preserves the history lost to daily overwrites. A version spans consecutive snapshots of a
    feed in which an id has the same values. ``valid_to`` is exclusive, and null for the current
    version.
    """
    versions_df = history.versions(
        read_table(spark, data_dir, "listing_history"), LISTINGS
    )
    layer = Lake.scratch(spark).layer("versions", versions_df.schema, ["valid_from"])
    layer.replace(versions_df)
    catalog.register(layer)
    return layer.read()


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = RESTORED_DAY
) -> DataFrame:
    """Restore silver to a point in time, to roll back a bad load or audit an old report.

    Overwrites silver with each feed's latest snapshot, using only records received by the end of
    ``as_of_date``. Registers the table and reads it back through the catalog.
    """
    lake = Lake.scratch(spark, per_feed=True)
    restore_silver(lake, read_table(spark, data_dir, "listing_history"), as_of_date)
    return spark.table(lake.silver.table)


def archive_erase_withdrawn(
    spark: SparkSession, data_dir: str, lookback_snapshots: int = 3
) -> DataFrame:
    """Purge all archived records of listings that no feed delivers any more.

    Names and phone numbers should not be retained after removal at the source. An id keeps its full
    history while it appears in any of a feed's latest ``lookback_snapshots`` snapshots. Records
    with a null id are also retained. Returns the rewritten archive.
    """
    history_df = read_table(spark, data_dir, "listing_history").distinct()
    archive = Lake.scratch(spark).layer("archive", history_df.schema)
    archive.replace(history_df)
    erase_withdrawn(archive, LISTINGS.key, lookback_snapshots)
    return archive.read()


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records to show how long a day's data takes to become complete.

    Returns one row per snapshot date and number of days late, with record and feed counts and the
    cumulative share of that date's records received.
    """
    return history.arrival_delays(read_table(spark, data_dir, "listing_history"))


def gold_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing type transitions per country.

    Gold shows only net changes; this shows the underlying openings and closures. Returns one row
    per country and pair of types, comparing consecutive observations of a listing within a feed.
    """
    history_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "listing_history")
    )
    return history.transitions(
        history_df, LISTINGS.key, "brewery_type", "country"
    ).withColumnsRenamed(
        {"from_value": "from_type", "to_value": "to_type", "keys": "listings"}
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per day, per country and overall from stored HyperLogLog sketches.

    Distinct counts are not additive, but sketches can be merged, so coarser levels never rescan the
    archive. Returns one row per group at each of the ``ROLLUP_LEVELS``, typically accurate to 1%.
    """
    history_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "listing_history")
    )
    sketches_df = sketches.build_hll_sketches(
        history_df, "id", ROLLUP_LEVELS["day_country"]
    )
    layer = Lake.scratch(spark).layer("id_summaries", sketches_df.schema, [DATE])
    layer.replace(sketches_df)
    estimates_df = sketches.estimate_distinct_counts(layer.read(), ROLLUP_LEVELS)
    return estimates_df.withColumnRenamed("estimate", "approx_listings")
