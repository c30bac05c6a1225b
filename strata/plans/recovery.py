"""Repair and backfill jobs for recovering a lake from bad data or missed runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.gold import counts_by_day
from strata.operators.history import (
    DATE,
    RECORD_ID,
    SNAPSHOT_KEY,
    get_latest_valid_snapshots,
    get_latest_records,
    records_as_of,
    withdrawn_keys,
)
from strata.operators.keyed import lookup_join
from strata.operators.partitions import normalize_partition_spellings
from strata.operators.quality import check_quality_by_group
from strata.operators.repair import keep_most_complete, route_by_key
from strata.operators.transform import nullify_empty_partition_values, count_groups
from strata.plans.anonymized_copy import write_anonymized
from strata.session import materialize, create_local_df
from strata.sources import catalog, merge
from strata.sources.bronze import pages_of_bodies
from strata.sources.lake import Lake
from strata.sources.layers import Layer
from strata.spec import FEED_COLUMN


def bootstrap_lake(
    lake: Lake, bodies: DataFrame, run_state: DataFrame, secret: bytes | None = None
) -> None:
    """Initialize a new lake from one stored ``body`` per feed and import the feeds' run timestamps.

    Both silver layers include every parseable snapshot; gold only those that pass the quality checks.
    """
    lake.claim_for_feeds()
    lake.bronze.replace_feeds(pages_of_bodies(bodies), bodies)
    lake.silver.replace(lake.bronze.records(lake.spec.schema))
    silver_df = lake.silver.read()
    write_anonymized(lake.silver_anom, silver_df, lake.spec.sensitive, secret)
    valid_feeds_df = check_quality_by_group(
        silver_df, lake.spec.key, [FEED_COLUMN]
    ).filter(F.col("verdict") == "pass")
    counts_df = count_groups(silver_df, [FEED_COLUMN, *lake.spec.group_by])
    lake.gold.replace(
        lookup_join(counts_df, valid_feeds_df, [FEED_COLUMN], "left_semi")
    )
    for layer in lake.published.values():
        catalog.register(layer)
    lake.run_state.replace(run_state)


def quarantine_bad_keys(lake: Lake, df: DataFrame) -> tuple[Layer, Layer]:
    """Split rows into accepted and quarantine layers based on the key checks.

    All rows with a duplicate key are quarantined, since the correct one cannot be determined. The
    quarantine is partitioned by failure reason (``route``). Rerunning overwrites both layers.
    """
    routed_df = route_by_key(
        nullify_empty_partition_values(df, lake.spec.partition_by), lake.row_key
    )
    accepted = lake.layer("silver_accepted", df.schema)
    quarantine = lake.layer("silver_quarantine", routed_df.schema, ["route"])
    accepted.replace(routed_df.filter(F.col("route") == "accepted"))
    quarantine.replace(routed_df.filter(F.col("route") != "accepted"))
    return accepted, quarantine


def deduplicate_silver(lake: Lake) -> None:
    """Deduplicate silver, keeping the most complete row for each non-null key."""
    merge.rewrite(lake.silver, lambda df: keep_most_complete(df, lake.row_key))


def quarantine_silver(lake: Lake) -> None:
    """Move rows that fail the key checks from silver to ``set_aside/``, with the failure reason.

    Each repair writes to its own directory, so previously quarantined rows are never overwritten.
    """

    def quarantine_invalid_rows(df: DataFrame) -> DataFrame:
        routed_df = route_by_key(df, lake.row_key)
        quarantine_path = (
            f"{lake.path('set_aside')}/repair={datetime.now():%Y%m%dT%H%M%S%f}"
        )
        routed_df.filter(F.col("route") != "accepted").write.parquet(quarantine_path)
        return routed_df.filter(F.col("route") == "accepted")

    merge.rewrite(lake.silver, quarantine_invalid_rows)


def unify_silver_spellings(lake: Lake) -> None:
    """Merge silver partitions whose values differ only in case or leading and trailing spaces."""
    merge.rewrite(
        lake.silver,
        lambda df: normalize_partition_spellings(df, lake.spec.partition_by),
    )


# In-place silver repairs. Bronze is not modified, so republishing silver reverts any of them.
REPAIRS = {
    "deduplicate": deduplicate_silver,
    "quarantine": quarantine_silver,
    "spellings": unify_silver_spellings,
}


def upsert_latest_records(lake: Lake, history: DataFrame) -> None:
    """Upsert the latest archived record for each key into silver."""
    projected_df = history.select(RECORD_ID, DATE, *lake.silver.schema.fieldNames())
    merge.upsert(
        lake.silver, get_latest_records(projected_df, lake.row_key), lake.row_key
    )


def restore_silver(lake: Lake, history: DataFrame, as_of_date: date) -> None:
    """Restore silver to its state at the end of ``as_of_date``, as recorded in the archive."""
    lake.silver.replace(records_as_of(history, as_of_date, lake.spec.columns))
    catalog.register(lake.silver)


def erase_withdrawn(archive: Layer, key: Sequence[str], recent: int = 3) -> None:
    """Delete all records whose key is absent from the last ``recent`` snapshots of every feed.

    Only affected partitions are rewritten, and only retained records are staged.
    """
    merge.finish_interrupted_merge(archive)
    withdrawn_df = materialize(
        withdrawn_keys(archive.read(), key, recent), "withdrawn-keys"
    )
    merge.upsert(
        archive, create_local_df(archive.spark, [], archive.schema), key, withdrawn_df
    )


def publish_last_good(lake: Lake, history: DataFrame) -> Layer:
    """Publish each feed's latest archived snapshot that passes the key checks.

    The checks read only the keys and finish before any row is written.
    """
    snapshots_df = materialize(
        get_latest_valid_snapshots(history, lake.spec.key), "good-snapshots"
    )
    # Keys are unique in these snapshots, so identical rows can only be duplicate deliveries.
    df = lookup_join(
        history.select(*SNAPSHOT_KEY, *lake.spec.columns), snapshots_df, SNAPSHOT_KEY
    ).distinct()
    layer = lake.layer("silver_last_good", df.schema)
    layer.replace(df)
    catalog.register(layer)
    return layer


def backfill_gold(
    lake: Lake, history: DataFrame, days: Sequence[date] | None = None
) -> Layer:
    """Backfill daily gold counts for the given days, or for all archived days by default.

    Other days are left unchanged, as are days before the archive's first snapshot.
    """
    history = nullify_empty_partition_values(history, lake.spec.partition_by)
    counts_df = counts_by_day(history, lake.spec.group_by, days)
    layer = lake.layer("gold_by_day", counts_df.schema, ["gold_date"], "layer_gold")
    layer.replace_partitions(counts_df)
    catalog.register(layer)
    return layer
