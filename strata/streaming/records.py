"""Streaming jobs over incoming records that follow the history schema.

Results do not depend on arrival order, duplicate deliveries or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.history import RECORD_ID, SNAPSHOT_KEY
from strata.operators.keyed import filter_by_keys, last_per_key, deduplicate_by_id
from strata.operators.transform import (
    anonymize,
    nullify_empty_partition_values,
    count_groups,
)
from strata.session import write_and_read
from strata.sources import catalog, files, merge
from strata.sources.lake import Lake
from strata.sources.versioned import KeyedTable
from strata.spec import FEED_COLUMN, GOLD_COUNT_COLUMN
from strata.streaming.job import StreamJob, upsert_stream

# Maximum rows per partition and batch in one ID range. Each range goes to a single archive write
# task, though a task may receive several ranges.
_ROWS_PER_WRITER = 1_000_000


def _conform_to_schema(records: DataFrame, lake: Lake) -> DataFrame:
    df = records.select(RECORD_ID, *SNAPSHOT_KEY, *lake.spec.columns)
    return nullify_empty_partition_values(df, lake.spec.partition_by)


def anonymized_archive(
    records: DataFrame, lake: Lake, secret: bytes | None = None
) -> StreamJob:
    """Append each record exactly once to ``anonymized_archive/``, with sensitive columns hashed.

    Hashing runs first, so plaintext never reaches shuffle files or the state store, which holds
    only record IDs. Use the same ``secret`` on every start, or always omit it.
    """
    anonymized_df = anonymize(
        _conform_to_schema(records, lake), lake.spec.sensitive, secret
    )
    archive = lake.layer("anonymized_archive", anonymized_df.schema)
    files.make_folder(lake.spark, archive.path)
    # Record IDs are unique here, so ID ranges split a skewed partition into bounded buckets.
    id_bucket = F.floor(F.col(RECORD_ID) / _ROWS_PER_WRITER)
    num_partitions = lake.spark.sparkContext.defaultParallelism
    writer = (
        deduplicate_by_id(archive.conform(anonymized_df), RECORD_ID)
        .repartition(num_partitions, *archive.partition_by, id_bucket)
        .writeStream.format("parquet")
        .partitionBy(*archive.partition_by)
        .option("path", archive.path)
    )
    return StreamJob(
        lake.spark, writer, lake.path("anonymized_archive_checkpoint"), archive.read
    )


def current_records(records: DataFrame, lake: Lake) -> StreamJob:
    """Maintain the latest record per key in ``current_records/``, ignoring stale late arrivals."""
    return upsert_stream(
        _conform_to_schema(records, lake),
        lake.path("current_records"),
        lambda df: history.get_latest_records(df, lake.spec.key),
    )


def key_violations(records: DataFrame, lake: Lake) -> StreamJob:
    """Track each snapshot's null and duplicate keys in ``key_violations/`` as records arrive."""
    key = lake.spec.key
    return upsert_stream(
        history.key_violations(records, key),
        lake.path("key_violations"),
        # Counts increase monotonically, so the highest count is the latest.
        lambda df: last_per_key(df, [*SNAPSHOT_KEY, *key], ["records"]),
    )


def current_gold(records: DataFrame, lake: Lake) -> StreamJob:
    """Keep the gold table in sync with the group counts of every feed's latest snapshot.

    Two intermediate tables track those snapshots: one holds each record's ID and group, the other
    the counts per feed. Each batch recomputes counts only for the affected feeds, then sums the
    per-feed counts into gold. Only gold partitions whose counts changed are rewritten.
    """
    group_by = lake.spec.group_by
    root = lake.path("gold_records")
    changes = _conform_to_schema(records, lake).select(
        RECORD_ID, *SNAPSHOT_KEY, *group_by
    )
    snapshots = KeyedTable(
        lake.spark, f"{root}/table", changes.schema, history.latest_snapshot_records
    )
    counts_schema = count_groups(
        snapshots.read(), [*SNAPSHOT_KEY, *group_by]
    ).schema.toNullable()
    counts = KeyedTable(
        lake.spark, f"{root}/counts", counts_schema, history.latest_snapshot_counts
    )
    catalog.create_table_if_missing(lake.gold)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        snapshots.upsert(batch_df)
        affected_df = snapshots.read(
            lambda df: filter_by_keys(
                df, batch_df.select(FEED_COLUMN).distinct(), FEED_COLUMN
            )
        )
        counts.upsert(count_groups(affected_df, [*SNAPSHOT_KEY, *group_by]))
        totals = (
            counts.read()
            .groupBy(*group_by)
            .agg(F.sum(GOLD_COUNT_COLUMN).alias(GOLD_COUNT_COLUMN))
        )
        merge.synchronize(lake.gold, write_and_read(totals, f"{root}/totals"))

    writer = changes.writeStream.foreachBatch(process_batch)
    return StreamJob(lake.spark, writer, f"{root}/checkpoint", lake.gold.read)
