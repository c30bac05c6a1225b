"""Streaming jobs that replay a stored table in micro-batches and return the final output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.queries.defaults import LAST_LOGGED_DAY
from strata.sources.lake import Lake
from strata.sources.tables import SCHEMAS, table_path
from strata.spec import GOLD_COUNT_COLUMN, LISTINGS
from strata.streaming import operations, records, responses
from strata.streaming.job import StreamJob
from strata.streaming.replay import replay


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[DataFrame, Lake], StreamJob],
) -> DataFrame:
    source = replay(spark, table_path(data_dir, table), SCHEMAS[table])
    return job_factory(source.rows, Lake.scratch(spark)).catch_up(
        source.state_partitions
    )


def stream_responses_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a feed's silver rows with each valid response and quarantine invalid responses.

    There is no once-per-day check: the latest fetch takes precedence regardless of arrival order,
    and an empty array deletes the feed's rows. Returns silver with each row's feed and response id.
    """
    return _run_replay(spark, data_dir, "api_responses", responses.current_silver)


def stream_anonymized_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize incoming records and append each to an archive exactly once.

    Gives developers access to the history without exposing names or phone numbers. Returns the
    archive, with one row per record regardless of duplicate or late delivery.
    """
    return _run_replay(spark, data_dir, "listing_history", records.anonymized_archive)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each listing, ignoring older records that arrive late.

    Returns one row per non-null id: the record with the latest snapshot date, with ties broken by
    highest record id.
    """
    return _run_replay(spark, data_dir, "listing_history", records.current_records)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold incrementally, retracting a feed's previous counts when a newer snapshot arrives.

    Late records are only counted if they belong to their feed's latest snapshot. Returns one row
    per type and location with at least one record.
    """
    gold_df = _run_replay(spark, data_dir, "listing_history", records.current_gold)
    return gold_df.select(*LISTINGS.group_by, GOLD_COUNT_COLUMN)


def stream_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate ids while a snapshot is still being ingested.

    This allows the source to be notified before its load finishes. Returns one row per snapshot and
    violating id, with its record count and lowest record id.
    """
    return _run_replay(spark, data_dir, "listing_history", records.key_violations)


def stream_run_state(
    spark: SparkSession, data_dir: str, run_day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Track the current run timestamp per feed and stage, and whether it is due on the given day.

    Updates may arrive out of order; the one with the highest ``seq`` takes precedence. ``due`` is
    null for a malformed timestamp.
    """
    job_factory = partial(operations.current_stamps, run_day=run_day)
    return _run_replay(spark, data_dir, "run_updates", job_factory)


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's failure rate over one-hour windows that slide every 15 minutes.

    A rising rate across feeds indicates a platform issue rather than a source issue. Returns one
    row per window and stage with a completed attempt. Late events still update their windows.
    """
    return _run_replay(spark, data_dir, "stage_events", operations.failure_rates)


def stream_attempt_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match start and end events to compute attempt durations and identify unfinished attempts.

    Returns one row per attempt. ``status`` is succeeded, failed or open. The duration is null if an
    event is missing or clock skew puts the end before the start.
    """
    return _run_replay(spark, data_dir, "stage_events", operations.attempt_durations)
