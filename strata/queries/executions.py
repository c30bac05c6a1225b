"""Failure, retry and duration reports built from the orchestrator's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import executions
from strata.session import new_scratch_path
from strata.sources.outbox import post_once
from strata.sources.tables import read_table


def execution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each execution's progress and outcome from the event log.

    ``outcome`` is succeeded if the gold stage succeeded, failed after a terminal failure, and
    unfinished otherwise. Missing events are not inferred.
    """
    return executions.summarize_executions(read_table(spark, data_dir, "stage_events"))


def failure_notifications(
    spark: SparkSession, data_dir: str, outbox_path: str | None = None
) -> DataFrame:
    """Write one notification per terminally failed execution to an outbox, without sending it.

    Failures resolved by a retry do not alert. Each notification includes the terminal error and the
    errors that preceded it. Returns the entire outbox. Reruns on the same outbox are idempotent.
    """
    notifications_df = executions.build_failure_notices(
        read_table(spark, data_dir, "stage_events")
    )
    return post_once(
        notifications_df,
        outbox_path or new_scratch_path(spark, "outbox"),
        executions.EXECUTION_KEY,
    )


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's failed runs into outages that end when gold succeeds again.

    Returns one row per outage with its start time, terminal failure count, recovery time and
    duration. Recovery time and duration are null for ongoing outages.
    """
    return executions.find_outages(read_table(spark, data_dir, "stage_events"))


def stage_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry counts, recoveries and backoff time per day and stage.

    Use this to evaluate the retry policy. Each stage run is classified as successful on the first
    attempt, recovered by a retry or not succeeded.
    """
    return executions.retry_report(read_table(spark, data_dir, "stage_events"))


def stamp_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile run timestamps with the success events in the log.

    A timestamp without a logged success suggests a manual edit. A success without a timestamp
    suggests a lost write, or a future timestamp that causes the stage to be skipped every day.
    Returns one row per mismatched feed, stage and day, with the mismatch type in ``problem``.
    """
    events_df = read_table(spark, data_dir, "stage_events")
    return executions.find_stamp_mismatches(
        events_df, read_table(spark, data_dir, "run_updates")
    )


def approx_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each stage's successful attempts.

    Use this to set timeouts. Returns one row per stage with its exact attempt count and its p50,
    p90 and p99 durations in seconds.
    """
    return executions.duration_quantiles(read_table(spark, data_dir, "stage_events"))
