"""Run state jobs that track last-run timestamps, due stages and stale layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.operators import stamps
from strata.queries.defaults import FIRST_LOGGED_DAY, LAST_LOGGED_DAY, RUN_DAY
from strata.session import new_scratch_path
from strata.sources.run_state import RunState
from strata.sources.tables import read_table


def run_state_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current run timestamp for each feed and stage from the update log.

    The last write wins, even if its timestamp is older or missing. Each row contains that update
    unchanged, plus the write count.
    """
    return stamps.get_latest_writes(read_table(spark, data_dir, "run_updates"))


def run_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update log into the stored run state and return the result.

    Each update sets the timestamp for one feed and stage, leaving the others unchanged. New feeds
    are inserted, and unknown stages are ignored. The upsert is idempotent.
    """
    state = RunState(spark, new_scratch_path(spark, "run-state"))
    state.replace(read_table(spark, data_dir, "run_parameters"))
    state.merge(read_table(spark, data_dir, "run_updates"))
    return state.read()


def stages_due(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Determine whether each stage of each feed is due to run on the given day.

    ``reason`` is never or earlier (due), today or future (not due), or malformed. For a malformed
    timestamp, ``due`` is null and the stage fails instead of guessing.
    """
    state_df = read_table(spark, data_dir, "run_parameters")
    return stamps.stages_due(
        state_df, read_table(spark, data_dir, "api_responses"), run_day
    )


def run_health_view(
    spark: SparkSession, data_dir: str, batch_day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Return each feed's five stage timestamps and the number of stages completed on the batch day.

    Returns one row per feed in the update log. A feed is ``healthy`` if all five of its current
    timestamps fall on ``batch_day``.
    """
    return stamps.build_health_view(
        read_table(spark, data_dir, "run_updates"), batch_day
    )


def stale_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages that are stale relative to their upstream dependencies.

    The once-per-day check evaluates each stage independently and cannot detect this. Returns one
    row per stale feed and stage, with a ``reason`` of unstamped, older or upstream_stale.
    """
    state_df = read_table(spark, data_dir, "run_parameters")
    updates_df = read_table(spark, data_dir, "run_updates")
    return stamps.find_stale_stages(stamps.apply_writes(state_df, updates_df))


def stage_stamp_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency between consecutive stages and from bronze to gold.

    Timestamps mark stage starts, so latency includes a stage's runtime and the wait for the next
    stage. Returns one row per day and stage pair, with the mean and maximum latency across feeds,
    using each feed's earliest timestamp per stage that day.
    """
    return stamps.compute_stage_latencies(read_table(spark, data_dir, "run_updates"))


def missed_run_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = LAST_LOGGED_DAY,
) -> DataFrame:
    """Find the date ranges in which gold was not published for each feed.

    Returns one row per range of consecutive missed days within the period. A range that includes
    ``last_day`` is ``ongoing`` and needs attention.
    """
    state_df = read_table(spark, data_dir, "run_parameters")
    updates_df = read_table(spark, data_dir, "run_updates")
    return stamps.missed_days(state_df, updates_df, first_day, last_day)
