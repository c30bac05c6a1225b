"""Streaming jobs that monitor pipeline runs from orchestrator events and run timestamp updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.stamps import is_due
from strata.operators import executions
from strata.operators.keyed import last_per_key
from strata.sources.lake import Lake
from strata.spec import FEED_COLUMN
from strata.streaming.job import StreamJob, upsert_stream


def attempt_durations(events: DataFrame, lake: Lake) -> StreamJob:
    """Pair each attempt's start and end events in ``attempts/``, regardless of arrival order.

    The target table stores the earliest start and end, so the query itself is stateless.
    """
    return upsert_stream(
        executions.extract_attempt_boundaries(events),
        lake.path("attempts"),
        executions.earliest_marks,
        executions.attempt_durations,
    )


def failure_rates(events: DataFrame, lake: Lake) -> StreamJob:
    """Maintain each stage's failure rate over sliding one-hour windows in ``failure_rates/``."""
    return upsert_stream(
        executions.failure_rates(events),
        lake.path("failure_rates"),
        # Counts increase monotonically, so the highest count is the latest.
        lambda df: last_per_key(df, ["window_start", "stage"], ["ended"]),
    )


def current_stamps(writes: DataFrame, lake: Lake, run_day: date) -> StreamJob:
    """Maintain the last written run timestamp per feed and stage in ``current_stamps/``.

    ``due`` is computed at read time because it changes with the run date even without new data.
    """
    return upsert_stream(
        writes.select(FEED_COLUMN, "stage", "seq", "run_ts"),
        lake.path("current_stamps"),
        lambda df: last_per_key(df, [FEED_COLUMN, "stage"], ["seq"]),
        lambda df: df.withColumn("due", is_due(F.col("run_ts"), run_day)),
    )
