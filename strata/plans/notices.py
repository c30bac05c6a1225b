"""Failure notifications for pipeline runs.

Notifications are written to the lake's ``outbox/`` for an email or paging service to deliver; this
module sends nothing itself. Each has ``table_name``, ``stage``, a ``reason`` code for routing, a
human-readable ``message`` and the run timestamp ``run_ts``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.stamps import datetime_to_stamp
from strata.session import create_local_df
from strata.sources.lake import Lake
from strata.sources.outbox import post_once
from strata.spec import FEED_COLUMN

FAILURE_SCHEMA = f"{FEED_COLUMN} string, stage string, reason string, message string"

# Fetch failure reasons. Notifications report all of them as "no_payload".
FETCH_FAILURE_REASONS = (
    "no_response",
    "no_answer",
    "http_error",
    "not_array",
    "bad_element",
)


def summarize_error(error: Exception) -> str:
    """Return the exception type and first lines of its message, without the JVM stack trace."""
    lines = str(error).split("\n\tat ")[0].splitlines()
    return " ".join([f"{type(error).__name__}:", *lines[:3]])


def post_failures(lake: Lake, run_time: datetime, failures: DataFrame) -> None:
    """Write one notification per failed feed. Idempotent for retries with the same ``run_time``."""
    reason = F.when(
        F.col("reason").isin(*FETCH_FAILURE_REASONS), "no_payload"
    ).otherwise(F.col("reason"))
    notifications_df = failures.withColumns(
        {"reason": reason, "run_ts": F.lit(datetime_to_stamp(run_time))}
    )
    post_once(
        notifications_df,
        lake.path("outbox"),
        [FEED_COLUMN, "stage", "reason", "run_ts"],
    )


def post_failure(
    lake: Lake, run_time: datetime, stage: str, reason: str, error: Exception
) -> None:
    """Write a notification for a table-level failure."""
    failure_rows = [(lake.spec.name, stage, reason, summarize_error(error))]
    post_failures(
        lake, run_time, create_local_df(lake.spark, failure_rows, FAILURE_SCHEMA)
    )


def read_notices(lake: Lake) -> DataFrame:
    """Read all notifications from the outbox."""
    reader = lake.spark.read.schema(f"{FAILURE_SCHEMA}, run_ts string")
    return reader.option("recursiveFileLookup", "true").parquet(lake.path("outbox"))
