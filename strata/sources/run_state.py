"""Persisted run state: one row per feed, with the timestamp of each stage's last successful run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import is_due, stamp_column, datetime_to_stamp
from strata.operators.stamps import apply_writes
from strata.session import create_local_df
from strata.sources.tables import SCHEMAS
from strata.sources.versioned import VersionedTable
from strata.spec import FEED_COLUMN, STAGES


class MalformedTimestampError(ValueError):
    """Raised when a stored timestamp cannot be parsed to determine whether its stage is due."""


def _get_stage_column(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"unknown stage: {stage}")
    return stamp_column(stage)


class RunState(VersionedTable):
    """State table that each stage checks to determine whether it has already run today."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, SCHEMAS["run_parameters"])

    def merge(self, updates_df: DataFrame) -> None:
        """Apply updates (``seq``, ``table_name``, ``stage``, ``run_ts``) using last-write-wins."""
        self.replace(apply_writes(self.read(), updates_df))

    def stamp_feeds(self, stage: str, timestamps_df: DataFrame) -> None:
        """Upsert a stage's timestamps from a DataFrame with one ``run_ts`` per ``table_name``."""
        column = _get_stage_column(stage)
        state_df = self.read().join(
            timestamps_df.select(FEED_COLUMN, "run_ts"), FEED_COLUMN, "full"
        )
        self.replace(state_df.withColumn(column, F.coalesce("run_ts", column)))

    def stamp(self, table_name: str, stage: str, started_at: datetime) -> None:
        """Record a successful run of a stage for one table."""
        rows = [(table_name, datetime_to_stamp(started_at))]
        self.stamp_feeds(
            stage,
            create_local_df(self.spark, rows, f"{FEED_COLUMN} string, run_ts string"),
        )

    def clear(
        self, stages: Iterable[str], feed_names: Sequence[str] | None = None
    ) -> None:
        """Reset the timestamps of ``stages`` for the given feeds (default: all), making them due."""
        should_keep = (
            F.lit(False)
            if feed_names is None
            else ~F.col(FEED_COLUMN).isin(*feed_names)
        )
        timestamp_columns = {
            column: F.when(should_keep, F.col(column))
            for column in map(_get_stage_column, stages)
        }
        self.replace(self.read().withColumns(timestamp_columns))

    def stamps_of(self, table_name: str) -> dict[str, str | None]:
        """Return a table's raw stored timestamp for each stage."""
        row = self.read().filter(F.col(FEED_COLUMN) == table_name).first()
        return {stage: row[stamp_column(stage)] if row else None for stage in STAGES}

    def is_due(self, table_name: str, stage: str, run_day: date) -> bool:
        """Return whether a table's stage still needs to run on ``run_day``."""
        last_run_ts = F.col(_get_stage_column(stage))
        state_df = self.read().filter(F.col(FEED_COLUMN) == table_name)
        raw_timestamp, due = state_df.select(
            last_run_ts, is_due(last_run_ts, run_day)
        ).first() or (None, True)
        if due is None:
            raise MalformedTimestampError(
                f"the {stage} stamp of {table_name} is malformed: {raw_timestamp!r}"
            )
        return due
