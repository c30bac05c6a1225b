"""Data quality checks that gate the gold layer: unique keys, non-null keys and a non-empty table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.session import create_local_df
from strata.spec import FEED_COLUMN

# Maximum number of duplicate keys reported by a failed check.
SAMPLE_SIZE = 20


@dataclass(frozen=True)
class QualityReport:
    """Quality check results. ``sample`` holds the most duplicated keys with their ``count``."""

    total_rows: int
    duplicate_keys: int
    null_keys: int
    verdict: str
    sample: tuple[Row, ...] = ()

    def check_unique(self) -> None:
        """Raise ``QualityError`` if any key is duplicated. Two null keys count as duplicates."""
        if self.duplicate_keys:
            examples = "; ".join(str(row.asDict()) for row in self.sample)
            raise QualityError(
                f"repeated keys: {self.duplicate_keys}, such as {examples}", self
            )

    def check_not_null(self) -> None:
        """Raise ``QualityError`` if any key column contains a null."""
        if self.null_keys:
            raise QualityError(f"rows with a null key: {self.null_keys}", self)

    def check_not_empty(self) -> None:
        """Raise ``QualityError`` if the table has no rows."""
        if not self.total_rows:
            raise QualityError("the table is empty", self)

    def check(self) -> None:
        """Raise ``QualityError`` for the first check that fails."""
        self.check_unique()
        self.check_not_null()
        self.check_not_empty()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the counts and the verdict as a single-row DataFrame."""
        return create_local_df(
            spark,
            [(self.total_rows, self.duplicate_keys, self.null_keys, self.verdict)],
            "total_rows bigint, duplicate_keys bigint, null_keys bigint, verdict string",
        )


class QualityError(Exception):
    """Raised when a table fails a quality check; ``report`` holds the metrics."""

    def __init__(self, message: str, report: QualityReport) -> None:
        super().__init__(message)
        self.report = report


def has_null_key(key: Sequence[str]) -> Column:
    """Return whether any key column is null. Empty strings are not treated as null."""
    return reduce(operator.or_, (F.col(name).isNull() for name in key))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row ``count``. Nulls compare equal."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def top_duplicate_keys(key_counts: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return the duplicate keys with the highest ``count``, breaking ties by ascending key."""
    key = [name for name in key_counts.columns if name != "count"]
    return (
        key_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"), *key)
        .limit(limit)
    )


def _quality_metric_exprs(key: Sequence[str]) -> list[Column]:
    """Build the aggregates that compute the quality metrics and verdict from per-key row counts."""
    total = F.coalesce(F.sum("count"), F.lit(0))
    duplicates = F.count_if(F.col("count") > 1)
    nulls = F.coalesce(F.sum(F.when(has_null_key(key), F.col("count"))), F.lit(0))
    verdict = (
        F.when(duplicates > 0, "duplicate")
        .when(nulls > 0, "null")
        .when(total == 0, "empty")
    )
    return [
        total.alias("total_rows"),
        duplicates.alias("duplicate_keys"),
        nulls.alias("null_keys"),
        verdict.otherwise("pass").alias("verdict"),
    ]


def quality_report(df: DataFrame, key: Sequence[str]) -> QualityReport:
    """Run all quality checks on a table with one scan of its key columns and one shuffle.

    The metrics and the sample are two branches of one query, so they can reuse that shuffle.
    """
    key_counts = df.groupBy(*key).count()
    metrics = key_counts.agg(F.struct(*_quality_metric_exprs(key)).alias("figures"))
    duplicates = top_duplicate_keys(key_counts).select(F.struct("*").alias("repeat"))
    results = metrics.unionByName(duplicates, allowMissingColumns=True).collect()
    (totals,) = (row.figures for row in results if row.figures)
    return QualityReport(
        *totals, sample=tuple(row.repeat for row in results if row.repeat)
    )


def check_quality_by_group(
    df: DataFrame, key: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute the quality metrics and verdict independently for each group, such as a feed."""
    return (
        df.groupBy(*group_by, *key)
        .count()
        .groupBy(*group_by)
        .agg(*_quality_metric_exprs(key))
    )


def count_null_keys_by_group(
    df: DataFrame, key: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return the count and fraction of null-key rows for each group that has any."""
    return (
        df.groupBy(*group_by)
        .agg(
            F.count_if(has_null_key(key)).alias("null_keys"),
            F.count("*").alias("total_rows"),
        )
        .filter(F.col("null_keys") > 0)
        .withColumn("null_share", F.col("null_keys") / F.col("total_rows"))
    )


def find_cross_feed_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys found in multiple feeds, with the first and last feed by name.

    Keys can be duplicated across feeds even when each feed passes the checks on its own.
    """
    return (
        df.filter(~has_null_key(key))
        .groupBy(*key)
        .agg(
            F.count_distinct(FEED_COLUMN).alias("feeds"),
            F.count("*").alias("row_count"),
            F.min(FEED_COLUMN).alias("first_feed"),
            F.max(FEED_COLUMN).alias("last_feed"),
        )
        .filter(F.col("feeds") > 1)
    )
