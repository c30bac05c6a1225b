"""Geographic rollups and point-in-time views of the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import DATE, RECORD_ID, SNAPSHOT_KEY, snapshot_calendar
from strata.operators.keyed import lookup_join
from strata.session import materialize
from strata.spec import GOLD_COUNT_COLUMN


def location_rollup(gold: DataFrame) -> DataFrame:
    """Roll up gold counts by state, country and world, with each type's share of its location."""
    type_column = "brewery_type"
    level = F.when(F.grouping("country") == 1, "world").when(
        F.grouping("state") == 1, "country"
    )
    location_key = ["rollup_level", "country", "state"]
    return (
        gold.groupingSets(
            [
                ("country", "state", type_column),
                ("country", type_column),
                (type_column,),
            ],
            "country",
            "state",
            type_column,
        )
        .agg(
            level.otherwise("state").alias("rollup_level"),
            F.sum(GOLD_COUNT_COLUMN).alias(GOLD_COUNT_COLUMN),
        )
        .select(*location_key, type_column, GOLD_COUNT_COLUMN)
        .withColumn(
            "location_total",
            F.sum(GOLD_COUNT_COLUMN).over(Window.partitionBy(*location_key)),
        )
        .withColumn("type_share", F.col(GOLD_COUNT_COLUMN) / F.col("location_total"))
    )


def counts_by_day(
    history: DataFrame, group_by: Sequence[str], days: Sequence[date] | None = None
) -> DataFrame:
    """Compute gold counts as of each ``gold_date``, defaulting to every snapshot date.

    A snapshot is valid from its date until the feed's next snapshot. Records are pre-aggregated per
    snapshot, so only the counts are joined to the calendar and exploded by day.
    """
    counts = history.groupBy(*SNAPSHOT_KEY, *group_by).agg(
        F.count_distinct(RECORD_ID).alias("records")
    )
    counts = materialize(counts, "snapshot-counts")
    if days is None:
        days = [day for (day,) in counts.select(DATE).distinct().collect()]
    periods = (
        lookup_join(counts, snapshot_calendar(counts), SNAPSHOT_KEY)
        .groupBy(DATE, "next_date", *group_by)
        .agg(F.sum("records").alias("records"))
    )
    covered_days = F.filter(
        F.lit(sorted(set(days))).cast("array<date>"),
        lambda day: (F.col(DATE) <= day)
        & (F.isnull("next_date") | (day < F.col("next_date"))),
    )
    return (
        periods.select(F.explode(covered_days).alias("gold_date"), *group_by, "records")
        .groupBy("gold_date", *group_by)
        .agg(F.sum("records").alias(GOLD_COUNT_COLUMN))
    )


def counts_by_age(
    history: DataFrame, group_by: Sequence[str], max_age: int
) -> DataFrame:
    """Compute gold counts by snapshot ``age``: 0 for each feed's latest, 1 for the previous, etc."""
    recent_snapshots = (
        snapshot_calendar(history)
        .filter(F.col("age") <= max_age)
        .select(*SNAPSHOT_KEY, "age")
    )
    return (
        lookup_join(
            history.select(RECORD_ID, *SNAPSHOT_KEY, *group_by),
            recent_snapshots,
            SNAPSHOT_KEY,
        )
        .groupBy("age", *group_by)
        .agg(F.count_distinct(RECORD_ID).alias(GOLD_COUNT_COLUMN))
    )


def compare_counts(
    before: DataFrame, after: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compare two sets of gold counts, using 0 for a group missing from either side."""

    def sum_counts(side: str) -> Column:
        return F.sum(
            F.when(F.col("side") == side, F.col(GOLD_COUNT_COLUMN)).otherwise(0)
        )

    return (
        before.withColumn("side", F.lit("before"))
        .unionByName(after.withColumn("side", F.lit("after")))
        .groupBy(*group_by)
        .agg(
            sum_counts("before").alias(f"{GOLD_COUNT_COLUMN}_before"),
            sum_counts("after").alias(f"{GOLD_COUNT_COLUMN}_after"),
            (sum_counts("after") - sum_counts("before")).alias("delta"),
        )
    )
