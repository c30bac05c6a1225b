"""Operators on the archive of historical snapshots.

A *history* has one row per delivered record: ``record_id``, ``table_name``, ``snapshot_date`` and
the table's columns. Rows with the same ``record_id`` are duplicates. A snapshot is identified by
its feed and date.

Window partitions do not grow with the size of a feed. Each window runs over one row per snapshot,
or over the records of one key in one feed. Hot keys are first deduplicated to one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions.text import concat_matching_names
from strata.operators.keyed import (
    last_per_key,
    lookup_join,
    reduce_hot_keys,
    deduplicate_by_id,
)
from strata.operators.quality import has_null_key, check_quality_by_group
from strata.spec import FEED_COLUMN, GOLD_COUNT_COLUMN, TableSpec

DATE = "snapshot_date"
RECORD_ID = "record_id"
SNAPSHOT_KEY = (FEED_COLUMN, DATE)


def distinct_records(history: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated records with only the record id, snapshot key and given columns."""
    return history.select(RECORD_ID, *SNAPSHOT_KEY, *columns).distinct()


def snapshot_calendar(history: DataFrame) -> DataFrame:
    """Return each snapshot with its ``age`` and the feed's previous and next snapshot dates.

    The age is 0 for a feed's latest snapshot, 1 for the one before, and so on.
    """
    newest_first = Window.partitionBy(FEED_COLUMN).orderBy(F.desc(DATE))
    return (
        history.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "previous_date": F.lead(DATE).over(newest_first),
                "next_date": F.lag(DATE).over(newest_first),
                "age": F.row_number().over(newest_first) - 1,
            }
        )
    )


def get_latest_records(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each non-null key, breaking date ties by highest record id."""
    return last_per_key(history.filter(~has_null_key(key)), key, [DATE, RECORD_ID])


def _deduplicate_per_snapshot(
    history: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Keep the last record per snapshot and non-null key, with ``columns`` in a ``content`` struct.

    The result is already partitioned for ``_key_history_window``, so that window adds no shuffle.
    """
    content = F.struct(*columns).alias("content")
    records = reduce_hot_keys(
        history.filter(~has_null_key(key)).select(
            *key, *SNAPSHOT_KEY, RECORD_ID, content
        ),
        [*key, FEED_COLUMN],
        lambda hot_records: last_per_key(
            hot_records, [*key, *SNAPSHOT_KEY], [RECORD_ID]
        ),
    )
    next_record_date = F.lead(DATE).over(
        Window.partitionBy(*key, FEED_COLUMN).orderBy(DATE, RECORD_ID)
    )
    flagged = records.withColumn("superseded", next_record_date.eqNullSafe(F.col(DATE)))
    return flagged.filter(~F.col("superseded")).drop(RECORD_ID, "superseded")


def _key_history_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key, FEED_COLUMN).orderBy(DATE)


def _non_key_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.columns if name not in spec.key]


def validate_snapshots(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return data quality metrics and a verdict for each snapshot."""
    return check_quality_by_group(distinct_records(history, key), key, SNAPSHOT_KEY)


def get_latest_valid_snapshots(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each feed's latest valid snapshot and the number of newer ones that failed checks."""
    newer_count = (
        F.row_number().over(Window.partitionBy(FEED_COLUMN).orderBy(F.desc(DATE))) - 1
    )
    return (
        validate_snapshots(history, key)
        .withColumn("newer", newer_count)
        .filter(F.col("verdict") == "pass")
        .groupBy(FEED_COLUMN)
        .agg(F.max(DATE).alias(DATE), F.min("newer").alias("newer_failed"))
    )


def detect_volume_anomalies(
    history: DataFrame,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
    lookback: int = 7,
    min_snapshots: int = 3,
) -> DataFrame:
    """Compare each snapshot's row count with the median of its feed's previous ``lookback`` ones."""
    lookback_window = (
        Window.partitionBy(FEED_COLUMN).orderBy(DATE).rowsBetween(-lookback, -1)
    )
    sample_size = F.size("sizes")
    median_low, median_high = (
        F.get("sizes", F.floor(n / 2).cast("int"))
        for n in (sample_size - 1, sample_size)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict = (
        F.when(baseline.isNull(), "no_baseline")
        .when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
        .otherwise("normal")
    )
    return (
        history.groupBy(*SNAPSHOT_KEY)
        .agg(F.count_distinct(RECORD_ID).alias("row_count"))
        .withColumn(
            "sizes", F.sort_array(F.collect_list(row_count).over(lookback_window))
        )
        .select(
            *SNAPSHOT_KEY,
            row_count,
            F.when(sample_size >= min_snapshots, (median_low + median_high) / 2).alias(
                "baseline"
            ),
        )
        .withColumn("verdict", verdict)
    )


def detect_changes(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot since the feed's previous one.

    Each record is compared with the adjacent records for its key using a window. The content is
    dropped before the calendar join, so wide rows are never joined.
    """
    columns = _non_key_columns(spec)
    key_window = _key_history_window(spec.key)
    change_flags = {
        name: ~F.col("content")[name].eqNullSafe(F.col("earlier")[name])
        for name in columns
    }
    diffs = (
        _deduplicate_per_snapshot(history, spec.key, columns)
        .withColumns(
            {
                "earlier": F.lag("content").over(key_window),
                "seen_before": F.lag(DATE).over(key_window),
                "seen_next": F.lead(DATE).over(key_window),
            }
        )
        .withColumn(
            "differing",
            F.when(F.isnotnull("seen_before"), concat_matching_names(change_flags)),
        )
        .drop("content", "earlier")
    )

    def build_change(
        change_type: str,
        date_column: str,
        previous_date_column: str,
        changed_columns: Column | None = None,
    ) -> Column:
        return F.struct(
            F.col(date_column).alias(DATE),
            F.col(previous_date_column).alias("previous_date"),
            F.lit(change_type).alias("change_type"),
            F.lit(changed_columns).cast("string").alias("changed_columns"),
        )

    # If the feed has no previous or next snapshot, both dates are null and the key is not flagged.
    absent_before = ~F.col("seen_before").eqNullSafe(F.col("previous_date"))
    absent_next = ~F.col("seen_next").eqNullSafe(F.col("next_date"))
    changed_columns = F.col("differing")
    upsert_event = F.when(
        absent_before, build_change("added", DATE, "previous_date")
    ).when(
        changed_columns != "",
        build_change("changed", DATE, "previous_date", changed_columns),
    )
    delete_event = F.when(absent_next, build_change("removed", "next_date", DATE))
    return (
        lookup_join(diffs, snapshot_calendar(history), SNAPSHOT_KEY)
        .select(FEED_COLUMN, *spec.key, F.inline(F.array(upsert_event, delete_event)))
        .filter(F.isnotnull("change_type"))
        .select(
            *SNAPSHOT_KEY, *spec.key, "previous_date", "change_type", "changed_columns"
        )
    )


def _merge_adjacent_periods(periods: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge each key's contiguous periods that have the same ``content``.

    A period runs from ``snapshot_date`` (inclusive) to ``valid_to`` (exclusive).
    """
    key_window = _key_history_window(key)
    is_contiguous = F.lag("valid_to").over(key_window).eqNullSafe(F.col(DATE))
    is_unchanged = F.lag("content").over(key_window).eqNullSafe(F.col("content"))
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        periods.withColumn("starts", ~(is_contiguous & is_unchanged))
        .withColumn(
            "version_number", F.count_if("starts").over(cumulative_window).cast("int")
        )
        .groupBy(*key, FEED_COLUMN, "version_number", "content")
        .agg(F.min(DATE).alias(DATE), F.max_by("valid_to", DATE).alias("valid_to"))
    )


def versions(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Build SCD Type 2 rows: one per feed, key and run of consecutive snapshots with equal values.

    ``valid_from`` is the run's first date. ``valid_to`` is the date of the feed's next snapshot
    after the run, or null for the current version.

    Records on consecutive days are merged first, since no snapshot can fall between them. This
    leaves far fewer periods to join to the calendar, which distinguishes a day with no snapshot
    from a snapshot that is missing the key.
    """
    next_day = F.date_add(DATE, 1)
    records = _deduplicate_per_snapshot(history, spec.key, _non_key_columns(spec))
    periods = _merge_adjacent_periods(
        records.withColumn("valid_to", next_day), spec.key
    )
    end_dates = snapshot_calendar(history).select(
        FEED_COLUMN, next_day.alias("valid_to"), "next_date"
    )
    extended_periods = lookup_join(
        periods, end_dates, [FEED_COLUMN, "valid_to"]
    ).withColumn("valid_to", F.col("next_date"))
    return (
        _merge_adjacent_periods(extended_periods, spec.key)
        .select("*", "content.*")
        .select(
            FEED_COLUMN,
            *spec.columns,
            "version_number",
            F.col(DATE).alias("valid_from"),
            "valid_to",
        )
    )


def transitions(
    history: DataFrame, key: Sequence[str], column: str, group_by: str
) -> DataFrame:
    """Count changes in ``column`` (``from_value`` to ``to_value``) between a key's successive records.

    Each transition is attributed to the ``group_by`` value of the later record.
    """
    value = F.col("content")[column]
    return (
        _deduplicate_per_snapshot(history, key, [column, group_by])
        .withColumn("earlier", F.lag("content").over(_key_history_window(key)))
        .filter(F.isnotnull("earlier") & ~F.col("earlier")[column].eqNullSafe(value))
        .groupBy(
            F.col("content")[group_by].alias(group_by),
            F.col("earlier")[column].alias("from_value"),
            value.alias("to_value"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*key).alias("keys"),
            F.max(DATE).alias("last_date"),
        )
    )


def key_violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find null and duplicate keys in each snapshot. Supports streaming."""
    violation_type = F.when(has_null_key(key), "null_key").when(
        F.col("records") > 1, "duplicate_key"
    )
    return (
        deduplicate_by_id(history.select(RECORD_ID, *SNAPSHOT_KEY, *key), RECORD_ID)
        .groupBy(*SNAPSHOT_KEY, *key)
        .agg(F.count("*").alias("records"), F.min(RECORD_ID).alias("first_record_id"))
        .select(
            *SNAPSHOT_KEY,
            *key,
            violation_type.alias("problem"),
            "records",
            "first_record_id",
        )
        .filter(F.isnotnull("problem"))
    )


def latest_snapshot_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated records of each feed's latest snapshot."""
    latest = records.groupBy(FEED_COLUMN).agg(F.max(DATE).alias(DATE))
    return lookup_join(records, latest, SNAPSHOT_KEY, "left_semi").distinct()


def latest_snapshot_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum count per group in each feed's latest snapshot."""
    latest = counts.groupBy(FEED_COLUMN).agg(F.max(DATE).alias(DATE))
    group_columns = [name for name in counts.columns if name != GOLD_COUNT_COLUMN]
    latest_counts = lookup_join(counts, latest, SNAPSHOT_KEY, "left_semi")
    return latest_counts.groupBy(*group_columns).agg(
        F.max(GOLD_COUNT_COLUMN).alias(GOLD_COUNT_COLUMN)
    )


def records_as_of(
    history: DataFrame, as_of_date: date, columns: Sequence[str]
) -> DataFrame:
    """Return the records that were current at the end of ``as_of_date``.

    Uses each feed's latest snapshot as of that date, excluding records with a later ``received_at``.
    """
    received = history.filter(
        (F.col(DATE) <= as_of_date) & (F.col("received_at").cast("date") <= as_of_date)
    )
    return latest_snapshot_records(received.select(RECORD_ID, *SNAPSHOT_KEY, *columns))


def withdrawn_keys(history: DataFrame, key: Sequence[str], lookback: int) -> DataFrame:
    """Return the non-null keys absent from the latest ``lookback`` snapshots of every feed."""
    if lookback < 1:
        raise ValueError("at least each feed's latest snapshot must count as recent")
    last_seen = (
        history.filter(~has_null_key(key))
        .groupBy(*key, FEED_COLUMN)
        .agg(F.max(DATE).alias(DATE))
    )
    key_ages = lookup_join(last_seen, snapshot_calendar(history), SNAPSHOT_KEY)
    min_ages = key_ages.groupBy(*key).agg(F.min("age").alias("age"))
    return min_ages.filter(F.col("age") >= lookback).select(*key)


def arrival_delays(history: DataFrame) -> DataFrame:
    """Count received records and their feeds per snapshot date and ``days_late``.

    ``arrived_share`` is the cumulative fraction of the date's records received within that delay.
    """
    days_late = F.datediff(F.col("received_at").cast("date"), DATE).alias("days_late")
    date_window = Window.partitionBy(DATE)
    cumulative_count = F.sum("records").over(date_window.orderBy("days_late"))
    return (
        history.groupBy(*SNAPSHOT_KEY, days_late)
        .agg(F.count_distinct(RECORD_ID).alias("records"))
        .groupBy(DATE, "days_late")
        .agg(F.sum("records").alias("records"), F.count("*").alias("feeds"))
        .withColumn(
            "arrived_share", cumulative_count / F.sum("records").over(date_window)
        )
    )
