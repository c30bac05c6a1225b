"""Run state queries for completed, due and stale stages.

*Items* have one row per feed with a timestamp column per stage. *Writes* are their change log:
``seq``, ``table_name``, ``stage`` and ``run_ts``. The write with the highest ``seq`` takes
precedence, even if it clears a timestamp or sets an older one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.stamps import due_reason, is_due, parse_stamp, stamp_column
from strata.spec import FEED_COLUMN, STAGES

# Maps each stage to the stage whose output it depends on.
UPSTREAM_STAGE = {
    "silver": "bronze",
    "silver_anom": "bronze",
    "dataquality": "silver",
    "gold": "dataquality",
}


def _stage_timestamp(stage: str) -> Column:
    return F.col(stamp_column(stage))


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write and the write count for each feed and stage."""
    return writes.groupBy(FEED_COLUMN, "stage").agg(
        F.max("seq").alias("seq"),
        F.max_by("run_ts", "seq").alias("run_ts"),
        F.count("*").alias("write_count"),
    )


def _pivot_latest_writes(writes: DataFrame) -> DataFrame:
    """Pivot to one row per feed and one column per stage, holding its latest write or null."""
    write = F.struct("seq", "run_ts")
    latest_writes = [
        F.max(F.when(F.col("stage") == stage, write)).alias(stage) for stage in STAGES
    ]
    return (
        writes.filter(F.col("stage").isin(*STAGES))
        .groupBy(FEED_COLUMN)
        .agg(*latest_writes)
    )


def apply_writes(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert the latest writes into the run state items, ignoring unknown stages."""
    timestamps = [
        F.when(F.isnull(stage), _stage_timestamp(stage))
        .otherwise(F.col(stage)["run_ts"])
        .alias(stamp_column(stage))
        for stage in STAGES
    ]
    return items.join(_pivot_latest_writes(writes), FEED_COLUMN, "full").select(
        FEED_COLUMN, *timestamps
    )


def stages_due(items: DataFrame, feeds: DataFrame, run_day: date) -> DataFrame:
    """Report whether each stage is due, and why, for every feed in ``items`` or ``feeds``."""
    stages = [
        F.struct(F.lit(stage).alias("stage"), _stage_timestamp(stage).alias("stamp"))
        for stage in STAGES
    ]
    timestamp = F.col("stamp")
    return (
        items.join(feeds.select(FEED_COLUMN).distinct(), FEED_COLUMN, "full")
        .select(FEED_COLUMN, F.inline(F.array(*stages)))
        .select(
            FEED_COLUMN,
            "stage",
            parse_stamp(timestamp).alias("last_run"),
            due_reason(timestamp, run_day).alias("reason"),
            is_due(timestamp, run_day).alias("due"),
        )
    )


def next_stage(run_day: date, stages: Sequence[str] = STAGES) -> Column:
    """Return a struct for the first of ``stages`` an item has not completed on ``run_day``, or null.

    The struct's ``due`` is true if that ``stage`` can run, and null if its timestamp is malformed.
    """
    pending_stages = []
    for stage in stages:
        due = is_due(_stage_timestamp(stage), run_day)
        status = F.struct(F.lit(stage).alias("stage"), due.alias("due"))
        pending_stages.append(F.when(~due.eqNullSafe(False), status))
    return F.coalesce(*pending_stages)


def build_health_view(writes: DataFrame, batch_day: date) -> DataFrame:
    """Return each feed's current stage timestamps and how many of them fall on ``batch_day``."""
    timestamps = [F.col(stage)["run_ts"].alias(stamp_column(stage)) for stage in STAGES]
    run_days = [parse_stamp(_stage_timestamp(stage)).cast("date") for stage in STAGES]
    completed_count = sum(day.eqNullSafe(batch_day).cast("int") for day in run_days)
    return (
        _pivot_latest_writes(writes)
        .select(FEED_COLUMN, *timestamps)
        .withColumn("stages_done", completed_count)
        .withColumn("healthy", F.col("stages_done") == len(STAGES))
    )


def find_stale_stages(items: DataFrame) -> DataFrame:
    """Find the stages that are stale relative to their upstream stage, directly or transitively.

    The daily due check evaluates each stage independently, so rerunning a stage never makes
    downstream stages due.
    """
    times = items.select(
        FEED_COLUMN,
        *[parse_stamp(_stage_timestamp(stage)).alias(stage) for stage in STAGES],
    )
    reasons = {"bronze": F.lit(None)}
    findings = []
    for stage, upstream in UPSTREAM_STAGE.items():
        reasons[stage] = (
            F.when(F.isnotnull(upstream) & F.isnull(stage), "unstamped")
            .when(F.col(stage) < F.col(upstream), "older")
            .when(reasons[upstream].isNotNull(), "upstream_stale")
        )
        findings.append(
            F.struct(
                F.lit(stage).alias("stage"),
                reasons[stage].alias("reason"),
                F.col(stage).alias("last_run"),
                F.col(upstream).alias("upstream_run"),
            )
        )
    return times.select(FEED_COLUMN, F.inline(F.array(*findings))).filter(
        F.isnotnull("reason")
    )


def compute_stage_latencies(writes: DataFrame) -> DataFrame:
    """Compute daily stage-to-stage and end-to-end latency in seconds, using each stage's first run."""
    first_runs = [
        F.min(F.when(F.col("stage") == s, F.col("time"))).alias(s) for s in STAGES
    ]
    latencies = [
        F.struct(
            F.lit(from_stage).alias("from_stage"),
            F.lit(to_stage).alias("to_stage"),
            (F.col(to_stage) - F.col(from_stage)).cast("bigint").alias("seconds"),
        )
        for from_stage, to_stage in (*pairwise(STAGES), (STAGES[0], STAGES[-1]))
    ]
    return (
        writes.select(FEED_COLUMN, "stage", parse_stamp(F.col("run_ts")).alias("time"))
        .groupBy(FEED_COLUMN, F.col("time").cast("date").alias("run_date"))
        .agg(*first_runs)
        .select("run_date", F.inline(F.array(*latencies)))
        .filter(F.col("seconds") >= 0)
        .groupBy("run_date", "from_stage", "to_stage")
        .agg(
            F.count("*").alias("feeds"),
            (F.sum("seconds") / F.count("*")).alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def missed_days(
    items: DataFrame, writes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find each feed's date ranges within the period that have no recorded gold run.

    A gap lies between two run days, with the days just outside the period acting as sentinels.
    A feed's set of run days is bounded by the period length, regardless of its write count.
    """
    gold_day = F.when(
        F.col("stage") == "gold", parse_stamp(F.col("run_ts")).cast("date")
    )
    feed_days = writes.select(FEED_COLUMN, gold_day.alias("day"))
    feed_days = feed_days.unionByName(
        items.select(FEED_COLUMN), allowMissingColumns=True
    )
    run_days = F.collect_set(
        F.when(F.col("day").between(first_day, last_day), F.col("day"))
    )
    sentinel_days = F.lit([first_day - timedelta(days=1), last_day + timedelta(days=1)])
    return (
        feed_days.groupBy(FEED_COLUMN)
        .agg(F.sort_array(F.concat(run_days, sentinel_days)).alias("served"))
        .select(FEED_COLUMN, "served", F.posexplode("served").alias("index", "day"))
        .select(
            FEED_COLUMN,
            F.date_add("day", 1).alias("first_day"),
            F.date_sub(F.get("served", F.col("index") + 1), 1).alias("last_day"),
        )
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("missed_days", F.datediff("last_day", "first_day") + 1)
        .withColumn("ongoing", F.col("last_day") == last_day)
    )
