"""Reports on an orchestrator's event log of started, succeeded and failed attempts.

Events can be missing, duplicated or late. Rows with the same ``event_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.stamps import parse_stamp, seconds_between
from strata.operators.keyed import lookup_join, deduplicate_by_id
from strata.spec import FEED_COLUMN, STAGES

# The orchestrator's retry policy: three retries with exponential backoff, starting at two seconds
# and doubling each time. Rejected requests are not retried.
MAX_RETRIES = 3
FIRST_WAIT_SECONDS = 2
NON_RETRYABLE_ERROR = "RequestError"

EXECUTION_KEY = ("execution_id", FEED_COLUMN)
ATTEMPT_KEY = ("execution_id", "stage", "attempt")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _is_final_failure() -> Column:
    cannot_retry = (F.col("attempt") > MAX_RETRIES) | F.col("error_name").eqNullSafe(
        NON_RETRYABLE_ERROR
    )
    return _is_event_type("failed") & cannot_retry


def _is_gold_success() -> Column:
    return _is_event_type("succeeded") & (F.col("stage") == STAGES[-1])


def summarize_executions(events: DataFrame) -> DataFrame:
    """Return one row per execution with its time range, last stage, attempt counts and outcome."""
    attempts = events.groupBy(*EXECUTION_KEY, "stage", "attempt").agg(
        F.min("event_ts").alias("first_at"),
        F.max("event_ts").alias("last_at"),
        F.bool_or(_is_event_type("failed")).alias("failed"),
        F.bool_or(_is_final_failure()).alias("gave_up"),
        F.bool_or(_is_gold_success()).alias("finished"),
    )
    stages = F.lit(list(STAGES))
    last_stage_position = F.max(F.array_position(stages, F.col("stage"))).cast("int")
    outcome = F.when(F.bool_or("finished"), "succeeded").when(
        F.bool_or("gave_up"), "failed"
    )
    return attempts.groupBy(*EXECUTION_KEY).agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("last_event_at"),
        F.get(stages, last_stage_position - 1).alias("last_stage"),
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failed_attempts"),
        outcome.otherwise("unfinished").alias("outcome"),
    )


def build_failure_notices(events: DataFrame) -> DataFrame:
    """Build one notice per permanently failed execution, including its error history.

    Only errors up to and including the first final failure are collected.
    """
    first_failure = F.min(
        F.struct("event_ts", "event_id", "stage", "error_name", "cause")
    ).alias("end")
    final_failures = (
        events.filter(_is_final_failure()).groupBy(*EXECUTION_KEY).agg(first_failure)
    )
    label = F.concat_ws(
        ":", "stage", "attempt", F.coalesce("error_name", F.lit("unknown"))
    )
    errors = events.filter(_is_event_type("failed")).select(
        *EXECUTION_KEY, "event_ts", "event_id", label.alias("label")
    )
    sorted_errors = F.sort_array(
        F.collect_list(F.struct("event_ts", "event_id", "label"))
    )
    return (
        lookup_join(errors.distinct(), final_failures, EXECUTION_KEY)
        .filter(
            F.struct("event_ts", "event_id") <= F.struct("end.event_ts", "end.event_id")
        )
        .groupBy(*EXECUTION_KEY, "end")
        .agg(F.array_join(sorted_errors["label"], ",").alias("error_trail"))
        .select(
            *EXECUTION_KEY,
            "end.stage",
            F.col("end.event_ts").alias("failed_at"),
            "end.error_name",
            "end.cause",
            "error_trail",
        )
    )


def find_outages(events: DataFrame) -> DataFrame:
    """Group each feed's final failures into outages that end at the next gold stage success.

    To avoid sorting all of a feed's events in one task, the next success is first looked up within
    each hour. Unresolved rows are aggregated to one per feed and hour, and only those are checked
    against later hours.
    """
    outcomes = (
        events.filter(_is_final_failure() | _is_gold_success())
        .groupBy(FEED_COLUMN, "event_ts")
        .agg(
            F.count_distinct(F.when(_is_event_type("failed"), F.col("event_id"))).alias(
                "failures"
            ),
            F.min(F.when(_is_event_type("failed"), F.col("event_ts"))).alias(
                "failed_at"
            ),
            F.min(F.when(_is_event_type("succeeded"), F.col("event_ts"))).alias(
                "success"
            ),
        )
        .withColumn(
            "hour", F.unix_date(F.to_date("event_ts")) * 24 + F.hour("event_ts")
        )
    )

    def next_success(partition_by: list[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        return F.min("success").over(window.rowsBetween(Window.unboundedPreceding, -1))

    failure_aggs = [
        F.min("failed_at").alias("failed_at"),
        F.sum("failures").alias("failures"),
    ]
    hourly_outcomes = (
        outcomes.withColumn(
            "recovered_at", next_success([FEED_COLUMN, "hour"], "event_ts")
        )
        .withColumn(
            "success", F.min("success").over(Window.partitionBy(FEED_COLUMN, "hour"))
        )
        .groupBy(FEED_COLUMN, "hour", "success", "recovered_at")
        .agg(*failure_aggs)
    )
    # Every hour has one unresolved row, since no success within it can follow its last timestamp.
    recovered_at = F.coalesce(
        "recovered_at", next_success([FEED_COLUMN, "recovered_at"], "hour")
    )
    return (
        hourly_outcomes.withColumn("recovered_at", recovered_at)
        .filter(F.col("failures") > 0)
        .groupBy(FEED_COLUMN, "recovered_at")
        .agg(*failure_aggs)
        .select(FEED_COLUMN, "failed_at", "failures", "recovered_at")
        .withColumn(
            "outage_seconds", seconds_between(F.col("failed_at"), F.col("recovered_at"))
        )
    )


def retry_report(events: DataFrame) -> DataFrame:
    """Summarize retry counts, outcomes and total backoff time per day and stage."""
    runs = events.groupBy("execution_id", "stage").agg(
        F.min("event_ts").cast("date").alias("run_date"),
        F.least(F.greatest(F.max("attempt"), F.lit(1)) - 1, F.lit(MAX_RETRIES)).alias(
            "retries"
        ),
        F.bool_or(_is_event_type("succeeded")).alias("succeeded"),
    )
    succeeded = F.col("succeeded")
    retries = F.col("retries")
    cumulative_backoff = F.lit(
        [FIRST_WAIT_SECONDS * (2**count - 1) for count in range(MAX_RETRIES + 1)]
    )
    return runs.groupBy("run_date", "stage").agg(
        F.count("*").alias("stage_runs"),
        F.count_if(succeeded & (retries == 0)).alias("first_try"),
        F.count_if(succeeded & (retries > 0)).alias("recovered"),
        F.count_if(~succeeded).alias("not_succeeded"),
        F.sum(retries).alias("retries"),
        F.sum(F.get(cumulative_backoff, retries)).alias("wait_seconds"),
    )


def find_stamp_mismatches(events: DataFrame, state_writes: DataFrame) -> DataFrame:
    """Find feeds, stages and days with a success in the event log or the run state, but not both.

    ``unlogged`` means the run timestamp was set manually or its event was lost. ``unstamped`` means
    the state write was lost or a future timestamp caused the stage to be skipped. Successes are
    dated by the attempt's first event, because the run timestamp records the start time.
    """
    successes = (
        events.groupBy(FEED_COLUMN, *ATTEMPT_KEY)
        .agg(
            F.min("event_ts").alias("moment"),
            F.bool_or(_is_event_type("succeeded")).alias("logged"),
        )
        .filter("logged")
        .select(FEED_COLUMN, "stage", "moment", "logged")
    )
    run_timestamps = state_writes.select(
        FEED_COLUMN, "stage", parse_stamp(F.col("run_ts")), F.lit(False)
    )
    mismatch_type = F.when(F.col("successes") == 0, "unlogged").when(
        F.col("stamps") == 0, "unstamped"
    )
    return (
        successes.union(run_timestamps)
        .filter(F.col("stage").isin(*STAGES) & F.isnotnull("moment"))
        .groupBy(FEED_COLUMN, "stage", F.col("moment").cast("date").alias("run_date"))
        .agg(
            F.count_if(~F.col("logged")).alias("stamps"),
            F.count_if("logged").alias("successes"),
        )
        .withColumn("problem", mismatch_type)
        .filter(F.isnotnull("problem"))
    )


def duration_quantiles(events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 durations, in seconds, of each stage's successful attempts.

    The quantiles come from mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    start, end = (
        F.min(F.when(_is_event_type(event_type), F.col("event_ts")))
        for event_type in ("started", "succeeded")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("seconds", list(quantiles.values()), accuracy)
    return (
        events.filter(_is_event_type("started") | _is_event_type("succeeded"))
        .groupBy(*ATTEMPT_KEY)
        .agg(seconds_between(start, end).alias("seconds"))
        .filter(F.col("seconds") >= 0)
        .groupBy("stage")
        .agg(
            F.count("*").alias("attempts"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def extract_attempt_boundaries(events: DataFrame) -> DataFrame:
    """Map each event to its attempt key, ``started_at`` and ``end`` (null where not applicable)."""
    end_event = F.struct("event_ts", "event_id", "event_type")
    return events.select(
        *ATTEMPT_KEY,
        F.when(_is_event_type("started"), F.col("event_ts")).alias("started_at"),
        F.when(_is_event_type("succeeded") | _is_event_type("failed"), end_event).alias(
            "end"
        ),
    )


def earliest_marks(marks: DataFrame) -> DataFrame:
    """Return one row per attempt with its earliest start and earliest end."""
    return marks.groupBy(*ATTEMPT_KEY).agg(
        F.min("started_at").alias("started_at"), F.min("end").alias("end")
    )


def attempt_durations(marks: DataFrame) -> DataFrame:
    """Compute status and duration from one row per attempt. Attempts with no end are ``open``."""
    seconds = seconds_between(F.col("started_at"), F.col("end.event_ts"))
    return marks.select(
        *ATTEMPT_KEY,
        "started_at",
        F.col("end.event_ts").alias("ended_at"),
        F.coalesce("end.event_type", F.lit("open")).alias("status"),
        F.when(seconds >= 0, seconds).alias("duration_seconds"),
    )


def failure_rates(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute the failure rate of ended attempts per sliding window and stage. Supports streaming."""
    end_events = events.filter(_is_event_type("succeeded") | _is_event_type("failed"))
    return (
        deduplicate_by_id(
            end_events.select("event_id", "event_ts", "stage", "event_type"), "event_id"
        )
        .groupBy(F.window("event_ts", window_duration, slide_duration), "stage")
        .agg(
            F.count("*").alias("ended"),
            F.count_if(_is_event_type("failed")).alias("failed"),
        )
        .select(F.col("window.start").alias("window_start"), "stage", "ended", "failed")
        .withColumn("failure_rate", F.col("failed") / F.col("ended"))
    )
