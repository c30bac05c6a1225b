"""End-to-end daily pipeline jobs, from payload ingestion to gold."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.stamps import stamp_column, datetime_to_stamp
from strata.operators.repair import first_per_key
from strata.operators.transform import downcast_counts
from strata.plans.feed_run import run_feeds
from strata.plans.notices import summarize_error, read_notices
from strata.plans.recovery import bootstrap_lake
from strata.plans.table_run import StageResult, run_table
from strata.queries.defaults import RUN_TIME
from strata.session import materialize, create_local_df
from strata.sources import files, merge
from strata.sources.bronze import pages_of_bodies, pages_of_rows
from strata.sources.lake import Lake
from strata.sources.tables import SCHEMAS, read_table
from strata.spec import FEED_COLUMN, GOLD_COUNT_COLUMN, LISTINGS, TableSpec

_log = logging.getLogger(__name__)


def _read_gold_or_empty(lake: Lake, results: list[StageResult]) -> DataFrame:
    """Read the gold table, or return an empty DataFrame if the run did not reach gold."""
    if results[-1].status == "not_reached":
        return downcast_counts(create_local_df(lake.spark, [], lake.gold.schema))
    return downcast_counts(lake.gold.read())


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all five stages for every feed and return gold for the feeds that pass validation.

    This is the main job. Each feed ingests its earliest valid response and is validated
    independently, so one failing source never blocks the others. Gold has one row per feed, type,
    country and state.
    """
    lake = Lake.scratch(spark, per_feed=True)
    run_feeds(lake, read_table(spark, data_dir, "api_responses"), run_time)
    return downcast_counts(lake.gold.read())


def daily_run_failed_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all five stages for every feed and report the stage and reason of each failure.

    Returns one row per failed feed. For bronze failures, ``reason`` is the verdict of the feed's
    last response; for dataquality failures, it is the first failed check.
    """
    responses_df = read_table(spark, data_dir, "api_responses")
    return run_feeds(Lake.scratch(spark, per_feed=True), responses_df, run_time)


def daily_run_next_day(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all feeds on a lake holding a previous day's data and return counts per layer.

    This is the normal case after the initial load. A stage that fails, is skipped or is not reached
    retains the feed's existing rows, so the three layers may be inconsistent. Returns one row per
    feed, type, country and state in any catalog table, with 0 for layers missing that group.
    """
    lake = Lake.scratch(spark, per_feed=True)
    bronze_objects_df = read_table(spark, data_dir, "bronze_objects")
    bootstrap_lake(
        lake, bronze_objects_df, read_table(spark, data_dir, "run_parameters")
    )
    run_feeds(lake, read_table(spark, data_dir, "api_responses"), run_time)

    group_columns = [FEED_COLUMN, *LISTINGS.group_by]
    count_specs = {
        "silver_rows": (lake.silver, F.lit(1)),
        "anonymized_rows": (lake.silver_anom, F.lit(1)),
        GOLD_COUNT_COLUMN: (lake.gold, F.col(GOLD_COUNT_COLUMN)),
    }
    layer_dfs = [
        spark.table(layer.table).select(*group_columns, count_expr.alias(name))
        for name, (layer, count_expr) in count_specs.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs
    )
    return (
        combined_df.groupBy(*group_columns)
        .agg(*[F.sum(name).alias(name) for name in count_specs])
        .fillna(0)
    )


def daily_run_outage_notices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a gold write outage, rerun the pipeline and return the notification outbox.

    The first run raises but still records a notification for each feed that had already failed or
    was interrupted by the error. The second run, an hour later, skips completed stages and
    publishes gold. Returns one row per run and failed feed.
    """
    lake = Lake.scratch(spark, per_feed=True)
    responses_df = read_table(spark, data_dir, "api_responses")
    # Create a file at the gold directory path so that every write to gold fails.
    gold_parent_dir = files.OwnedFolder(spark, lake.gold.path.rpartition("/")[0])
    files.touch(spark, lake.gold.path)
    try:
        run_feeds(lake, responses_df, run_time)
    except Exception as error:
        if lake.gold.path.rpartition(":")[2] not in str(error):
            raise
        _log.info("the first run failed as rehearsed: %s", summarize_error(error))
    gold_parent_dir.discard()
    run_feeds(lake, responses_df, run_time + timedelta(hours=1))
    run_number = F.when(F.col("run_ts") == datetime_to_stamp(run_time), 1).otherwise(2)
    return read_notices(lake).select(
        run_number.alias("run_number"), FEED_COLUMN, "stage", "reason", "message"
    )


def feed_stage_start(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME.replace(hour=10)
) -> DataFrame:
    """Simulate manual triggers for all feeds: silver only, then gold only an hour later.

    A manually triggered stage depends only on its own run timestamp and the stored upstream data.
    Returns one row per feed and triggered stage with its ``status`` (ran, skipped or failed) and
    the resulting run timestamp and row count.
    """
    lake = Lake.scratch(spark, per_feed=True)
    bronze_objects_df = read_table(spark, data_dir, "bronze_objects")
    lake.bronze.replace_feeds(pages_of_bodies(bronze_objects_df), bronze_objects_df)
    lake.run_state.replace(read_table(spark, data_dir, "run_parameters"))

    def run_stage(stage: str, start_time: datetime) -> DataFrame:
        before_df = lake.run_state.read().select(
            FEED_COLUMN, F.col(stamp_column(stage)).alias("before")
        )
        failed_df = run_feeds(lake, None, start_time, stages=[stage]).select(
            FEED_COLUMN, "reason"
        )
        after_df = lake.run_state.read().select(
            FEED_COLUMN, F.col(stamp_column(stage)).alias("stamp")
        )
        row_counts_df = (
            spark.table(lake.published[stage].table).groupBy(FEED_COLUMN).count()
        )
        join_dfs = [lake.bronze.feeds(), before_df, failed_df, after_df, row_counts_df]
        timestamp_unchanged = F.col("stamp").eqNullSafe(F.col("before"))
        status = (
            F.when(F.isnotnull("reason"), "failed")
            .when(timestamp_unchanged, "skipped")
            .otherwise("ran")
        )
        outcomes_df = reduce(
            partial(DataFrame.join, on=FEED_COLUMN, how="full"), join_dfs
        ).select(
            FEED_COLUMN,
            F.lit(stage).alias("stage"),
            status.alias("status"),
            "stamp",
            F.coalesce("count", F.lit(0)).alias("rows_stored"),
        )
        return materialize(outcomes_df, "stage-outcomes")

    return run_stage("silver", run_time).union(
        run_stage("gold", run_time + timedelta(hours=1))
    )


def daily_run_stop_on_failure(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Process one large snapshot and report each stage's status, run timestamp and row count.

    All stored payloads are treated as a single table. If it fails the quality checks, both silver
    layers remain published, while gold is ``not_reached`` and has no rows or run timestamp.
    """
    lake = Lake.scratch(spark)
    fetch = partial(pages_of_bodies, read_table(spark, data_dir, "bronze_objects"))
    results = run_table(lake, fetch, run_time, strict=False)

    run_timestamps = lake.run_state.stamps_of(LISTINGS.name)
    readers = {stage: layer.read for stage, layer in lake.published.items()}
    readers["bronze"] = lambda: lake.bronze.records(StructType([LISTINGS.schema["id"]]))
    rows = []
    for stage_order, result in enumerate(results, 1):
        has_output = result.status == "ran" and result.stage in readers
        row_count = readers[result.stage]().count() if has_output else None
        rows.append(
            (
                stage_order,
                result.stage,
                result.status,
                run_timestamps[result.stage],
                row_count,
            )
        )
    schema = (
        "stage_order int, stage string, status string, stamp string, rows_stored bigint"
    )
    return create_local_df(spark, rows, schema)


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Repair silver after failed quality checks, rerun three hours later and return gold.

    The repair drops null ids and deduplicates by id, keeping the first row ordered by type and
    location. The rerun skips completed stages, which preserves the repair, and revalidates silver
    before aggregating.
    """
    lake = Lake.scratch(spark)
    fetch = partial(pages_of_bodies, read_table(spark, data_dir, "bronze_objects"))
    if any(result.error for result in run_table(lake, fetch, run_time, strict=False)):
        deduplicate = partial(first_per_key, key=LISTINGS.key, order=LISTINGS.group_by)
        merge.rewrite(lake.silver, deduplicate)
    return _read_gold_or_empty(
        lake, run_table(lake, fetch, run_time + timedelta(hours=3), strict=False)
    )


def daily_run_other_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all five stages on the customer table using only its ``TableSpec`` and return gold.

    No stage is specific to listings. Gold has one row per market segment and nation, and is empty
    if the quality checks fail.
    """
    customer_spec = TableSpec(
        name="customer",
        schema=StructType.fromDDL(SCHEMAS["customer"]),
        key=("c_custkey",),
        partition_by=("c_nationkey",),
        sensitive=("c_name",),
        group_by=("c_mktsegment", "c_nationkey"),
    )
    lake = Lake.scratch(spark, customer_spec)
    fetch = partial(
        pages_of_rows, read_table(spark, data_dir, "customer"), customer_spec.name
    )
    return _read_gold_or_empty(lake, run_table(lake, fetch, run_time))
