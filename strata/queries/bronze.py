"""Jobs that ingest raw payloads into bronze and validate the ingested data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_column
from strata.operators.profile import reconcile, detect_schema_drift
from strata.operators.quality import find_cross_feed_keys
from strata.operators.transform import nullify_empty_partition_values
from strata.plans.landing import land_responses, route_responses
from strata.queries.defaults import RUN_DAY
from strata.session import materialize, new_scratch_path
from strata.sources.bronze import pages_of_bodies, parse_records
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import FEED_COLUMN, LISTING_COLUMNS, LISTINGS, LOCATION


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Replace each due feed's raw snapshot with its earliest valid response, if it has one.

    A valid response has status 200 and a body that is a single JSON array of objects. Returns one
    row per feed with a response or stored snapshot, with its ``outcome`` (replaced, skipped or
    failed), the ingested response id, and the resulting bronze record count and run timestamp.
    """
    existing_df = read_table(spark, data_dir, "bronze_objects")
    lake = Lake.scratch(spark, per_feed=True)
    lake.run_state.replace(read_table(spark, data_dir, "run_parameters"))
    lake.bronze.replace_feeds(pages_of_bodies(existing_df), existing_df)

    outcomes_df = land_responses(
        lake, read_table(spark, data_dir, "api_responses"), existing_df, run_day
    )
    return (
        outcomes_df.join(lake.bronze.record_counts(), FEED_COLUMN, "left")
        .join(lake.run_state.read(), FEED_COLUMN, "left")
        .select(
            FEED_COLUMN, "outcome", "response_id", "records", stamp_column("bronze")
        )
    )


def bronze_expire_superseded(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Ingest the day's payloads, then delete the superseded snapshots from storage.

    Bronze is stored in plaintext and would otherwise retain a copy per run. Returns one row per
    stored feed with the ingested response id and the counts of records deleted and remaining across
    all files. A feed without a valid response keeps its snapshot regardless of age.
    """
    existing_df = read_table(spark, data_dir, "bronze_objects")
    lake = Lake.scratch(spark, per_feed=True)
    lake.bronze.replace_feeds(pages_of_bodies(existing_df), existing_df)
    outcomes_df = land_responses(
        lake, read_table(spark, data_dir, "api_responses"), existing_df, run_day
    )
    counts_before_df = materialize(
        lake.bronze.record_counts(with_superseded=True), "records-before"
    )
    lake.bronze.expire()
    counts_after_df = lake.bronze.record_counts(with_superseded=True).toDF(
        FEED_COLUMN, "records_left"
    )
    records_removed = (F.col("records") - F.col("records_left")).alias(
        "records_removed"
    )
    return (
        outcomes_df.join(lake.bronze.feeds(), FEED_COLUMN)
        .join(counts_before_df, FEED_COLUMN, "left")
        .join(counts_after_df, FEED_COLUMN, "left")
        .fillna(0, ["records", "records_left"])
        .select(FEED_COLUMN, "response_id", records_removed, "records_left")
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response and quarantine the invalid ones with their failure reason.

    Status 200 is not sufficient: a body may be truncated, HTML or structured unexpectedly. The
    ``verdict`` is no_answer, http_error, not_array, bad_element, empty or ok. Only the last two are
    eligible for ingestion and have a ``records`` count.
    """
    responses_df = read_table(spark, data_dir, "api_responses")
    validated_df = route_responses(responses_df, new_scratch_path(spark, "responses"))
    return validated_df.select("response_id", FEED_COLUMN, "verdict", "records")


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the JSON keys and types in bronze with the declared columns.

    Silver silently drops unknown keys and casts every value to string, so source changes are only
    visible in bronze. Returns one row per key and type (including ``missing``) with record and feed
    counts. Everything except declared keys with string or null values is flagged as ``drifted``.
    """
    return detect_schema_drift(
        read_table(spark, data_dir, "bronze_objects"), LISTING_COLUMNS
    )


def cross_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated across feeds, which per-feed checks miss and gold double-counts.

    Returns one row per such id in bronze, with its feed and row counts, and the alphabetically
    first and last feeds as starting points for debugging.
    """
    keys_df = parse_records(read_table(spark, data_dir, "bronze_objects"), LISTINGS.key)
    return find_cross_feed_keys(keys_df, LISTINGS.key)


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against bronze per partition.

    Equal row counts can hide changed values, so rows are matched one-to-one on all columns. Returns
    one row per country and state in either layer, flagged ``in_sync`` if no rows are unmatched.
    """
    bronze_df = parse_records(read_table(spark, data_dir, "bronze_objects")).drop(
        FEED_COLUMN
    )
    silver_df = read_table(spark, data_dir, "brewery_listings")
    return reconcile(
        nullify_empty_partition_values(bronze_df),
        nullify_empty_partition_values(silver_df),
        LOCATION,
    )
