"""Data quality checks that gate the gold layer, and reports for diagnosing quality issues."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profile, quality
from strata.operators.repair import find_key_conflicts
from strata.operators.sketches import find_frequent_values
from strata.operators.transform import nullify_empty_partition_values
from strata.plans.table_run import check_silver
from strata.queries.defaults import RUN_TIME
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import LISTINGS, LOCATION

_log = logging.getLogger(__name__)


def quality_gate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the quality stage on silver and return its metrics and verdict, even if a check fails.

    Returns a single row with the total row, duplicate id and null id counts. ``verdict`` is the
    first failed check (duplicate, null or empty), or pass. The run timestamp is only recorded on a
    pass.
    """
    silver_df = read_table(spark, data_dir, "brewery_listings")
    try:
        report = check_silver(Lake.scratch(spark), run_time, silver_df).quality
    except quality.QualityError as error:
        report = error.report
    return report.to_frame(spark)


def quality_gate_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate, null and empty checks on line items, which have a composite key.

    Returns a single row with the same schema as ``quality_gate``. A key counts as null if either of
    its columns is null. The most frequent duplicate keys are logged.
    """
    lineitem_df = read_table(spark, data_dir, "lineitem")
    report = quality.quality_report(lineitem_df, ["l_orderkey", "l_linenumber"])
    if report.sample:
        _log.warning("most repeated keys: %s", [tuple(row) for row in report.sample])
    return report.to_frame(spark)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every repeated id with its number of rows.

    Unlike the sample in a failed check, the list is complete, so it can be worked off. Null ids
    count as one id.
    """
    return quality.duplicate_keys(
        read_table(spark, data_dir, "brewery_listings"), LISTINGS.key
    )


def most_repeated_ids(
    spark: SparkSession, data_dir: str, limit: int = quality.SAMPLE_SIZE
) -> DataFrame:
    """Return the most frequent duplicate ids, as reported when the quality stage fails.

    Placeholder values such as an all-zero id rank first and usually account for most duplicates.
    Ties are broken by ascending id.
    """
    return quality.top_duplicate_keys(duplicate_ids(spark, data_dir), limit)


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting records by comparing rows that share an id.

    Returns one row per duplicate, non-null id. If an id has one variant, its rows are identical and
    any can be kept; otherwise ``differing_columns`` lists the conflicting columns.
    """
    return find_key_conflicts(
        read_table(spark, data_dir, "brewery_listings"), LISTINGS.key
    )


def null_ids_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids by location.

    Null ids tend to come from a few sources, which the location helps identify. Returns one row per
    affected country and state, with the null count and null rate.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    return quality.count_null_keys_by_group(listings_df, LISTINGS.key, LOCATION)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, cardinality, length and most frequent value.

    Returns one row per column, and all metrics are exact. Blank means empty or only spaces. Ties
    for the most frequent value are broken by ascending value.
    """
    return profile.profile_columns(read_table(spark, data_dir, "brewery_listings"))


def silver_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field validation failures by country.

    Coordinates must be decimal degrees, phone numbers 7 to 15 digits and websites HTTP(S) URLs.
    ``state_province`` must equal ``state``, and ``street`` must equal ``address_1``. Returns one
    row per country and check. Null and empty values are skipped.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    return profile.check_field_rules(
        listings_df, profile.listing_field_rules(), ["country"]
    )


def approx_filler_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholders by estimating the most frequent values in columns that should be unique.

    Scans id, name, phone and website without shuffling their values. Every value with a frequency
    of at least 0.2% is reported with its estimated row count, and none below 0.1% is reported.
    """
    listings_df = read_table(spark, data_dir, "brewery_listings")
    return find_frequent_values(listings_df, ["id", "name", "phone", "website_url"])
