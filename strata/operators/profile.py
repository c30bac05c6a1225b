"""Column profiling, field validation, schema drift detection and layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, parse_degrees
from strata.functions.payloads import STRING_TAG, json_type, parse_tagged_objects
from strata.session import create_local_df
from strata.spec import FEED_COLUMN


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each string column."""
    columns = df.columns
    value, frequency = F.col("value"), F.col("count")
    counts = df.select(F.posexplode(F.array(*columns)).alias("index", "value"))
    counts = counts.groupBy("index", "value").count()
    # Add zero-count placeholders so every column has a profile, even for an empty table.
    placeholders = [(index, None, 0) for index in range(len(columns))]
    counts = counts.union(create_local_df(df.sparkSession, placeholders, counts.schema))
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("order"), value))
    )
    return (
        counts.groupBy("index")
        .agg(
            F.get(F.lit(columns), "index").alias("column_name"),
            F.sum(frequency).alias("total_rows"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
                "blank_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["order"], F.lit(0)).alias("top_rows"),
        )
        .drop("index")
    )


def listing_field_rules() -> dict[str, Column]:
    """Return the validation rules for listings, keyed by column name."""
    return {
        "latitude": parse_degrees(F.col("latitude"), MAX_LATITUDE).isNotNull(),
        "longitude": parse_degrees(F.col("longitude"), MAX_LONGITUDE).isNotNull(),
        "phone": F.col("phone").rlike(r"\A[0-9]{7,15}\z"),
        "website_url": F.col("website_url").rlike(r"\Ahttps?://[^ ]*\z"),
        "state_province": F.col("state_province") == F.col("state"),
        "street": F.col("street") == F.col("address_1"),
    }


def check_field_rules(
    df: DataFrame, rules: Mapping[str, Column], group_by: Sequence[str]
) -> DataFrame:
    """Count the non-empty values and how many of them fail validation, per group and rule."""
    results = []
    for name, is_valid in rules.items():
        has_value = F.col(name) != ""
        results.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.count_if(has_value).alias("checked_rows"),
                F.count_if(has_value & ~is_valid.eqNullSafe(True)).alias("failed_rows"),
            )
        )
    group_results = df.groupBy(*group_by).agg(F.array(*results).alias("results"))
    return group_results.select(*group_by, F.inline("results"))


def _extract_keys_and_types(
    bodies: DataFrame, declared_columns: Sequence[str]
) -> DataFrame:
    """Return each record's present and declared keys (still tagged) with their JSON types."""
    keys = F.map_keys("record")
    position = F.col("place")
    missing_keys = F.array_except(
        F.lit([STRING_TAG + name for name in declared_columns]), keys
    )
    has_later_duplicate = F.array_contains(
        F.slice(keys, position + 2, F.size(keys)), F.col("key")
    )
    value_type = F.when(position < F.size(keys), json_type(F.col("value"))).otherwise(
        "missing"
    )
    return (
        bodies.select(
            FEED_COLUMN, F.explode(parse_tagged_objects(F.col("body"))).alias("record")
        )
        .withColumn("has_repeats", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode(F.concat(keys, missing_keys)).alias("place", "key"))
        .filter(~(F.col("has_repeats") & has_later_duplicate))
        .withColumn("value", F.get(F.map_values("record"), position))
        .select(FEED_COLUMN, "key", value_type.alias("json_type"))
    )


def detect_schema_drift(
    bodies: DataFrame, declared_columns: Sequence[str]
) -> DataFrame:
    """Compare the keys and JSON types in each feed's ``body`` with the declared string columns.

    If a record repeats a key, the last occurrence is used. Each body is pre-aggregated by the task
    that parses it, so a feed shuffles one row per key and type regardless of its record count.
    """
    json_key = F.substr("key", F.lit(len(STRING_TAG) + 1)).alias("json_key")
    return (
        _extract_keys_and_types(bodies, declared_columns)
        .groupBy(FEED_COLUMN, "key", "json_type")
        .count()
        .groupBy(json_key, "json_type")
        .agg(F.sum("count").alias("records"), F.count("*").alias("feeds"))
        .withColumn("declared", F.col("json_key").isin(*declared_columns))
        .withColumn(
            "drifted", ~(F.col("declared") & F.col("json_type").isin("string", "null"))
        )
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count bronze rows, silver rows and one-to-one matches on all columns, per group."""
    combined = bronze.withColumn("_bronze", F.lit(True))
    combined = combined.unionByName(silver.withColumn("_bronze", F.lit(False)))
    return (
        combined.groupBy(*silver.columns)
        .agg(
            F.count_if("_bronze").alias("_left"),
            F.count_if(~F.col("_bronze")).alias("_right"),
        )
        .groupBy(*group_by)
        .agg(
            F.sum("_left").alias("bronze_rows"),
            F.sum("_right").alias("silver_rows"),
            F.sum(F.least("_left", "_right")).alias("matched_rows"),
        )
        .withColumn(
            "in_sync", F.greatest("bronze_rows", "silver_rows") == F.col("matched_rows")
        )
    )
