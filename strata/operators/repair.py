"""Deduplication and repair strategies for tables that fail their key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import concat_matching_names
from strata.operators.keyed import lookup_join
from strata.operators.quality import duplicate_keys, has_null_key
from strata.session import materialize


def _non_null_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return duplicate_keys(rows.filter(~has_null_key(key)), key).select(*key)


def filter_unique_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is non-null and unique."""
    return lookup_join(
        rows.filter(~has_null_key(key)),
        _non_null_duplicate_keys(rows, key),
        key,
        "left_anti",
    )


def route_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Label each row with a ``route``: accepted, null_key or duplicate_key.

    The duplicate keys are materialized because callers read the result once per output.
    """
    duplicates = materialize(_non_null_duplicate_keys(rows, key), "repeated-keys")
    route = F.when(has_null_key(key), "null_key").when(
        F.col("_repeated"), "duplicate_key"
    )
    flagged = lookup_join(
        rows, duplicates.withColumn("_repeated", F.lit(True)), key, "left"
    )
    return flagged.select(*rows.columns, route.otherwise("accepted").alias("route"))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per non-null key, by ``order`` and then the remaining columns.

    Nulls sort last. All columns are compared, so the result does not depend on input row order.
    """
    sort_columns = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    fields = [
        field
        for name in sort_columns
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    first_rows = (
        rows.filter(~has_null_key(key))
        .groupBy(*key)
        .agg(F.min(F.struct(*fields)).alias("_first"))
    )
    return first_rows.select(*key, "_first.*").select(*rows.columns)


def keep_most_complete(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the row with the fewest nulls per non-null key."""
    null_count = sum(F.isnull(name).cast("int") for name in rows.columns)
    return first_per_key(rows.withColumn("_nulls", null_count), key, ["_nulls"]).drop(
        "_nulls"
    )


def find_key_conflicts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Report the row count, distinct row count and conflicting columns for each duplicate key."""
    variants = lookup_join(
        rows, _non_null_duplicate_keys(rows, key), key, "left_semi"
    ).groupBy(*rows.columns)
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in rows.columns
        if name not in key
    }
    return (
        variants.agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("variants"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
    )
