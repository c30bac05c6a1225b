"""Approximate aggregations using mergeable, bounded-size sketches that avoid shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches from the scan tasks are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 512


def build_hll_sketches(
    df: DataFrame, column: str, group_by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch (``summary``) of a column's non-null values per group.

    The default precision uses at most 16 kB per sketch and has a standard error of 0.8%.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), precision)
    return (
        df.filter(F.isnotnull(column)).groupBy(*group_by).agg(sketch.alias("summary"))
    )


def estimate_distinct_counts(
    sketches: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge stored sketches into a distinct count ``estimate`` per group of each ``rollup_level``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("estimate")
    level_estimates = [
        sketches.groupBy(*group_by)
        .agg(estimate)
        .withColumn("rollup_level", F.lit(level))
        for level, group_by in levels.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_estimates
    )
    group_columns = [name for name in sketches.columns if name in combined.columns]
    return combined.select("rollup_level", *group_columns, "estimate")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find the frequent values of each string column, with their approximate row counts.

    A value is frequent if its fraction of the rows is at least ``support``. No value below half
    that fraction is reported, and the estimation error is less than a quarter of it.
    """
    # A frequent-items sketch with M entries has an error of at most 3.5 N / M over N values.
    max_tracked = math.ceil(16 / support)
    threshold = 0.75 * support
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("field_value"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), F.lit(max_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / support))
    )
    return (
        df.unpivot([], list(columns), "column_name", "field_value")
        .filter(F.isnotnull("field_value"))
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(sketch.alias("summary"))
        .groupBy("column_name")
        .agg(top_k.alias("top"))
        .select("column_name", F.inline("top").alias("field_value", "approx_rows"))
        .filter(F.col("approx_rows") >= threshold * df.count())
    )
