"""Reports on a table's current partitions and on candidate partitioning schemes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import trim_and_lower
from strata.operators.keyed import lookup_join
from strata.operators.transform import nullify_empty_partition_values
from strata.session import materialize, create_local_df


def spelling_variants(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Find partitions that differ only in case or surrounding spaces, flagging each group's largest."""
    partitions = (
        nullify_empty_partition_values(df, partition_by)
        .groupBy(*partition_by)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "place",
            F.to_json(F.array(*[trim_and_lower(name) for name in partition_by])),
        )
    )
    spelling = F.struct(*partition_by)
    variant_groups = (
        partitions.groupBy("place")
        .agg(
            F.min_by(spelling, F.struct(-F.col("row_count"), spelling)).alias("main"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return lookup_join(partitions, variant_groups, ["place"]).select(
        *partition_by,
        "row_count",
        *[F.col("main")[name].alias(f"main_{name}") for name in partition_by],
        (spelling == F.col("main")).alias("is_main"),
    )


def normalize_partition_spellings(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Replace each spelling variant's partition values with those of its group's largest partition."""
    variants = spelling_variants(df, partition_by).filter(~F.col("is_main"))
    variants = materialize(variants.drop("row_count", "is_main"), "spelling-variants")
    canonical_values = {name: F.coalesce(f"main_{name}", name) for name in partition_by}
    joined = lookup_join(
        nullify_empty_partition_values(df, partition_by), variants, partition_by, "left"
    )
    return joined.withColumns(canonical_values).select(*df.columns)


def diff_partitions(
    df: DataFrame, layouts: Sequence[Sequence[str]], small_threshold: int = 100
) -> DataFrame:
    """Report partition count, size and skew for each candidate list of string partition columns.

    The exact median is computed from a histogram of partition sizes. N rows allow at most sqrt(2N)
    distinct sizes, so the histogram stays small regardless of the number of partitions.
    """
    columns = list(dict.fromkeys(name for layout in layouts for name in layout))
    layouts_by_label = {",".join(layout): layout for layout in layouts}
    partitions = [
        F.struct(F.lit(label).alias("layout"), F.array(*layout).alias("partition"))
        for label, layout in layouts_by_label.items()
    ]
    histogram = (
        nullify_empty_partition_values(df, columns)
        .groupBy(*columns)
        .count()
        .select(F.inline(F.array(*partitions)), "count")
        .groupBy("layout", "partition")
        .agg(F.sum("count").alias("size"))
        .groupBy("layout", "size")
        .count()
    )
    # Add zero-count placeholders so every layout has a result, even for an empty table.
    placeholders = [(label, None, 0) for label in layouts_by_label]
    histogram = histogram.union(
        create_local_df(df.sparkSession, placeholders, histogram.schema)
    )

    size, count = F.col("size"), F.col("count")
    layout_window = Window.partitionBy("layout")
    median_offset = 2 * F.sum(count).over(layout_window.orderBy(size)) - F.sum(
        count
    ).over(layout_window)
    lower_median = F.min(F.when(F.col("past_middle") >= 0, size))
    upper_median = F.min(F.when(F.col("past_middle") > 0, size))
    return (
        histogram.withColumn("past_middle", median_offset)
        .groupBy("layout")
        .agg(
            F.sum(count).alias("partition_count"),
            F.sum(F.when(size < small_threshold, count).otherwise(0)).alias(
                "small_partitions"
            ),
            F.max(size).alias("largest_rows"),
            (F.max(size) / F.sum(size * count)).alias("largest_share"),
            ((lower_median + upper_median) / 2).alias("median_rows"),
        )
    )


def partition_changes(
    before: DataFrame, after: DataFrame, catalog_partitions: DataFrame
) -> DataFrame:
    """Compare each partition's ``count`` across two snapshots and check if the catalog now lists it."""
    rows_before, rows_after = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("before", "after")
    )
    change_type = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "dropped")
        .otherwise("kept")
    )
    return (
        before.withColumnRenamed("count", "before")
        .unionByName(
            after.withColumnRenamed("count", "after"), allowMissingColumns=True
        )
        .unionByName(
            catalog_partitions.withColumn("in_catalog", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*catalog_partitions.columns)
        .agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            change_type.alias("change_type"),
            (F.count("in_catalog") > 0).alias("listed"),
        )
    )
