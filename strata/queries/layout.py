"""Jobs for catalog registration, partition management and file compaction."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import partitions
from strata.operators.history import DATE, RECORD_ID
from strata.operators.transform import nullify_empty_partition_values, count_groups
from strata.plans.anonymized_copy import write_anonymized
from strata.queries.defaults import COUNTRY, STATE
from strata.session import materialize
from strata.sources import catalog, files
from strata.sources.bronze import parse_records
from strata.sources.compaction import compact, file_sizes, write_by_load_date
from strata.sources.lake import Lake
from strata.sources.tables import read_table, table_path
from strata.spec import LISTINGS, LOCATION

CANDIDATE_LAYOUTS = (
    ("country",),
    ("country", "state"),
    ("city",),
    ("country", "state", "city"),
)

_BYTES_PER_LOAD_TASK = 512 << 20


def layer_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three layers, register each as an external table and describe the tables.

    External tables give analysts SQL access and can be dropped without deleting data. Returns one
    row per layer with its catalog table's columns, partition columns, partition count and row
    count.
    """
    lake = Lake.scratch(spark)
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    lake.silver.replace(listings_df)
    write_anonymized(lake.silver_anom, listings_df, LISTINGS.sensitive)
    lake.gold.replace(count_groups(listings_df, LISTINGS.group_by))
    metadata_dfs = []
    for name, layer in lake.published.items():
        catalog.register(layer)
        metadata_dfs.append(
            catalog.describe_table(layer).select(F.lit(name).alias("layer"), "*")
        )
    return reduce(DataFrame.union, metadata_dfs)


def catalog_partition_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a registered table, sync its catalog partitions and report the partition changes.

    An add-only sync would leave stale catalog entries for partitions whose files were deleted.
    Returns one row per partition in either snapshot, with its before and after row counts and
    whether it is still ``listed``.
    """
    silver = Lake.scratch(spark).silver
    silver.replace(read_table(spark, data_dir, "brewery_listings"))
    catalog.register(silver)
    before_df = materialize(
        spark.table(silver.table).groupBy(*LOCATION).count(), "partition-sizes"
    )

    silver.replace(parse_records(read_table(spark, data_dir, "bronze_objects")))
    catalog.sync_partitions(silver)
    after_df = spark.table(silver.table).groupBy(*LOCATION).count()
    return partitions.partition_changes(
        before_df, after_df, catalog.list_partitions(silver)
    )


def silver_partition_lookup(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, state: str = STATE
) -> DataFrame:
    """Query the silver table for one state's listings, using partition pruning.

    Silver is partitioned for this access pattern. ``country`` and ``state`` must match exactly, and
    the listings are returned unchanged.
    """
    silver = Lake.scratch(spark).silver
    silver.replace(read_table(spark, data_dir, "brewery_listings"))
    catalog.register(silver)
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:silver) WHERE country = :country AND state = :state",
        args={"silver": silver.table, "country": country, "state": state},
    )


def partition_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location partitions whose values differ only in case or leading and trailing spaces.

    Filtering on one spelling misses the others. Returns one row per affected partition, with its
    row count and the spelling used by the location's largest partition.
    """
    return partitions.spelling_variants(
        read_table(spark, data_dir, "brewery_listings"), LOCATION
    )


def partition_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate partitioning schemes by partition count, size and skew.

    Too few partitions limit pruning, and too many produce small files. Returns one row per entry in
    ``CANDIDATE_LAYOUTS``; partitions with fewer than 100 rows count as small. No data is written.
    """
    listings_df = read_table(spark, data_dir, "brewery_listings")
    return partitions.diff_partitions(listings_df, CANDIDATE_LAYOUTS)


def layer_compaction(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = 50_000
) -> DataFrame:
    """Compact the small files that daily loads leave in an archive and report row and file counts.

    Every file adds a storage request to each read. Returns one row per partition with its row and
    distinct record counts after compaction, and its file counts before and after.
    """
    history_df = read_table(spark, data_dir, "listing_history")
    input_bytes = files.size_in_bytes(spark, table_path(data_dir, "listing_history"))
    lake = Lake.scratch(spark)
    archive_layer, compacted_layer = (
        lake.layer(name, history_df.schema) for name in ("archive", "compacted")
    )
    write_by_load_date(
        archive_layer, history_df, DATE, math.ceil(input_bytes / _BYTES_PER_LOAD_TASK)
    )
    old_files_df = compact(archive_layer, compacted_layer, max_rows_per_file)

    distinct_records_df = compacted_layer.read().select(*LOCATION, RECORD_ID).distinct()
    return (
        old_files_df.select(*LOCATION, F.col("file").alias("old_file"))
        .unionByName(file_sizes(compacted_layer), allowMissingColumns=True)
        .unionByName(distinct_records_df, allowMissingColumns=True)
        .groupBy(*LOCATION)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(RECORD_ID).alias("distinct_records"),
            F.count("old_file").alias("files_before"),
            F.count("file").alias("files_after"),
        )
    )
