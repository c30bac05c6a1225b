"""Per-load-date writes and small-file compaction for incrementally loaded layers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources import files
from strata.sources.layers import Layer
from strata.sources.merge import finish_interrupted_merge


def write_by_load_date(
    layer: Layer, df: DataFrame, load_date_column: str, min_tasks: int = 1
) -> None:
    """Overwrite a layer with separate files per load date, in one job instead of one per date."""
    load_dates = sorted(
        load_date for (load_date,) in df.select(load_date_column).distinct().collect()
    )
    num_loads = max(len(load_dates), 1)
    tasks_per_load = math.ceil(max(min_tasks, 1) / num_loads)
    load_index = (
        F.array_position(
            F.lit(load_dates).cast("array<date>"), F.col(load_date_column)
        ).cast("int")
        - 1
    )
    partition_id = load_index * tasks_per_load + F.pmod(
        F.hash(*df.columns), F.lit(tasks_per_load)
    )
    layer.replace_as_arranged(
        layer.conform(df).repartitionById(num_loads * tasks_per_load, partition_id)
    )


def file_sizes(layer: Layer) -> DataFrame:
    """Return each data ``file`` with its partition and ``row_count``, reading no data columns."""
    file_path = F.col("_metadata.file_path").alias("file")
    return (
        layer.read()
        .groupBy(*layer.partition_by, file_path)
        .agg(F.count("*").alias("row_count"))
    )


def compact(source: Layer, target: Layer, max_rows_per_file: int) -> DataFrame:
    """Compact ``source`` into ``target`` with the fewest files per partition the row limit allows.

    Source files are kept, so a failure loses no data; readers switch to the target afterwards.

    A row's position in its partition is its index in its file plus the cumulative row count of the
    preceding files. This numbers rows without sorting a partition in a single task and is
    deterministic across task retries. The shuffle then has one key per output file.

    Returns:
        The ``file_sizes`` of the source.
    """
    if max_rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    if files.paths_overlap(source.spark, source.path, target.path):
        raise ValueError("compact into another folder than the source")
    finish_interrupted_merge(source)
    sizes_df = materialize(file_sizes(source), "file-sizes")
    cumulative_rows = F.sum("row_count").over(
        Window.partitionBy(*source.partition_by).orderBy("file")
    )
    offsets_df = sizes_df.select("file", cumulative_rows - F.col("row_count")).toDF(
        "_file", "_offset"
    )
    numbered_df = (
        source.read()
        .withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_row": F.col("_metadata.row_index"),
            }
        )
        .join(offsets_df, "_file")
        .withColumn("_output", F.expr(f"(_offset + _row) div {int(max_rows_per_file)}"))
    )
    repartitioned_df = numbered_df.repartition(*source.partition_by, "_output")
    target.replace_as_arranged(repartitioned_df, max_rows_per_file)
    return sizes_df
