"""Replay a stored table as a stream to backfill a streaming table from an archive."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_scratch_path
from strata.sources import files

# The minimum input size that justifies a separate task, and the maximum input per state store.
_MIN_BYTES_PER_PARTITION = 1 << 20
_MAX_BYTES_PER_PARTITION = 4 << 30


@dataclass(frozen=True)
class Replay:
    """A table's ``rows`` as a stream, with a state partition count based on the table's size."""

    rows: DataFrame
    state_partitions: int


def replay(spark: SparkSession, path: str, schema: str, num_batches: int = 3) -> Replay:
    """Stream the Parquet data at ``path`` in about ``num_batches`` micro-batches.

    Batches consist of whole files. A directory with enough files is read in place. Otherwise the
    data is first rewritten to scratch space, without a shuffle, as enough smaller files to keep
    the cores busy in each batch.
    """
    size_bytes = files.size_in_bytes(spark, path)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes / _MIN_BYTES_PER_PARTITION
    )
    reader = spark.read.schema(schema)
    df = reader.parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / num_batches / max(int(parallelism), 1))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = reader.parquet(path)
    files_per_batch = max(math.ceil(len(df.inputFiles()) / num_batches), 1)
    stream_reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    state_partitions = math.ceil(
        max(2, parallelism, size_bytes / _MAX_BYTES_PER_PARTITION)
    )
    return Replay(stream_reader.parquet(path), state_partitions)
