"""SparkSession setup, shared scratch storage and common DataFrame helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.sources import files

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs issue many short, similar queries, so cut plan-building overhead and cache generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Session config key that holds the active ``temporary_scratch`` directory.
_TEMPORARY_SCRATCH_KEY = "spark.strata.temporaryScratch"

# Below this many narrow rows per task, startup and file creation overhead dominate.
_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with AQE enabled. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("strata")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def unsorted_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers to avoid sorting large rows by partition."""
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"})


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without that setting: on a cluster, a temporary folder of one
    machine would be invisible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under the shared folder named by ``spark.checkpoint.dir``."""
    parent = spark.conf.get(_TEMPORARY_SCRATCH_KEY, None)
    if not parent:
        parent = f"{_get_scratch_root(spark)}/strata-{spark.sparkContext.applicationId}"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a new temporary directory that is deleted on exit.

    DataFrames backed by scratch files must be consumed or written elsewhere inside the block.
    """
    scratch_dir = files.OwnedFolder(spark, new_scratch_path(spark, "temporary"))
    try:
        with session_settings(spark, {_TEMPORARY_SCRATCH_KEY: scratch_dir.path}):
            yield
    finally:
        scratch_dir.discard()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as unpartitioned Parquet, overwriting ``path``, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to avoid recomputation.

    Unlike a cache, the written copy survives executor loss. It also truncates the lineage and gives
    Spark accurate size statistics for deciding whether to broadcast it.
    """
    return write_and_read(df, new_scratch_path(df.sparkSession, prefix))


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]


def limit_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the larger of the default parallelism and the partitions ``row_count`` needs."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, row_count // _ROWS_PER_TASK))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
