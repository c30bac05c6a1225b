"""Layers: partitioned Parquet datasets with a declared schema."""

from __future__ import annotations

import json
import operator
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.session import session_settings
from strata.sources import files

# Directory name used for null partition values, and also for empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum directory name length on common file systems, and the characters that Spark
# percent-encodes as three bytes in partition paths.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_INVALID_PARTITION_MESSAGE = (
    "a partition value is too long for a folder name, or holds NUL"
)

# Merges stage rows in a hidden directory under the layer and track progress with marker files.
STAGING_PREFIX = ".merge-"
STAGED, PUBLISHED = "_STAGED", "_PUBLISHED"

# Opening a file has a fixed cost, so a small table with many partitions should be written by all
# cores instead of being coalesced into one task. With planned writes and adaptive query execution,
# an overwrite deletes nothing until the shuffle has completed.
WRITE_SETTINGS = {
    "spark.sql.optimizer.plannedWrite.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class InvalidPartitionValueError(ValueError):
    """Raised when a partition value is not valid in a directory name. The layer is unchanged."""


class UnfinishedMergeError(RuntimeError):
    """Raised when a merge is publishing or was interrupted mid-publish, so rows may be missing."""


@contextmanager
def refusing_unstorable_rows() -> Iterator[None]:
    """Re-raise ``Layer.storable`` validation failures as ``InvalidPartitionValueError``."""
    try:
        yield
    except Exception as error:
        if f"] {_INVALID_PARTITION_MESSAGE}" not in str(error):
            raise
        raise InvalidPartitionValueError(_INVALID_PARTITION_MESSAGE) from error


@dataclass(frozen=True)
class Layer:
    """A Parquet dataset at ``path``, available in the catalog as ``table`` once registered."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    table: str

    def exists(self) -> bool:
        """Return whether the layer has been written or registered, even if it is empty."""
        return files.exists(self.spark, self.path)

    def has_partitions(self) -> bool:
        """Return whether the layer has any partitions on disk."""
        return bool(
            files.list_children(self.spark, self.path, f"{self.partition_by[0]}=")
        )

    def unfinished_merges(self) -> list[str]:
        """Return the directories of merges that are fully staged but not yet published."""
        names = files.list_children(self.spark, self.path, STAGING_PREFIX)
        paths = (f"{self.path}/{name}" for name in names)
        return [
            path
            for path in paths
            if files.list_children(self.spark, path, "_") == [STAGED]
        ]

    def require_whole(self) -> None:
        """Raise ``UnfinishedMergeError`` if a merge is unfinished, to prevent incomplete reads."""
        if self.unfinished_merges():
            raise UnfinishedMergeError(
                f"a merge into {self.path} is unfinished; if it has stopped, run `strata recover`"
            )

    def read(self) -> DataFrame:
        """Read the layer with its columns in schema order.

        The explicit schema prevents the partition value ``01`` from being inferred as the number 1
        and makes an empty layer readable. Raises an error if the layer was never written or has an
        unfinished merge.
        """
        self.require_whole()
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        partition_discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        with session_settings(self.spark, partition_discovery_settings):
            df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.fieldNames())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema, converting empty partition strings to null as a read would."""
        columns = []
        for field in self.schema:
            column = F.col(field.name)
            if field.name in self.partition_by and isinstance(
                field.dataType, StringType
            ):
                column = F.when(~column.isin("", NULL_PARTITION), column).alias(
                    field.name
                )
            columns.append(column)
        return rows.select(*columns).to(self.schema)

    def unstorable(self) -> Column:
        """Return a predicate for rows with a partition value that is invalid in a directory name."""
        return reduce(operator.or_, self._misfits().values(), F.lit(False))

    def storable(self, rows: DataFrame) -> DataFrame:
        """Conform rows and add a check that fails the job on the first ``unstorable`` row."""
        validated_columns = {
            name: F.when(
                is_invalid, F.raise_error(_INVALID_PARTITION_MESSAGE)
            ).otherwise(F.col(name))
            for name, is_invalid in self._misfits().items()
        }
        return self.conform(rows).withColumns(validated_columns)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Conform and rebalance rows so that a write produces few, evenly sized files.

        Like a repartition, a rebalance co-locates each partition's rows, but it also splits skewed
        partitions across multiple tasks according to their size.
        """
        return self.storable(rows).hint("rebalance", *self.partition_by)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire layer, dropping partitions that have no new rows.

        Spark computes the rows, clears the directory and then writes. Use this for layers that can
        be rebuilt, and ``strata.sources.merge`` when existing rows must survive a failed write.
        """
        self._overwrite(self.clustered(rows), "static")

    def replace_as_arranged(self, rows: DataFrame, max_rows_per_file: int = 0) -> None:
        """Like ``replace``, for rows that the caller has already conformed and repartitioned."""
        projected_df = rows.select(*self.schema.fieldNames())
        self._overwrite(projected_df, "static", maxRecordsPerFile=max_rows_per_file)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows`` once all tasks have succeeded."""
        self._overwrite(self.clustered(rows), "dynamic")

    def partition_name(self) -> Column:
        """Return a column encoding each row's partition values as JSON, omitting nulls."""
        return F.to_json(F.struct(*self.partition_by), {"ignoreNullFields": "true"})

    def partition_values(self, name: str) -> dict[str, object]:
        """Parse a ``partition_name`` into a mapping of partition column to value."""
        values = json.loads(name, parse_float=str)
        return {column: values.get(column) for column in self.partition_by}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition names of conformed rows, one short string per partition."""
        partitions_df = rows.select(*self.partition_by).distinct()
        return {
            name for (name,) in partitions_df.select(self.partition_name()).collect()
        }

    def in_partitions(self, names: Collection[str]) -> Column:
        """Return a predicate for the named partitions that Spark uses for partition pruning."""
        return self.partition_name().isin(sorted(names))

    def write_beside(self, rows: DataFrame, path: str) -> None:
        """Write rows to a new directory using the layer's partition layout."""
        with session_settings(rows.sparkSession, WRITE_SETTINGS):
            self.clustered(rows).write.parquet(
                path, partitionBy=list(self.partition_by)
            )

    def _overwrite(self, rows: DataFrame, mode: str, **options: int) -> None:
        writer = rows.write.options(partitionOverwriteMode=mode, **options)
        with session_settings(
            rows.sparkSession, WRITE_SETTINGS
        ), refusing_unstorable_rows():
            writer.parquet(
                self.path, mode="overwrite", partitionBy=list(self.partition_by)
            )

    def _misfits(self) -> dict[str, Column]:
        is_invalid_by_column = {}
        for name in self.partition_by:
            if isinstance(self.schema[name].dataType, StringType):
                size = F.octet_length(name)
                max_size = _MAX_NAME_BYTES - len(f"{name}=".encode())
                escaped_size = size + 2 * F.regexp_count(
                    name, F.lit(_ESCAPED_CHARS_PATTERN)
                )
                is_too_long = (size > max_size // 3) & (escaped_size > max_size)
                is_invalid_by_column[name] = is_too_long | F.col(name).contains("\0")
        return is_invalid_by_column
