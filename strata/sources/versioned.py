"""Versioned storage for datasets that cannot be rebuilt and so are never overwritten in place.

Each replacement is written to a new numbered directory (a generation) and committed by creating
a marker file. Readers use the latest committed generation, so replacements are atomic. Only one
writer per dataset is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import create_local_df
from strata.sources import files

_GENERATION_PREFIX = "generation-"
_CHANGES_PREFIX = "changes-"
_COMPLETE = "_COMPLETE"

# How many of its own generations a writer retains for readers that are still on an older one.
_RETAINED_GENERATIONS = 3

# Number of upserts a keyed table accumulates before compaction.
FOLD_EVERY = 16


class GenerationStore:
    """Manages the generations under ``root``. Those from earlier runs are never deleted."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._written: list[files.OwnedFolder] = []

    def paths(self) -> list[str]:
        """Return all generation paths, oldest first, including uncommitted ones."""
        names = files.list_children(self._spark, self._root, _GENERATION_PREFIX)
        return [f"{self._root}/{name}" for name in names]

    def current(self) -> str | None:
        """Return the path of the latest committed generation, or None if there is none."""
        for path in reversed(self.paths()):
            if files.exists(self._spark, f"{path}/{_COMPLETE}"):
                return path
        return None

    def superseded(self) -> list[str]:
        """Return the paths of generations older than the current one."""
        current = self.current()
        return [path for path in self.paths() if current and path < current]

    def abandoned(self) -> list[str]:
        """Return the paths of uncommitted generations newer than the current one."""
        current = self.current() or ""
        return [path for path in self.paths() if path > current]

    def discard_own_superseded(self, keep: int = 1) -> None:
        """Delete all but the latest ``keep`` generations created by this writer."""
        while len(self._written) > keep:
            self._written.pop(0).discard()

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a new generation path and commit it if the block exits without an error."""
        paths = self.paths()
        next_generation = int(paths[-1].rpartition("-")[2]) + 1 if paths else 1
        path = f"{self._root}/{_GENERATION_PREFIX}{next_generation:010d}"
        with _mark_complete_on_success(self._spark, path) as folder:
            yield folder.path
        self._written.append(folder)


@contextmanager
def _mark_complete_on_success(
    spark: SparkSession, path: str
) -> Iterator[files.OwnedFolder]:
    folder = files.OwnedFolder(spark, path)
    try:
        yield folder
    except Exception:
        folder.discard()
        raise
    files.touch(spark, f"{path}/{_COMPLETE}")


class VersionedTable:
    """An unpartitioned Parquet table whose new content may be computed from its old content."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.generations = GenerationStore(spark, root)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        current = self.generations.current()
        if current is None:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{current}/rows")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the content. After a failure the earlier content is still current."""
        with self.generations.replacement() as generation_path:
            rows.to(self.schema).write.parquet(f"{generation_path}/rows")
        self.generations.discard_own_superseded(keep=_RETAINED_GENERATIONS)


class KeyedTable(VersionedTable):
    """A merge-on-read table for frequent upserts, such as streaming micro-batches.

    ``resolve`` merges any mix of old and new rows into the current rows. Its result must not
    depend on row order or duplicates, which makes replaying a batch after a restart idempotent.

    Each upsert is written to a change directory next to the base rows and committed with a marker
    file. Every ``FOLD_EVERY`` upserts, the changes are compacted into a new generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, root, schema)
        self._resolve = resolve

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows with all committed upserts applied.

        ``key_filter`` may select a subset of keys. It runs first, so other rows are not merged.
        """
        current = self.generations.current()
        if current is None:
            return create_local_df(self.spark, [], self.schema)
        change_paths = self._changes(current)
        df = key_filter(
            self.spark.read.schema(self.schema).parquet(
                f"{current}/rows", *change_paths
            )
        )
        return self._resolve(df).to(self.schema) if change_paths else df

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, compacting the table once ``FOLD_EVERY`` upserts have accumulated."""
        rows = self._resolve(rows.to(self.schema)).to(self.schema)
        current = self.generations.current()
        if current is None:
            self.replace(rows)
            return
        path = f"{current}/{_CHANGES_PREFIX}{uuid.uuid4().hex}"
        with _mark_complete_on_success(self.spark, path):
            rows.write.parquet(f"{path}/rows")
        if len(self._changes(current)) >= FOLD_EVERY:
            self.replace(self.read())

    def _changes(self, generation_path: str) -> list[str]:
        """Return the data paths of a generation's committed upserts awaiting compaction."""
        names = files.list_children(self.spark, generation_path, _CHANGES_PREFIX)
        paths = (f"{generation_path}/{name}" for name in names)
        return [
            f"{path}/rows"
            for path in paths
            if files.exists(self.spark, f"{path}/{_COMPLETE}")
        ]
