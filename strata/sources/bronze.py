"""Bronze layer: raw payloads stored as JSON Lines.

A snapshot consists of any number of pages, one payload each. Pages are split at record boundaries
into lines of the form ``{"table_name": ..., "records": [...]}``. This keeps files splittable at any
feed size, distinguishes an empty snapshot from a missing one, and avoids re-serializing values.
Pages that are not an array of objects are quarantined as text in a separate directory.

Ingesting a subset of feeds writes only those feeds to a new generation, along with a small index
that maps each feed to the generation holding its current snapshot. A generation without an index
contains the entire bronze layer.

Page DataFrames have the columns ``table_name``, ``body`` and ``verdict``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strata.functions.payloads import VALID_VERDICTS, validate_payload, split_payload
from strata.operators.keyed import filter_by_keys
from strata.session import new_scratch_path, create_local_df, unsorted_partition_writes
from strata.sources import files
from strata.sources.versioned import GenerationStore
from strata.spec import FEED_COLUMN, LISTING_COLUMNS, text_schema

RECORDS_PER_LINE = 50

_READABLE, _UNREADABLE = _KINDS = "readable", "unreadable"
_EMPTY_RECORDS_SCHEMA = StructType().add("records", ArrayType(StructType()))
_RAW_LINE_SCHEMA = StructType().add("value", "string")

# One row per feed: the generation holding its snapshot and that generation's feed count, if known.
_INDEX_SCHEMA = f"{FEED_COLUMN} string, generation string, landed bigint"

# Spark's JSON writer truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class PayloadError(ValueError):
    """Raised when a snapshot is rejected. Existing bronze data is unchanged."""


def pages_of_bodies(bodies: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Build validated pages from a DataFrame of ``table_name`` and ``body``."""
    verdict = validate_payload(F.col("body"), schema)["verdict"]
    return bodies.select(FEED_COLUMN, "body", verdict.alias("verdict"))


def _read_downloaded_text(
    spark: SparkSession, path: str, whole_files: bool
) -> DataFrame:
    """Read a download as text, rejecting a missing one so it is not treated as an empty snapshot."""
    if not files.exists(spark, path):
        raise PayloadError(f"nothing was downloaded to {path}")
    # Spark skips zero-byte files, but here they indicate an interrupted download.
    empty_files = files.list_empty_files(spark, path)
    if empty_files:
        raise PayloadError(f"empty payload file: {empty_files[0]}")
    text_df = spark.read.text(path, wholetext=whole_files)
    if not text_df.inputFiles():
        raise PayloadError(f"no payload files at {path}")
    return text_df


def pages_of_files(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    """Read validated pages for table ``name`` from files containing one JSON array each.

    Each file is read by a single task, so large snapshots should use many files or JSON Lines.
    """
    text_df = _read_downloaded_text(spark, path, whole_files=True)
    return pages_of_bodies(
        text_df.select(F.lit(name), "value").toDF(FEED_COLUMN, "body"), schema
    )


def pages_of_lines(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    """Read validated pages for table ``name`` from JSON Lines files, which are splittable."""
    lines_df = _read_downloaded_text(spark, path, whole_files=False).filter(
        F.trim("value") != ""
    )
    body = F.concat(F.lit("["), "value", F.lit("]"))
    return pages_of_bodies(
        lines_df.select(F.lit(name), body).toDF(FEED_COLUMN, "body"), schema
    )


def pages_of_rows(rows: DataFrame, name: str) -> DataFrame:
    """Serialize a DataFrame into pages for table ``name``, one page per row."""
    body = F.to_json(F.array(F.struct(*rows.columns)), _TIMESTAMP_FORMAT_OPTIONS)
    return rows.select(
        F.lit(name).alias(FEED_COLUMN), body.alias("body"), F.lit("ok").alias("verdict")
    )


def parse_records(
    bodies: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Parse each valid ``body`` into one row per record, with ``table_name`` and string ``columns``.

    Only Spark's file reader preserves values verbatim. The bodies are therefore round-tripped
    through a scratch bronze layer and parsed exactly as they would be in the silver stage.
    """
    spark = bodies.sparkSession
    bronze = Bronze(spark, new_scratch_path(spark, "bronze"))
    bronze.replace(
        bodies if "verdict" in bodies.columns else pages_of_bodies(bodies), strict=False
    )
    return bronze.records(text_schema(columns))


def _pages_to_lines(pages: DataFrame) -> DataFrame:
    """Convert pages to output lines, each tagged with its ``kind`` partition."""
    is_readable = F.col("verdict").isin(*VALID_VERDICTS)
    # Replacing raw line breaks is safe: in valid JSON they can only be whitespace between tokens.
    single_line_body = F.replace(
        F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    chunks_df = pages.select(
        F.rtrim(
            F.to_json(F.struct(FEED_COLUMN), {"ignoreNullFields": "false"}), F.lit("}")
        ).alias("head"),
        F.when(~is_readable, F.to_json(F.struct(FEED_COLUMN, "verdict", "body"))).alias(
            "quoted"
        ),
        F.when(is_readable, split_payload(single_line_body, RECORDS_PER_LINE)).alias(
            "runs"
        ),
    ).select("head", "quoted", F.explode_outer("runs").alias("run"))
    records_line = F.concat_ws("", "head", F.lit(',"records":['), "run", F.lit("]}"))
    return chunks_df.select(
        F.coalesce("quoted", records_line).alias("value"),
        F.when(F.isnull("quoted"), _READABLE).otherwise(_UNREADABLE).alias("kind"),
    )


class Bronze:
    """Store for each feed's current raw snapshot. A failed write keeps the previous snapshot."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self.generations = GenerationStore(spark, root)

    def replace(self, pages: DataFrame, strict: bool = True) -> None:
        """Overwrite the layer with ``pages``. If ``strict``, any unreadable page fails the write."""
        with self.generations.replacement() as generation_dir:
            self._write(_pages_to_lines(pages), generation_dir)
            if strict and self._holds(generation_dir, _UNREADABLE):
                raise PayloadError(
                    "a payload is no JSON array of objects that fit the schema"
                )

    def replace_feeds(self, pages: DataFrame, feeds: DataFrame) -> None:
        """Replace only the snapshots of ``feeds`` with ``pages``. Feed names must be unique."""
        retained_index_df = self._index().join(feeds, FEED_COLUMN, "left_anti")
        with self.generations.replacement() as generation_dir:
            self._write(_pages_to_lines(pages), generation_dir)
            retained_index_df.union(
                self._entries(feeds, generation_dir, feeds.count())
            ).write.parquet(f"{generation_dir}/feeds")

    def expire(self) -> list[str]:
        """Expire superseded snapshots and return the directories that still need deleting.

        Current snapshots are first consolidated into one generation that supersedes all others,
        including failed ingestions. Superseded generations written by this run are deleted; those
        from earlier runs are returned and left to the storage retention policy. Repeating the call
        writes nothing.
        """
        current_dir = self.generations.current()
        if current_dir and (
            list(self._sources()) != [current_dir] or self.generations.abandoned()
        ):
            line_dfs = [
                self._pages(kind, _RAW_LINE_SCHEMA).select("value", F.lit(kind))
                for kind in _KINDS
            ]
            feeds = self.feeds()
            with self.generations.replacement() as generation_dir:
                self._write(_union_all(line_dfs).toDF("value", "kind"), generation_dir)
                self._entries(feeds, generation_dir, feeds.count()).write.parquet(
                    f"{generation_dir}/feeds"
                )
        self.generations.discard_own_superseded()
        return self.generations.superseded()

    def feeds(self) -> DataFrame:
        """Return the ``table_name`` of each feed that has a snapshot, readable or not."""
        return self._index().select(FEED_COLUMN)

    def records(self, schema: StructType, feeds: DataFrame | None = None) -> DataFrame:
        """Read the records of ``feeds`` (default: all) as ``table_name`` plus the schema's columns.

        JSON keys are matched by exact name; missing keys become null and unknown keys are dropped.
        String columns preserve values of other types verbatim.
        """
        if self.generations.current() is None:
            raise FileNotFoundError(f"nothing has landed in {self._root}")
        pages = self._pages(
            _READABLE, StructType().add("records", ArrayType(schema)), feeds
        )
        return pages.select(FEED_COLUMN, F.inline("records"))

    def record_counts(self, with_superseded: bool = False) -> DataFrame:
        """Return ``table_name`` and a ``records`` count for each feed with a readable snapshot.

        If ``with_superseded`` is set, count all stored files, even those not visible to readers.
        """
        if with_superseded:
            generation_dirs = self.generations.paths()
            pages = _union_all(
                self._scan(path, _READABLE, _EMPTY_RECORDS_SCHEMA)
                for path in generation_dirs
            )
        else:
            pages = self._pages(_READABLE, _EMPTY_RECORDS_SCHEMA)
        return pages.groupBy(FEED_COLUMN).agg(
            F.sum(F.array_size("records")).alias("records")
        )

    def unreadable(self) -> DataFrame:
        """Return ``table_name``, ``verdict`` and ``body`` for pages that are not object arrays."""
        return self._pages(
            _UNREADABLE, StructType.fromDDL("verdict string, body string")
        )

    def may_have_unreadable_pages(self) -> bool:
        """Return False if ``unreadable`` is guaranteed to be empty, without reading any files."""
        current_dir = self.generations.current()
        is_self_contained = current_dir and not self._has_index(current_dir)
        generation_dirs = (
            [current_dir] if is_self_contained else self.generations.paths()
        )
        return any(self._holds(path, _UNREADABLE) for path in generation_dirs)

    def _pages(
        self, kind: str, schema: StructType, feeds: DataFrame | None = None
    ) -> DataFrame:
        """Read the current lines of ``feeds``. Generations with no other feeds skip the filter."""
        dfs = [create_local_df(self._spark, [], _prepend_feed_field(schema))]
        for generation_dir, selected_feeds in self._sources(feeds).items():
            lines_df = self._scan(generation_dir, kind, schema)
            dfs.append(
                lines_df
                if selected_feeds is None
                else filter_by_keys(lines_df, selected_feeds, FEED_COLUMN)
            )
        return _union_all(dfs)

    def _sources(self, feeds: DataFrame | None = None) -> dict[str, DataFrame | None]:
        """Map each required generation path to the feeds to read from it, or None for all."""
        current_dir = self.generations.current()
        if current_dir and not self._has_index(current_dir):
            return {current_dir: feeds}
        index_df = (
            self._index()
            if feeds is None
            else self._index().join(feeds, FEED_COLUMN, "left_semi")
        )
        generation = F.col("generation")
        required_generations = (
            index_df.groupBy(generation).agg(F.count("*") == F.max("landed")).collect()
        )
        return {
            f"{self._root}/{name}": (
                None if needs_all_feeds else index_df.filter(generation == name)
            )
            for name, needs_all_feeds in required_generations
        }

    def _index(self) -> DataFrame:
        current_dir = self.generations.current()
        if current_dir is None:
            return create_local_df(self._spark, [], _INDEX_SCHEMA)
        if self._has_index(current_dir):
            return self._spark.read.schema(_INDEX_SCHEMA).parquet(
                f"{current_dir}/feeds"
            )
        feeds = _union_all(
            self._scan(current_dir, kind, StructType()) for kind in _KINDS
        )
        return self._entries(feeds.distinct(), current_dir, None)

    def _scan(self, generation_dir: str, kind: str, schema: StructType) -> DataFrame:
        """Read the feed column and ``schema`` fields from one ``kind`` partition of a generation."""
        path = f"{generation_dir}/pages/kind={kind}"
        if not self._holds(generation_dir, kind):
            return create_local_df(self._spark, [], _prepend_feed_field(schema))
        if schema is _RAW_LINE_SCHEMA:
            feed = F.get_json_object("value", f"$.{FEED_COLUMN}").alias(FEED_COLUMN)
            return self._spark.read.text(path).select(feed, "value")
        return self._spark.read.schema(_prepend_feed_field(schema)).json(
            path, mode="FAILFAST"
        )

    def _holds(self, generation_dir: str, kind: str) -> bool:
        return files.exists(self._spark, f"{generation_dir}/pages/kind={kind}")

    def _has_index(self, generation_dir: str) -> bool:
        return files.exists(self._spark, f"{generation_dir}/feeds")

    @staticmethod
    def _entries(
        feeds: DataFrame, generation_dir: str, feed_count: int | None
    ) -> DataFrame:
        generation = F.lit(generation_dir.rpartition("/")[2]).alias("generation")
        return feeds.select(
            FEED_COLUMN, generation, F.lit(feed_count).cast("bigint").alias("landed")
        )

    @staticmethod
    def _write(lines_df: DataFrame, generation_dir: str) -> None:
        with unsorted_partition_writes(lines_df.sparkSession):
            lines_df.write.partitionBy("kind").text(f"{generation_dir}/pages")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _prepend_feed_field(schema: StructType) -> StructType:
    return StructType([*StructType().add(FEED_COLUMN, "string"), *schema])
