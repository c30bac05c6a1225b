"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` holds deduplicated payloads keyed by
SHA-256. ``headers`` holds the exact header bytes of each record and the address of its payload.
Joining the two reconstructs the records byte for byte.

Payloads are bucketed by address, so reads shuffle the headers but not the payloads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keyed import lookup_join
from strata.sources import files

RECORD_END = b"\r\n\r\n"

# Payloads with more references than this are hot keys, joined separately to avoid bucket skew.
CROWDED_USES = 1000

_MAX_BUCKETS = 100_000
_HEADERS_SCHEMA = "header binary, address binary"
_PAYLOADS_SCHEMA = "address binary, payload binary, uses bigint"


class RecordParts(NamedTuple):
    """WARC records split into headers and payloads.

    ``headers`` has ``header`` and ``address``, which is null for a record without a payload.
    ``payloads`` has ``payload`` and may contain duplicates.
    """

    headers: DataFrame
    payloads: DataFrame


def content_address(payload: Column | str) -> Column:
    """Return a payload's SHA-256 address, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def write_archive(parts: RecordParts, path: str) -> None:
    """Write records to a new archive. It is readable once the manifest, written last, exists."""
    spark = parts.headers.sparkSession
    if files.list_children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    path = files.qualify_path(spark, path)
    # Use one bucket per shuffle partition so each bucket is written by one task, as one file.
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    deduplicated_df = (
        parts.payloads.filter(F.length("payload") > 0)
        .groupBy(content_address("payload").alias("address"))
        .agg(F.first("payload").alias("payload"), F.count("*").alias("uses"))
    )
    with _temp_table_name(spark) as table:
        writer = deduplicated_df.write.format("parquet").bucketBy(
            num_buckets, "address"
        )
        writer.saveAsTable(table, path=f"{path}/payloads", compression="zstd")
    parts.headers.select("header", "address").write.parquet(
        f"{path}/headers", compression="zstd"
    )
    files.write_text(
        spark, f"{path}/manifest.json", json.dumps({"buckets": num_buckets})
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, returning the original bytes of each record in a ``record`` column.

    Every payload is verified against its address; a missing or corrupt payload fails the read.
    """
    path = files.qualify_path(spark, path)
    num_buckets = int(
        json.loads(files.read_text(spark, f"{path}/manifest.json"))["buckets"]
    )
    location = f"{path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({_PAYLOADS_SCHEMA}) USING parquet "
            f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        payloads_df = spark.table(table)
    headers_df = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")

    with_payload_df = headers_df.filter(F.isnotnull("address"))
    hot_payloads_df = payloads_df.filter(F.col("uses") > CROWDED_USES)
    non_skewed_df = lookup_join(
        with_payload_df, hot_payloads_df.select("address"), ["address"], "left_anti"
    )
    joined_df = non_skewed_df.join(
        payloads_df.hint("merge"), "address", "left"
    ).unionByName(lookup_join(with_payload_df, hot_payloads_df, ["address"]))
    error = F.raise_error(
        F.concat(F.lit("missing or altered payload "), F.hex("address"))
    )
    verified = F.when(
        content_address("payload") == F.col("address"), F.col("payload")
    ).otherwise(error)
    header_only_df = headers_df.filter(F.isnull("address")).select("header")
    bodies_df = joined_df.select(F.concat("header", verified).alias("body")).union(
        header_only_df
    )
    return bodies_df.select(F.concat("body", F.lit(RECORD_END)).alias("record"))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    A table is needed because Spark only reads bucketing metadata from the catalog.
    """
    name = f"archive_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
