"""Build WARC 1.1 records from pages, parse them, and read and write WARC files."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.archive import RECORD_END, RecordParts, content_address
from strata.operators.keyed import lookup_join
from strata.session import materialize

# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"
_EPOCH = datetime.fromtimestamp(0, UTC)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, fetched_at: datetime = _EPOCH
) -> RecordParts:
    """Build a record per (``page_id``, ``url``, ``html``) row, with the full HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    ``response`` and the rest are ``revisit`` records referring to it. Smaller payloads are always
    responses.

    Null HTML is treated as empty and a null URL as ``about:blank``; line breaks, tabs and spaces in
    a URL are percent-encoded. A null id sorts lowest. Rows tied for the largest id are all
    responses, and duplicate rows produce identical records. Other columns are ignored, and empty
    input yields an empty archive.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    metadata = payloads.select(
        "page_id",
        "uri",
        content_address("payload").alias("address"),
        F.sha1("payload").alias("sha1"),
        F.length("payload").alias("bytes"),
    )
    metadata = materialize(
        metadata.withColumn("record_id", _record_id()), "page-digests"
    )
    canonical_record = F.max(F.struct("page_id", "record_id", "uri"))
    originals = (
        metadata.filter(F.col("bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(canonical_record.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    headers = (
        lookup_join(metadata, originals, ["address"], "left")
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .select(
            _build_header(fetched_at).cast("binary").alias("header"),
            F.when(F.isnull("original"), F.col("address")).alias("address"),
        )
    )
    return RecordParts(headers, payloads.select("payload"))


def split_records(records: DataFrame) -> RecordParts:
    """Split each ``record`` into its headers (WARC and HTTP) and payload for archiving."""
    parts = _split_header_and_payload(records)
    headers = parts.select("header", content_address("payload").alias("address"))
    return RecordParts(headers, parts.select("payload"))


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page metadata index by parsing each raw ``record``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``,
    ``refers_to`` (a page id) and ``url``. A revisit takes the size and digest of the record it
    refers to, or nulls if that record is missing from the input.
    """

    def extract_field(name: str) -> Column:
        value = F.regexp_extract(
            F.col("header").cast("string"), f"\r\n{name}: ([^\r]*)", 1
        )
        return F.nullif(value, F.lit(""))

    entries = _split_header_and_payload(records).select(
        F.struct(
            extract_field("Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("bytes"),
            F.sha1("payload").alias("sha1"),
        ).alias("own"),
        extract_field("WARC-Type").alias("record_type"),
        F.coalesce(
            extract_field("WARC-Refers-To"), extract_field("WARC-Record-ID")
        ).alias("holder"),
        extract_field("WARC-Target-URI").alias("url"),
    )
    entries = materialize(entries, "record-index")
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        entries.filter(~is_revisit).groupBy("holder").agg(F.max("own").alias("held"))
    )
    return lookup_join(entries, originals, ["holder"], "left").select(
        "own.page_id",
        F.col("held.bytes").alias("payload_bytes"),
        F.col("held.sha1").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("held.page_id")).alias("refers_to"),
        "url",
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, one gzipped WARC file per partition."""
    bodies = records.select(_strip_record_end("record").cast("string"))
    bodies.write.text(path, compression="gzip", lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``.

    Each task holds a whole file in memory, in its on-disk form.
    """
    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(_parse_warc_batches, "record binary")


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the page, so task retries produce the same id."""
    digest = F.sha2(F.to_json(F.struct("page_id", "uri", "address")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _build_header(fetched_at: datetime) -> Column:
    """Build a page's WARC and HTTP headers, omitting null fields."""
    is_revisit = F.isnotnull("original")
    http = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "bytes",
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http)
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE), http
    )


def _strip_record_end(record_col: str) -> Column:
    return F.substring(record_col, 1, F.length(record_col) - len(RECORD_END))


def _split_header_and_payload(records: DataFrame) -> DataFrame:
    text = F.col("body").cast("string")
    warc_header, both_headers = (
        F.substring_index(text, _BLANK_LINE, n) for n in (1, 2)
    )
    has_http = warc_header.rlike(r"(?i)\nContent-Type:\s*application/http")
    header_end = F.octet_length(
        F.when(has_http, both_headers).otherwise(warc_header)
    ) + len(_BLANK_LINE)
    bodies = records.select(_strip_record_end("record").alias("body")).withColumn(
        "cut", header_end
    )
    return bodies.select(
        F.substring("body", 1, F.col("cut")).alias("header"),
        F.substring("body", F.col("cut") + 1, F.length("body")).alias("payload"),
    )


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            records = _iter_records(content.as_py())
            while chunk := list(islice(records, 256)):
                yield pa.record_batch({"record": pa.array(chunk, pa.binary())})


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:\s*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        terminator = stream.read(len(RECORD_END))
        if terminator != RECORD_END:
            raise ValueError(f"a WARC record is cut short: {header[:200]!r}")
        yield header + block + terminator
