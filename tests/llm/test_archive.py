"""Test that WARC records round-trip through an archive byte for byte. All data is synthetic."""

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import queries, warc
from strata.llm.archive import read_archive, write_archive
from strata.llm.queries_sql import ARCHIVED_PAGES
from strata.session import session_settings, create_local_df
from tests.llm.corpus import run_duckdb, prose, with_conflicting_columns
from tests.support import bag, get_physical_plan

LARGE, JUST_TOO_SMALL = "é" * 500, "x" * 999
PAGES = [
    *[(n, f"http://example.com/{n}", LARGE) for n in (3, 1, 9, 9, None)],
    *[(n, "http://example.com/small", JUST_TOO_SMALL) for n in range(10, 16)],
    (20, None, None),
    (21, "", ""),
    (22, "http://example.com/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (23, "http://example.com/東京", prose(1, 300_000)),
    (None, "http://example.com/alone", "y" * 2000),
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def record(content_type: bytes, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\ncontent-type:  %s\r\nX-Odd: \xff\r\ncontent-length: %d\r\n\r\n"
    )
    return header % (content_type, len(block)) + block + b"\r\n\r\n"


def test_archived_pages_matches_reference_sql(spark, data_dir):
    expected = run_duckdb(
        ARCHIVED_PAGES, pages=queries.read_corpus_table(spark, data_dir, "pages")
    )
    result = queries.archived_pages(spark, data_dir).toArrow()
    assert result.schema.types == expected.schema.types and bag(result) == bag(expected)


@pytest.mark.parametrize("crowded_uses", [2, 1000])
def test_handles_edge_cases_revisits_and_skewed_payloads(
    spark, tmp_path, monkeypatch, crowded_uses
):
    monkeypatch.setattr("strata.llm.archive.CROWDED_USES", crowded_uses)
    write_archive(warc.build_page_records(pages(spark)), str(tmp_path))
    index = warc.index_pages(read_archive(spark, str(tmp_path)))
    assert bag(index.drop("url")) == bag(run_duckdb(ARCHIVED_PAGES, pages=pages(spark)))
    assert set(bag(index.filter("refers_to = 9"), "page_id")) == {(1,), (3,), (None,)}
    stored_payloads = bag(spark.read.parquet(str(tmp_path / "payloads")), "payload")
    assert stored_payloads == Counter(
        {(html.encode(),) for _, _, html in PAGES if html}
    )


def test_warc_files_round_trip_through_archive(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record(b"application/http", b"HTTP/1.1 200 OK\r\nServer: one\r\n\r\n" + image),
        record(b"application/http", b"HTTP/1.0 200 Fine\r\n\r\n" + image),
        record(b"image/png", image),
        record(b"application/http", b"HTTP/1.1 200 broken off"),
        *[record(b"text/plain", b"")] * 2,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    archive_path = str(tmp_path / "it's an archive")
    write_archive(
        warc.split_records(warc.read_warc_files(spark, str(tmp_path / "in"))),
        archive_path,
    )
    assert bag(spark.read.parquet(f"{archive_path}/payloads"), "payload", "uses") == {
        (image, 3): 1
    }
    warc.write_warc_files(
        read_archive(spark.newSession(), archive_path), str(tmp_path / "out")
    )
    assert bag(warc.read_warc_files(spark, str(tmp_path / "out"))) == Counter(
        zip(records)
    )


def test_page_records_are_well_formed_and_read_uses_bucketed_scan(spark, tmp_path):
    write_archive(warc.build_page_records(pages(spark)), str(tmp_path / "archive"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        records = read_archive(spark, str(tmp_path / "archive"))
        assert "SelectedBucketsCount: 8 out of 8" in get_physical_plan(records)
    warc.write_warc_files(records, str(tmp_path / "out"))
    assert bag(warc.read_warc_files(spark, str(tmp_path / "out"))) == bag(records)


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path):
    parts = warc.build_page_records(pages(spark, [(1, "u", "original")]))
    altered_payloads = parts.payloads.withColumn("payload", F.lit(b"altered"))
    write_archive(parts._replace(payloads=altered_payloads), str(tmp_path))
    with pytest.raises(Exception, match="missing or altered payload"):
        read_archive(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archive(parts, str(tmp_path))


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record(b"text/plain", b"some text")[:-7])
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archive(warc.build_page_records(pages(spark, [])), str(tmp_path))
    assert warc.index_pages(read_archive(spark, str(tmp_path))).collect() == []
