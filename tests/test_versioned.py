"""Tests for datasets that stay readable during replacement: bronze, run state and keyed tables."""

import json
from datetime import date, datetime

import pytest

from strata.operators.keyed import last_per_key
from strata.session import session_settings, create_local_df
from strata.sources.bronze import (
    Bronze,
    PayloadError,
    pages_of_bodies,
    pages_of_files,
    pages_of_lines,
    pages_of_rows,
)
from strata.sources.outbox import post_once
from strata.sources.run_state import MalformedTimestampError
from strata.sources.tables import SCHEMAS
from strata.sources.versioned import KeyedTable, VersionedTable
from strata.spec import LISTINGS
from tests.support import bag, inject_task_failure, local, get_physical_plan


def pages(spark, **bodies):
    bodies_df = create_local_df(
        spark, list(bodies.items()), "table_name string, body string"
    )
    return pages_of_bodies(bodies_df)


def test_writer_deletes_only_its_own_old_generations(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(5):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert bag(table.read()) == {(5,): 1}
    assert [int(path[-2:]) for path in table.generations.superseded()] == [1, 4, 5]


def test_uncommitted_generation_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(SystemExit), table.generations.replacement() as generation_dir:
        spark.range(5).write.parquet(f"{generation_dir}/rows")
        raise SystemExit
    assert table.read().count() == 1
    table.replace(spark.range(2))
    assert table.read().count() == 2


def test_keyed_table_reads_and_compacts_committed_upserts(spark, tmp_path, monkeypatch):
    def get_latest_records(df):
        return last_per_key(df, ["id"], ["version"])

    monkeypatch.setattr("strata.sources.versioned.FOLD_EVERY", 3)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", get_latest_records
    )
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS version"))
    uncommitted_path = f"{table.generations.current()}/changes-unfinished/rows"
    spark.range(9).selectExpr("id", "9 AS version").write.parquet(uncommitted_path)
    generations = []
    for version in (2, 1, 2, 3, 4):
        table.upsert(
            spark.range(49_999, 50_001).selectExpr("id", f"{version} AS version")
        )
        generations.append(table.generations.current()[-1])
        version_counts = bag(table.read().groupBy("version").count())
        assert version_counts == {(0, 49_999): 1, (max(version, 2), 2): 1}
    assert generations == ["1", "1", "2", "2", "2"]


def read_json_lines(directory: str) -> list[dict]:
    texts = (file.read_text() for file in local(directory).rglob("part-*.txt"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def write_to_bronze(bronze, pages_df):
    bronze.replace_feeds(pages_df, pages_df.select("table_name"))


def test_large_feed_is_read_in_multiple_partitions(spark, lake):
    write_to_bronze(
        lake.bronze, pages(spark, big=json.dumps([{"id": n} for n in range(20_000)]))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        records_df = lake.bronze.records(LISTINGS.schema, lake.bronze.feeds())
        rows_per_partition = bag(records_df.selectExpr("spark_partition_id()"))
    assert (
        rows_per_partition.total() == 20_000 and max(rows_per_partition.values()) < 6000
    )
    assert "Join" not in get_physical_plan(records_df)


def test_ingesting_feed_writes_only_that_feed(spark, lake):
    for n in range(5):
        write_to_bronze(
            lake.bronze,
            pages(spark, **{f"feed{n}": "[{}]", "again": f'[{{"id": {n}}}]'}),
        )
    assert len(read_json_lines(lake.bronze.generations.current())) == 2
    assert bag(lake.bronze.records(LISTINGS.schema), "id") == {(None,): 5, ("4",): 1}


def test_expire_deletes_own_generations_and_lists_those_from_earlier_runs(spark, lake):
    root = lake.path("bronze")
    write_to_bronze(
        Bronze(spark, root), pages(spark, a="[{}]", b='[{"n": 1.50}]', c="{}")
    )
    (local(root) / "generation-0000000002").mkdir()
    write_to_bronze(lake.bronze, pages(spark, a="[{}, {}]"))
    for _ in range(2):
        assert [path[-1] for path in lake.bronze.expire()] == ["1", "2"]
        assert [path[-1] for path in lake.bronze.generations.paths()] == ["1", "2", "4"]
    assert len(read_json_lines(lake.bronze.generations.current())) == 3
    assert dict(lake.bronze.record_counts().collect()) == {"a": 2, "b": 1}
    assert bag(lake.bronze.unreadable(), "table_name") == {("c",): 1}


def test_bronze_preserves_raw_payloads(spark, lake):
    body = '[{"id": "1",\r\n "unknown": {"n": -1.50, "text": "a\\nb \\u00e9"}}]'
    lake.bronze.replace(pages(spark, feed=body))
    (file,) = (
        f for f in local(lake.path("bronze")).rglob("part-*") if f.stat().st_size
    )
    (line,) = file.read_text().splitlines()
    assert json.loads(line) == {"table_name": "feed", "records": json.loads(body)}
    assert '{"n": -1.50, "text": "a\\nb \\u00e9"}' in line


def test_replace_feeds_preserves_other_feeds_including_unreadable_ones(spark, lake):
    lake.bronze.replace(
        pages(spark, a="[{}]", b="[{}, {}]", c="{}", d="[1]"), strict=False
    )
    write_to_bronze(lake.bronze, pages(spark, a="[]", c="[{}]"))
    assert dict(lake.bronze.record_counts().collect()) == {"a": 0, "b": 2, "c": 1}
    assert bag(lake.bronze.unreadable()) == {("d", "bad_element", "[1]"): 1}


# Synthetic downloads, deliberately malformed.
@pytest.mark.parametrize(
    "broken", ['[{"id":"1"},{"id"', '[{"id":"1"},5]', '{"id":"1"}\n{}', "", None]
)
def test_malformed_or_missing_download_leaves_bronze_intact(
    spark, lake, tmp_path, broken
):
    lake.bronze.replace(pages(spark, listings='[{"id": "old"}]'))
    if broken is not None:
        (tmp_path / "page1.json").write_text('[\n  {"id": "new"}\n]')
        (tmp_path / "page2.json").write_text(broken)
    with pytest.raises(PayloadError):
        lake.bronze.replace(
            pages_of_files(spark, str(tmp_path), "listings", LISTINGS.schema)
        )
    assert bag(lake.bronze.records(LISTINGS.schema), "id") == {("old",): 1}


def test_missing_download_directory_raises_payload_error(spark, tmp_path):
    with pytest.raises(PayloadError, match="nothing was downloaded"):
        pages_of_files(spark, str(tmp_path / "absent"), "listings", LISTINGS.schema)


def test_json_lines_are_ingested_only_if_all_lines_are_valid(spark, lake, tmp_path):
    def ingest(text):
        (tmp_path / "download.jsonl").write_text(text)
        lake.bronze.replace(
            pages_of_lines(spark, str(tmp_path), "listings", LISTINGS.schema)
        )

    ingest('{"id": "1"}\r\n\n{"id": 2}\n')
    with pytest.raises(PayloadError):
        # Simulate a truncated download.
        ingest('{"id": "3"}\n{"id"')
    assert bag(lake.bronze.records(LISTINGS.schema), "id") == {("1",): 1, ("2",): 1}


def test_failed_write_leaves_bronze_intact(spark, lake):
    lake.bronze.replace(pages(spark, a="[{}]"))
    with pytest.raises(Exception, match="is not true"):
        lake.bronze.replace(inject_task_failure(pages(spark, a="[]")))
    assert dict(lake.bronze.record_counts().collect()) == {"a": 1}


def test_typed_rows_round_trip_through_bronze(spark, lake):
    typed_df = spark.sql(
        "SELECT 9007199254740993L AS big, 0.1D AS real, 1.10BD AS exact, '' AS text, "
        "TIMESTAMP_NTZ '2025-06-01 06:00:00.123456' AS moment, DATE '2025-06-01' AS day"
    )
    lake.bronze.replace(pages_of_rows(typed_df, "typed"))
    assert bag(lake.bronze.records(typed_df.schema), *typed_df.columns) == bag(typed_df)


@pytest.mark.parametrize(
    "stamp, due",
    [
        (None, True),
        ("", True),
        (" \t ", True),
        ("2024-10-01 23:59:59", True),
        ("2024-10-02 00:00:00", False),
        ("2024-10-03 08:00:00", False),
        ("garbage", None),
        ("2024-10-01 23:59:60", None),
    ],
)
def test_latest_update_determines_whether_stage_is_due(spark, lake, stamp, due):
    updates = [(2, "t", "gold", stamp), (1, "t", "gold", "2024-10-02 12:00:00")]
    lake.run_state.merge(create_local_df(spark, updates, SCHEMAS["run_updates"]))
    run_date = date(2024, 10, 2)
    assert lake.run_state.is_due("t", "silver", run_date) and lake.run_state.is_due(
        "new", "gold", run_date
    )
    if due is None:
        with pytest.raises(MalformedTimestampError):
            lake.run_state.is_due("t", "gold", run_date)
    else:
        assert lake.run_state.is_due("t", "gold", run_date) is due


def test_failed_merge_leaves_run_state_readable(spark, lake):
    lake.run_state.stamp("t", "gold", datetime(2025, 6, 1, 6, 0, 0, 999_999))
    updates_df = create_local_df(spark, [(1, "t", "gold", "")], SCHEMAS["run_updates"])
    with pytest.raises(Exception, match="is not true"):
        lake.run_state.merge(inject_task_failure(updates_df))
    assert lake.run_state.stamps_of("t")["gold"] == "2025-06-01 06:00:00"


def test_outbox_deduplicates_messages_by_key(spark, tmp_path):
    post_once(spark.range(2).selectExpr("'first' AS text", "id"), str(tmp_path), ["id"])
    second_batch_df = spark.range(1, 3).selectExpr("'second' AS text", "id")
    outbox_df = post_once(second_batch_df, str(tmp_path), ["id"])
    assert bag(outbox_df) == {("first", 0): 1, ("first", 1): 1, ("second", 2): 1}
