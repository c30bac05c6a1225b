"""Tests that streams recover from a restart without data loss or duplicates."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from strata.queries import streams_sql
from strata.sources.lake import Lake
from strata.sources.tables import SCHEMAS, table_path
from strata.streaming import operations, records, responses
from strata.streaming.replay import replay
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import bag, get_parquet_mtimes, local, run_sql

LAST_DAY = date(2025, 6, 15)
STREAMS = {
    "STREAM_RESPONSES_TO_SILVER": ("api_responses", responses.current_silver),
    "STREAM_ANONYMIZED_ARCHIVE": ("listing_history", records.anonymized_archive),
    "STREAM_SILVER_UPSERT": ("listing_history", records.current_records),
    "STREAM_GOLD_COUNTS": ("listing_history", records.current_gold),
    "STREAM_KEY_VIOLATIONS": ("listing_history", records.key_violations),
    "STREAM_RUN_STATE": (
        "run_updates",
        partial(operations.current_stamps, run_day=LAST_DAY),
    ),
    "STREAM_FAILURE_RATES": ("stage_events", operations.failure_rates),
    "STREAM_ATTEMPT_DURATIONS": ("stage_events", operations.attempt_durations),
}


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = local(checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("statement", STREAMS)
def test_restart_replays_uncommitted_batch(spark, tmp_path, monkeypatch, statement):
    monkeypatch.setattr("strata.sources.versioned.FOLD_EVERY", 2)
    table, job_factory = STREAMS[statement]
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=3))
    rows = pq.read_table(table_path(data_dir, table))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def create_job():
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
        lake = Lake(spark, str(tmp_path / "lake"), catalog_name=statement.lower())
        return job_factory(reader.parquet(str(input_dir)), lake)

    batch_size = len(rows) // 3
    pq.write_table(rows[2 * batch_size :], input_dir / "a.parquet")
    pq.write_table(rows[:batch_size], input_dir / "b.parquet")
    job = create_job()
    assert job.read().isEmpty()
    assert not job.catch_up(state_partitions=2).isEmpty()
    delete_last_commit(job.checkpoint)

    pq.write_table(rows[batch_size : 2 * batch_size], input_dir / "c.parquet")
    expected = run_sql(data_dir, getattr(streams_sql, statement))
    assert bag(create_job().catch_up(), *expected.column_names) == bag(expected)


def test_batch_recomputes_counts_only_for_affected_feeds(spark, lake, tmp_path):
    history = pq.read_table(
        table_path(
            write_tables(tmp_path, generate_edge_case_rows(seed=3)), "listing_history"
        )
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = spark.readStream.schema(SCHEMAS["listing_history"]).parquet(str(input_dir))
    pq.write_table(history, input_dir / "all.parquet")
    records.current_gold(stream, lake).catch_up()
    gold_mtimes = get_parquet_mtimes(lake.gold.path)

    pq.write_table(history[:1], input_dir / "again.parquet")
    records.current_gold(stream, lake).catch_up()
    (changes_path,) = local(lake.path("gold_records")).glob("counts/*/changes-*/rows")
    assert set(pq.read_table(changes_path)["table_name"]) == {history["table_name"][0]}
    assert get_parquet_mtimes(lake.gold.path) == gold_mtimes


def test_invalid_responses_are_quarantined_with_their_bodies(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=3))
    source = replay(
        spark, table_path(data_dir, "api_responses"), SCHEMAS["api_responses"]
    )
    responses.current_silver(source.rows, lake).catch_up()
    quarantine = spark.read.parquet(lake.path("responses")).filter(
        "route = 'quarantine'"
    )
    expected_sql = f"""SELECT response_id, body, verdict FROM {streams_sql.RESPONSES}
              WHERE verdict NOT IN ('ok', 'empty')"""
    assert bag(quarantine, "response_id", "body", "verdict") == bag(
        run_sql(data_dir, expected_sql)
    )
    assert set(bag(quarantine, "batch")) == {(0,), (1,), (2,)}
