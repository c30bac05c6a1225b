"""Tests for the CLI maintenance commands: repair, merge and streaming. All data is synthetic."""

import hmac
import json
import sys
import uuid
from datetime import date, datetime

import pytest

from strata import Lake, TableSpec
from strata.cli import BAD_DATA, main
from strata.session import create_local_df
from strata.sources.layers import Layer, UnfinishedMergeError
from strata.sources.tables import history_schema
from tests.support import bag, get_parquet_mtimes, local

RUN_DATE = "2025-06-01"


class ShopsCliRunner:
    """Run CLI commands against a temporary lake of shop records."""

    def __init__(self, spark, base_dir):
        spec_config = {
            "name": f"shops_{uuid.uuid4().hex}",
            "schema": "number int, kind string, region string",
            "key": ["number"],
            "partition_by": ["region"],
            "sensitive": ["kind"],
            "group_by": ["region"],
        }
        self.folder = base_dir
        self.lake = Lake(
            spark, str(base_dir / "lake"), TableSpec.from_mapping(spec_config)
        )
        (base_dir / "spec.json").write_text(json.dumps(spec_config))

    def command(self, name, *args):
        spec_path = str(self.folder / "spec.json")
        return main([name, *args, "--lake", self.lake.root, "--spec", spec_path])

    def run(self, rows, *stages):
        payload_path = self.folder / "download.json"
        payload_path.write_text(
            json.dumps([dict(zip(self.lake.spec.columns, row)) for row in rows])
        )
        return self.command(
            "run-table",
            "--payloads",
            str(payload_path),
            "--run-time",
            RUN_DATE,
            "--stages",
            *stages,
        )

    def history(self, *records):
        """Build a single-feed history DataFrame from ``(day in June, *values)`` tuples."""
        rows = [
            (record_id, "feed", date(2025, 6, day), datetime(2025, 6, day), *values)
            for record_id, (day, *values) in enumerate(records)
        ]
        return create_local_df(self.lake.spark, rows, history_schema(self.lake.spec))

    def silver(self):
        return sorted(bag(self.lake.silver.read()).elements())


@pytest.fixture
def shops(spark, tmp_path):
    return ShopsCliRunner(spark, tmp_path)


@pytest.mark.parametrize("method, kept", [("deduplicate", 2), ("quarantine", 1)])
def test_failed_run_resumes_after_repair(shops, method, kept):
    rows = [(1, "bar", "N"), (2, None, "N"), (2, "inn", "N"), (None, "bar", "S")]
    stages = ("bronze", "silver", "dataquality", "gold")
    assert shops.run(rows, *stages) == BAD_DATA
    assert shops.command("repair", method) == 0
    assert shops.run(rows, *stages) == 0
    assert shops.silver() == [(1, "bar", "N"), (2, "inn", "N")][:kept]
    assert bag(shops.lake.gold.read()) == {(kept, "N"): 1}


def test_second_repair_preserves_quarantined_rows(spark, shops):
    shops.run([(1, "bar", "N"), (None, "inn", "N")], "bronze", "silver")
    for _ in range(2):
        shops.command("repair", "quarantine")
    quarantined_df = spark.read.parquet(shops.lake.path("set_aside"))
    assert bag(quarantined_df, "kind", "route") == {("inn", "null_key"): 1}


def test_reload_or_silver_rerun_reverts_repair(shops):
    rows = [(1, "bar", "N"), (2, "bar", "N"), (3, "bar", " n")]
    shops.run(rows, "bronze", "silver")
    shops.command("repair", "spellings")
    assert shops.silver() == [(1, "bar", "N"), (2, "bar", "N"), (3, "bar", "N")]
    shops.command("reload", "region=N")
    assert shops.silver() == rows[:2]
    shops.command("reset", "--stages", "silver")
    shops.run([], "bronze", "silver")
    assert shops.silver() == rows


def test_sql_rejects_layer_with_unfinished_merge_until_recovered(shops, monkeypatch):
    shops.run([(1, "bar", "N"), (1, "bar", "N")], "bronze", "silver")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Layer, "replace_partitions", lambda layer, rows: sys.exit())
        shops.command("repair", "deduplicate")
    with pytest.raises(UnfinishedMergeError):
        shops.command("sql", f"TABLE {shops.lake.silver.table}")
    shops.command("recover")
    assert shops.silver() == [(1, "bar", "N")]


def test_schema_evolution_restore_and_retention_commands(spark, shops, capsys):
    for _ in range(2):
        shops.command("reset", "--stages", "bronze")
        shops.run([(9, "new", "N")], "bronze", "silver")
    capsys.readouterr()
    shops.command("expire")
    assert capsys.readouterr().out.split() == shops.lake.bronze.generations.paths()[:1]
    shops.command("add-columns", "open boolean")
    assert "open" in spark.table(shops.lake.silver.table).columns

    archive_path = str(shops.folder / "archive")
    history_df = shops.history((2, 1, "bar", "N"), (3, 2, "inn", "S"))
    history_df.write.partitionBy("region").parquet(archive_path)
    shops.command("restore", "2025-06-02", "--history", archive_path)
    assert shops.silver() == [(1, "bar", "N")]
    shops.command("erase-withdrawn", "--history", archive_path, "--recent", "1")
    assert bag(spark.read.parquet(archive_path), "number") == {(2,): 1}


def test_upsert_backfill_and_compact_from_archive(spark, shops):
    archive_path = str(shops.folder / "archive")
    history_df = shops.history(
        (3, 1, "inn", "S"), (2, 1, "bar", "N"), (2, 2, "bar", "N")
    )
    history_df.write.option("maxRecordsPerFile", 1).partitionBy("region").parquet(
        archive_path
    )
    shops.run([(1, "old", "W"), (9, "old", "N")], "bronze", "silver")

    shops.command("upsert", "--history", archive_path)
    assert shops.silver() == [(1, "inn", "S"), (2, "bar", "N"), (9, "old", "N")]
    shops.command("backfill", "--history", archive_path, "--days", "2025-06-02")
    shops.command(
        "backfill", "--history", archive_path, "--days", "2025-06-02", "2025-06-05"
    )
    daily_counts = bag(spark.read.parquet(shops.lake.path("gold_by_day")))
    assert daily_counts == {
        ("N", 2, date(2025, 6, 2)): 1,
        ("S", 1, date(2025, 6, 5)): 1,
    }
    shops.command("compact", "--history", archive_path)
    assert (
        len(get_parquet_mtimes(archive_path)),
        len(get_parquet_mtimes(shops.lake.path("compacted"))),
    ) == (3, 2)


def test_stream_processes_new_files_on_each_start(shops):
    inbox = str(shops.folder / "inbox")
    history_df = shops.history((2, 1, "bar", "N"), (3, 1, "bar", "S"))
    for record_id, region in enumerate("NS"):
        history_df.filter(f"record_id = {record_id}").write.mode("append").parquet(
            inbox
        )
        assert shops.command("stream", "gold", "--inbox", inbox) == 0
        assert bag(shops.lake.gold.read()) == {(1, region): 1}


def test_archive_stream_uses_secret_without_persisting_it(spark, shops):
    secret = b"not-a-real-key"
    key_file = shops.folder / "key"
    inbox = str(shops.folder / "inbox")
    key_file.write_bytes(secret + b"\n")
    shops.history((2, 1, "bar", "N")).write.parquet(inbox)
    shops.command("stream", "archive", "--inbox", inbox, "--secret-file", str(key_file))

    archive_df = spark.read.parquet(shops.lake.path("anonymized_archive"))
    assert bag(archive_df, "kind") == {
        (hmac.new(secret, b"bar", "sha256").hexdigest(),): 1
    }
    lake_files = [file for file in local(shops.lake.root).rglob("*") if file.is_file()]
    assert not any(secret in file.read_bytes() for file in lake_files)
