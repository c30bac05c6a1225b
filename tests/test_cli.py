"""End-to-end CLI tests, from ingesting synthetic payloads to querying with SQL."""

import json

import pytest

from strata.cli import BAD_DATA, main
from tests.support import bag

SHOPS_CONFIG = {
    "name": "shops",
    "schema": "number int, owner string, kind string, region string",
    "key": ["number"],
    "partition_by": ["region"],
    "sensitive": ["owner"],
    "group_by": ["kind", "region"],
}


def test_table_from_spec_runs_by_stage_and_is_queryable(spark, tmp_path, capsys):
    (tmp_path / "shops.json").write_text(json.dumps(SHOPS_CONFIG))
    payload_path = tmp_path / "download.json"
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--spec",
        str(tmp_path / "shops.json"),
    ]

    def run_pipeline(keys, run_date, *args):
        payload_path.write_text(
            json.dumps([{"number": n, "region": "07"} for n in keys], indent=1)
        )
        return main(
            [
                "run-table",
                *lake_args,
                "--payloads",
                str(payload_path),
                "--run-time",
                run_date,
                *args,
            ]
        )

    assert run_pipeline([1, 2], "2025-06-01", "--stages", "silver", "bronze") == 0
    assert run_pipeline([], "2025-06-01") == 0
    assert "silver: skipped\nsilver_anom: ran" in capsys.readouterr().out
    assert run_pipeline([1, None, 3], "2025-06-02") == BAD_DATA
    assert "dataquality: failed (rows with a null key: 1)" in capsys.readouterr().out

    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql",
                *lake_args,
                "--output",
                output_path,
                "SELECT * FROM layer_gold.shops_gold",
            ]
        )
        == 0
    )
    assert bag(spark.read.parquet(output_path)) == {(None, 2, "07"): 1}
    assert main(["state", *lake_args]) == 0
    assert "2025-06-02 00:00:00" in capsys.readouterr().out


def test_run_feeds_prints_failure_summary(spark, data_root, tmp_path, capsys):
    responses_path = str(data_root / "sf0.001" / "api_responses.parquet")
    assert (
        main(["run-feeds", "--lake", str(tmp_path), "--responses", responses_path])
        == BAD_DATA
    )
    assert " failed" in capsys.readouterr().out


def test_lists_and_runs_builtin_jobs(spark, data_dir, capsys):
    assert main(["jobs"]) == 0
    assert "duplicate_ids: List every repeated id" in capsys.readouterr().out
    assert main(["job", "quality_gate", "--data", data_dir]) == 0
    assert "duplicate" in capsys.readouterr().out


def test_job_parameters_are_parsed_from_strings(spark, data_dir, tmp_path):
    job_args = [
        "job",
        "most_repeated_ids",
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "top"),
    ]
    with pytest.raises(SystemExit, match="no parameter rows"):
        main([*job_args, "--set", "rows=3"])
    assert main([*job_args, "--set", "limit=3"]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
