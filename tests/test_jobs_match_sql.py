"""Compare each built-in job that has an exact result against its DuckDB reference SQL."""

import importlib

import pytest

from strata.queries.registry import discover_jobs
from strata.session import session_settings
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, running, get_selected_names

JOBS = discover_jobs()

# These are tested against brute force, error bounds or held-out rows instead.
JOBS_WITHOUT_SQL = {
    "approx_distinct_listings",
    "approx_filler_values",
    "approx_stage_durations",
    "brewery_districts",
    "brewery_type_prediction",
    "layer_compaction",
    "learned_duplicate_matching",
    "linked_listing_clusters",
    "location_from_coordinates",
    "merged_listings",
    "nearby_duplicate_pairs",
}


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def results(request, spark, any_data_dir):
    jobs = {
        name: JOBS[name]
        for name in get_selected_names(request, test_job_matches_its_sql)
    }
    with running(spark, jobs, any_data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL))
def test_job_matches_its_sql(results, any_data_dir, name):
    actual = results[name].result()
    if "message" in actual.column_names:
        assert all(actual["message"].to_pylist())
        actual = actual.drop_columns("message")
    assert_matches_sql(actual, any_data_dir, get_reference_sql(name))


@pytest.mark.parametrize(
    "name", ["gold_type_transitions", "listing_versions", "snapshot_changes"]
)
def test_results_do_not_depend_on_hot_key_threshold(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr("strata.operators.keyed.HOT_ROWS", 4)
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=4))
    assert_matches_sql(
        JOBS[name](spark, data_dir).toArrow(), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest",
        "failure_recovery_times",
        "silver_country_reload",
        "stage_retry_report",
        "stage_stamp_gaps",
        "stages_due",
        "stream_attempt_durations",
        "stream_failure_rates",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, tmp_path, name):
    """The edge-case tables include timestamps in this time zone's daylight saving gap."""
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=2))
    conf_overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with session_settings(spark, conf_overrides):
        assert_matches_sql(
            JOBS[name](spark, data_dir).toArrow(), data_dir, get_reference_sql(name)
        )
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
