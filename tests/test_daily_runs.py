"""End-to-end tests of quality gates, run state, failures and restarts, using synthetic payloads."""

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from strata import STAGES, Lake, PayloadError, run_feeds, run_table
from strata.plans.notices import read_notices
from strata.plans.recovery import deduplicate_silver
from strata.session import create_local_df
from strata.sources import catalog, merge
from strata.sources.bronze import pages_of_bodies
from strata.sources.run_state import RunState
from strata.sources.tables import SCHEMAS
from tests.support import bag, get_parquet_mtimes, listings

MORNING = datetime(2025, 6, 1, 6)
NOON = datetime(2025, 6, 1, 12)
NEXT_DAY = datetime(2025, 6, 2)


def payload(*ids, state="01") -> str:
    common_fields = {
        "name": "Ale",
        "brewery_type": "micro",
        "country": "A",
        "state": state,
    }
    return json.dumps([{"id": listing_id, **common_fields} for listing_id in ids])


def run(lake, body, run_time):
    bodies_df = create_local_df(
        lake.spark, [("listings", body)], "table_name string, body string"
    )
    return run_table(lake, lambda: pages_of_bodies(bodies_df), run_time)


def get_statuses(results):
    return [result.status for result in results]


def stamps(lake, table_name="listings"):
    return list(lake.run_state.stamps_of(table_name).values())


def test_run_publishes_tables_and_records_stage_timestamps(spark, lake):
    assert get_statuses(run(lake, payload("1", "2"), MORNING)) == ["ran"] * 5
    assert stamps(lake) == [str(MORNING)] * 5
    assert bag(spark.table(lake.gold.table)) == {("micro", 2, "A", "01"): 1}
    assert bag(spark.table(lake.silver.table), "name") == {("Ale",): 2}
    digest = hashlib.sha256(b"Ale").hexdigest()
    assert bag(spark.table(lake.silver_anom.table), "name", "phone") == {
        (digest, None): 2
    }


def test_rerun_is_noop_until_next_day(lake):
    run(lake, payload("1"), MORNING)
    mtimes_before = get_parquet_mtimes(lake.root)
    end_of_day = NEXT_DAY - timedelta(seconds=1)
    assert get_statuses(run_table(lake, pytest.fail, end_of_day)) == ["skipped"] * 5
    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert (
        get_statuses(run(lake, payload("2", "3", state="02"), NEXT_DAY)) == ["ran"] * 5
    )
    assert bag(lake.gold.read()) == {("micro", 2, "A", "02"): 1}


def test_quality_failure_blocks_gold_and_restart_preserves_repair(lake):
    results = run(lake, payload("1", "1", "2"), MORNING)
    assert get_statuses(results) == ["ran", "ran", "ran", "failed", "not_reached"]
    assert "{'id': '1', 'count': 2}" in str(results[3].error)
    assert stamps(lake) == [str(MORNING)] * 3 + [None] * 2
    assert not lake.gold.exists()

    merge.rewrite(lake.silver, lambda df: df.distinct())
    assert get_statuses(run(lake, payload("9"), NOON)) == ["skipped"] * 3 + ["ran"] * 2
    assert stamps(lake) == [str(MORNING)] * 3 + [str(NOON)] * 2
    assert bag(lake.gold.read(), "aggregated") == {(2,): 1}
    assert lake.silver_anom.read().count() == 3


def test_malformed_payload_fails_run_without_recording_timestamps(lake):
    results = run(lake, payload("1")[:-2], MORNING)
    assert get_statuses(results) == ["failed"] + ["not_reached"] * 4
    assert isinstance(results[0].error, PayloadError)
    assert stamps(lake) == [None] * 5


def test_non_strict_run_publishes_valid_pages_and_reports_invalid_pages(spark, lake):
    pages = [("good", payload("1")), ("object", "{}"), ("numbers", "[1]")]
    bodies_df = create_local_df(spark, pages, "table_name string, body string")
    run_table(
        lake,
        lambda: pages_of_bodies(bodies_df),
        MORNING,
        ["bronze", "silver"],
        strict=False,
    )
    assert bag(lake.silver.read(), "id") == {("1",): 1}
    invalid_pages = bag(spark.read.parquet(lake.path("unreadable_pages")))
    assert invalid_pages == {("object", "not_array"): 1, ("numbers", "bad_element"): 1}


def test_failed_run_writes_one_notice_regardless_of_retries(spark, lake):
    for run_time in (MORNING, MORNING, NOON):
        run(lake, "{}", run_time)
    notices_df = spark.read.option("recursiveFileLookup", "true").parquet(
        lake.path("outbox")
    )
    expected = [("listings", "bronze", str(run_time)) for run_time in (MORNING, NOON)]
    assert bag(notices_df, "table_name", "stage", "run_ts") == Counter(expected)


def test_catalog_repair_error_fails_stage(spark, lake):
    catalog.create_table_if_missing(Lake.scratch(spark).silver)
    silver = lake.silver
    spark.sql(
        f"CREATE TABLE {silver.table} (id int) USING parquet LOCATION '{silver.path}'"
    )
    with pytest.raises(Exception, match="partitioned"):
        run(lake, payload("1"), MORNING)
    assert stamps(lake) == [str(MORNING)] + [None] * 4
    assert bag(read_notices(lake), "stage", "reason") == {("silver", "error"): 1}


def test_snapshot_with_invalid_partition_value_preserves_previous_silver(lake):
    run(lake, payload("1"), MORNING)
    results = run(lake, payload("2", state="x" * 300), NEXT_DAY)
    assert get_statuses(results) == ["ran", "failed"] + ["not_reached"] * 3
    assert bag(lake.silver.read(), "id") == {("1",): 1}


def responses(spark, **response_by_feed):
    """Build one API response row per feed from a body or a failed request's status code."""
    rows = [
        (
            index,
            feed,
            MORNING,
            *((200, response) if isinstance(response, str) else (response, "[]")),
        )
        for index, (feed, response) in enumerate(response_by_feed.items())
    ]
    return create_local_df(spark, rows, SCHEMAS["api_responses"])


def test_rejects_mixing_table_and_per_feed_runs(spark, lake, feed_lake):
    lake.silver.replace(listings(spark, {"id": "1"}))
    with pytest.raises(ValueError, match="use run_table"):
        run_feeds(Lake(spark, lake.root, per_feed=True), responses(spark), MORNING)
    run_feeds(feed_lake, responses(spark), MORNING)
    with pytest.raises(ValueError, match="use run_feeds"):
        run(Lake(spark, feed_lake.root), "[]", MORNING)


def test_feeds_fail_independently_at_different_stages(spark, feed_lake):
    manual_edit_df = create_local_df(
        spark, [(1, "edited", "gold", "soon")], SCHEMAS["run_updates"]
    )
    feed_lake.run_state.merge(manual_edit_df)
    responses_df = responses(
        spark,
        good=payload("1", "2"),
        twice=payload("1", "1"),
        none="[]",
        down=503,
        edited=payload("1"),
    )
    assert set(bag(run_feeds(feed_lake, responses_df, MORNING))) == {
        ("twice", "dataquality", "duplicate"),
        ("none", "dataquality", "empty"),
        ("down", "bronze", "http_error"),
        ("edited", "gold", "malformed_stamp"),
    }
    assert bag(spark.table(feed_lake.gold.table)) == {
        ("good", "micro", 2, "A", "01"): 1
    }
    for layer in (feed_lake.silver, feed_lake.silver_anom):
        rows_per_feed = bag(spark.table(layer.table), "table_name")
        assert rows_per_feed == {("good",): 2, ("twice",): 2, ("edited",): 1}
    completed_stages = {
        feed: stamps(feed_lake, feed).count(str(MORNING))
        for feed in ("good", "twice", "down")
    }
    assert completed_stages == {"good": 5, "twice": 3, "down": 0}


def test_invalid_partition_value_fails_only_its_feed_on_each_run(spark, feed_lake):
    for run_time, state in [(MORNING, "x" * 300), (NEXT_DAY, "a\0")]:
        responses_df = responses(
            spark, good=payload("1"), bad=payload("1", state=state)
        )
        assert bag(run_feeds(feed_lake, responses_df, run_time)) == {
            ("bad", "silver", "unstorable"): 1
        }
        assert stamps(feed_lake, "good") == [str(run_time)] * 5
        assert bag(feed_lake.gold.read(), "table_name") == {("good",): 1}
    assert bag(read_notices(feed_lake), "table_name", "reason") == {
        ("bad", "unstorable"): 2
    }


def test_single_stage_run_updates_only_its_own_timestamp(spark, feed_lake):
    responses_df = responses(spark, a=payload("1"))
    for num_completed, stage in enumerate(STAGES, 1):
        assert run_feeds(feed_lake, responses_df, MORNING, stages=[stage]).isEmpty()
        assert stamps(feed_lake, "a") == [str(MORNING)] * num_completed + [None] * (
            5 - num_completed
        )
        assert feed_lake.gold.exists() == (stage == "gold")


def test_deduplication_is_per_feed_and_unblocks_failed_feed(spark, feed_lake):
    responses_df = responses(spark, good=payload("1"), twice=payload("1", "1", "2"))
    assert bag(run_feeds(feed_lake, responses_df, MORNING), "table_name") == {
        ("twice",): 1
    }
    deduplicate_silver(feed_lake)
    assert run_feeds(feed_lake, responses_df, NOON).isEmpty()
    gold_rows = bag(feed_lake.gold.read(), "table_name", "aggregated")
    assert gold_rows == {("good", 1): 1, ("twice", 2): 1}
    assert stamps(feed_lake, "good") == [str(MORNING)] * 5


def test_next_day_run_overwrites_successful_feeds_and_preserves_failed_feeds(
    spark, feed_lake
):
    feeds = ("moves", "down", "twice", "silent", "none")
    initial_payloads = {feed: payload("1", state=feed) for feed in feeds}
    run_feeds(feed_lake, responses(spark, **initial_payloads), MORNING)
    next_day_df = responses(
        spark, moves=payload("1", "2"), down=None, twice=payload("1", "1"), none="[]"
    )
    assert set(
        bag(run_feeds(feed_lake, next_day_df, NEXT_DAY), "table_name", "reason")
    ) == {
        ("down", "no_answer"),
        ("silent", "no_response"),
        ("twice", "duplicate"),
        ("none", "empty"),
    }
    expected_silver = {
        ("moves", "01"): 2,
        ("twice", "01"): 2,
        ("down", "down"): 1,
        ("silent", "silent"): 1,
    }
    for layer in (feed_lake.silver, feed_lake.silver_anom):
        assert bag(spark.table(layer.table), "table_name", "state") == expected_silver
    preserved_rows = [(feed, feed, 1) for feed in ("down", "twice", "silent", "none")]
    gold_rows = bag(
        spark.table(feed_lake.gold.table), "table_name", "state", "aggregated"
    )
    assert gold_rows == Counter([("moves", "01", 2), *preserved_rows])


@pytest.mark.parametrize("stage", STAGES)
def test_resumes_without_duplicates_after_crash_before_state_update(
    spark, feed_lake, monkeypatch, stage
):
    original_stamp_feeds = RunState.stamp_feeds

    def crash_at_stage(state, stage_name, feeds):
        if stage_name == stage:
            raise SystemExit
        original_stamp_feeds(state, stage_name, feeds)

    responses_df = responses(spark, a=payload("1", "2"), b=payload("1"))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(RunState, "stamp_feeds", crash_at_stage)
        run_feeds(feed_lake, responses_df, MORNING)
    assert run_feeds(feed_lake, responses_df, NOON).isEmpty()

    num_completed = STAGES.index(stage)
    assert stamps(feed_lake, "a") == [str(MORNING)] * num_completed + [str(NOON)] * (
        5 - num_completed
    )
    assert feed_lake.silver.read().count() == feed_lake.silver_anom.read().count() == 3
    assert bag(feed_lake.gold.read(), "table_name", "aggregated") == {
        ("a", 2): 1,
        ("b", 1): 1,
    }
