"""Tests for silver schema migration, restore and archive erasure. All records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from strata.plans.migration import add_columns
from strata.plans.recovery import erase_withdrawn, restore_silver
from strata.plans.table_run import publish_silver
from strata.queries.defaults import NEW_COLUMNS, RUN_TIME
from strata.session import create_local_df
from strata.sources import merge
from strata.sources.bronze import pages_of_bodies
from strata.sources.tables import SCHEMAS
from tests.support import bag, local

FIELDS = {
    '"verified": true, "tags": ["b", "a", "b"], "owner": {"id": -7, "name": ""}': (
        True,
        ("b", "a", "b"),
        -7,
        "",
    ),
    '"verified": false, "tags": [], "owner": {"id": 1, "id": 9223372036854775807}': (
        False,
        (),
        2**63 - 1,
        None,
    ),
    '"verified": "true", "tags": ["a", 1], "owner": {"id": 1.0, "name": 5}': (None,)
    * 4,
    '"verified": 1, "tags": ["a", null], "owner": {"id": "7", "Name": "x"}': (None,)
    * 4,
    '"Verified": true, "tags": "[]", "owner": {"id": 9223372036854775808}': (None,) * 4,
    '"verified": null, "tags": [["a"]], "owner": [{"id": 1}]': (None,) * 4,
    '"tags": {}, "owner": {"id": 1e2, "name": null}': (None,) * 4,
}


def test_add_columns_backfills_only_values_with_matching_json_type(spark, lake):
    body = ",".join(
        f'{{"id": {n}, "state": "x", {fields}}}' for n, fields in enumerate(FIELDS)
    )
    bodies = create_local_df(
        spark, [("feed", f"[{body}]")], "table_name string, body string"
    )
    lake.bronze.replace(pages_of_bodies(bodies))
    publish_silver(lake, RUN_TIME)
    expected = {(str(n), *values): 1 for n, values in enumerate(FIELDS.values())}
    for _ in range(2):
        add_columns(lake, StructType.fromDDL(NEW_COLUMNS))
        silver_df = spark.table(lake.silver.table)
        assert (
            bag(silver_df, "id", "verified", "tags", "owner_id", "owner_name")
            == expected
        )

    merge.rewrite(lake.silver, lambda df: df.filter("id <> '0'"))
    with pytest.raises(ValueError, match="differs from bronze"):
        add_columns(lake, StructType.fromDDL("more string"))


def history(spark, *records):
    """Build a listing history DataFrame from (feed, snapshot day, arrival day, id) tuples."""
    rows = [
        (
            record_id,
            feed,
            date(2025, 6, day),
            datetime(2025, 6, arrival, 23, 59),
            key,
            *[None] * 15,
        )
        for record_id, (feed, day, arrival, key) in enumerate(records)
    ]
    return create_local_df(spark, rows, SCHEMAS["listing_history"])


def test_restore_silver_excludes_late_arriving_records(spark, feed_lake):
    history_df = history(
        spark,
        ("a", 1, 1, "replaced"),
        ("a", 2, 2, "on time"),
        ("a", 2, 3, "late record"),
        ("b", 1, 1, "still current"),
        ("b", 2, 3, "late snapshot"),
    )
    restore_silver(feed_lake, history_df, date(2025, 6, 2))
    restored = bag(spark.table(feed_lake.silver.table), "table_name", "id")
    assert restored == {("a", "on time"): 1, ("b", "still current"): 1}


def test_erase_withdrawn_purges_id_from_all_archive_files(spark, lake):
    history_df = history(
        spark,
        ("a", 1, 1, "withdrawn"),
        ("a", 1, 1, "elsewhere"),
        ("a", 1, 1, None),
        ("a", 9, 9, "current"),
        ("b", 1, 1, "elsewhere"),
    )
    archive = lake.layer("archive", history_df.schema)
    archive.replace(history_df)
    for _ in range(2):
        erase_withdrawn(archive, ["id"], recent=1)
        assert bag(archive.read(), "id") == {
            ("elsewhere",): 2,
            (None,): 1,
            ("current",): 1,
        }
    archive_files = [file for file in local(archive.path).rglob("*") if file.is_file()]
    assert not any(b"withdrawn" in file.read_bytes() for file in archive_files)
