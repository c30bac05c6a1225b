"""Tests for partitioned layers, catalog registration and partition-level updates."""

import sys
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strata.operators.transform import downcast_counts
from strata.plans.recovery import quarantine_bad_keys
from strata.queries.layout import silver_partition_lookup
from strata.session import session_settings, create_local_df
from strata.sources import catalog, merge
from strata.sources.layers import (
    Layer,
    UnfinishedMergeError,
    InvalidPartitionValueError,
)
from tests.support import bag, get_parquet_mtimes, inject_task_failure, listings, local

LOCATION_COLUMNS = ("id", "country", "state")


def places(spark, *rows):
    return listings(spark, *(dict(zip(LOCATION_COLUMNS, row)) for row in rows))


def assert_layer_matches(layer, *expected_rows):
    """Assert that the files and the catalog contain exactly the expected rows and partitions."""
    assert bag(layer.read(), *LOCATION_COLUMNS) == Counter(expected_rows)
    assert bag(layer.spark.table(layer.table), *LOCATION_COLUMNS) == Counter(
        expected_rows
    )
    assert bag(catalog.list_partitions(layer)) == Counter(
        {row[1:] for row in expected_rows}
    )


def get_partition_files(layer, country):
    return get_parquet_mtimes(f"{layer.path}/country={country}")


@pytest.fixture
def silver(spark, lake):
    lake.silver.replace(
        places(spark, ("1", "A", "x"), ("2", "A", "d'${y}"), ("3", "B", None))
    )
    catalog.register(lake.silver)
    return lake.silver


def test_partition_values_round_trip(spark, lake):
    values = [
        "01",
        "1",
        " a ",
        "A",
        "a/b:c",
        "100%+",
        "é🍺",
        "x=y",
        "null",
        "2025-01-01",
        "..",
    ]
    rows = [("id", value, value) for value in values]
    lake.silver.replace(places(spark, *rows, ("", "", None), (None, None, "")))
    catalog.register(lake.silver)
    assert_layer_matches(lake.silver, *rows, ("", None, None), (None, None, None))
    assert len(get_parquet_mtimes(lake.silver.path)) == len(values) + 1


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, silver):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        silver.replace(places(spark, ("4", "C", "z")))
    catalog.register(silver)
    assert_layer_matches(silver, ("4", "C", "z"))


def test_empty_layer_is_readable_but_missing_layer_raises(spark, lake):
    lake.silver.replace(places(spark))
    assert lake.silver.read().count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        lake.gold.read()


def test_dropping_and_recreating_table_preserves_data(spark, silver):
    assert not catalog.create_table_if_missing(silver)
    spark.sql(f"DROP TABLE {silver.table}")
    assert catalog.create_table_if_missing(silver)
    assert spark.table(silver.table).count() == 3


def test_dropping_database_preserves_data(spark, silver):
    catalog.create_table_if_missing(replace(silver, table="short_lived.listings"))
    spark.sql("DROP DATABASE short_lived CASCADE")
    assert silver.read().count() == 3


@pytest.mark.parametrize("state", ["x" * 250, "é" * 125, "/" * 84, "a\0"])
def test_rejects_invalid_partition_value_before_writing(spark, silver, state):
    mtimes_before = get_parquet_mtimes(silver.path)
    with pytest.raises(InvalidPartitionValueError):
        silver.replace(places(spark, ("4", "A", state)))
    with pytest.raises(InvalidPartitionValueError):
        merge.upsert(silver, places(spark, ("1", "A", state)), ["id"])
    assert get_parquet_mtimes(silver.path) == mtimes_before
    silver.replace(places(spark, ("4", "A", state[:-1])))


def test_insert_only_upsert_preserves_existing_files(spark, silver):
    mtimes_before = get_parquet_mtimes(silver.path)
    merge.upsert(silver, places(spark, ("8", "A", "d'${y}"), ("9", "B", "")), ["id"])
    assert mtimes_before.items() < get_parquet_mtimes(silver.path).items()
    existing_rows = [("1", "A", "x"), ("2", "A", "d'${y}"), ("3", "B", None)]
    assert_layer_matches(silver, *existing_rows, ("8", "A", "d'${y}"), ("9", "B", None))


def test_register_rejects_existing_table_with_different_location(silver):
    with pytest.raises(ValueError, match="is defined over"):
        catalog.register(replace(silver, path=silver.path + "-other"))


def test_gold_stores_64_bit_counts_and_downcast_raises_on_overflow(spark, lake):
    lake.gold.replace(
        create_local_df(spark, [("micro", 2**31, "A", "x")], lake.gold.schema)
    )
    assert bag(lake.gold.read(), "aggregated") == {(2**31,): 1}
    ansi_disabled = session_settings(spark, {"spark.sql.ansi.enabled": "false"})
    with ansi_disabled, pytest.raises(Exception, match="does not fit 32 bits"):
        downcast_counts(lake.gold.read()).collect()


def test_lookup_reads_only_target_partition(spark, data_dir):
    (file,) = silver_partition_lookup(spark, data_dir).inputFiles()
    assert "/state=Caldrith/" in file


def test_upsert_moves_rows_and_preserves_unaffected_partitions(spark, silver):
    unaffected_files = get_partition_files(silver, "B")
    for _ in range(2):
        merge.upsert(silver, places(spark, ("2", "A", "x"), ("9", "C", "")), ["id"])
        assert_layer_matches(
            silver, ("1", "A", "x"), ("2", "A", "x"), ("3", "B", None), ("9", "C", None)
        )
    assert get_partition_files(silver, "B") == unaffected_files
    assert not list(local(silver.path).glob(".merge-*"))


def test_delete_only_upsert_drops_emptied_null_partition(spark, silver):
    merge.upsert(
        silver, places(spark), ["id"], replaced=places(spark, ("3", None, None))
    )
    assert_layer_matches(silver, ("1", "A", "x"), ("2", "A", "d'${y}"))


def test_upsert_task_failure_leaves_files_unchanged(spark, silver):
    mtimes_before = get_parquet_mtimes(silver.path)
    with pytest.raises(Exception, match="is not true"):
        merge.upsert(
            silver, inject_task_failure(places(spark, ("1", "B", None))), ["id"]
        )
    assert get_parquet_mtimes(silver.path) == mtimes_before


def test_next_merge_recovers_interrupted_publish(spark, silver, monkeypatch):
    original_replace_partitions = Layer.replace_partitions

    def crash_after_partial_write(layer, df):
        original_replace_partitions(layer, df.filter("id = '8'"))
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Layer, "replace_partitions", crash_after_partial_write)
        merge.upsert(silver, places(spark, ("8", "A", "x"), ("3", "A", "x")), ["id"])
    with pytest.raises(UnfinishedMergeError):
        silver.read()

    for state in ("y", "z"):
        merge.upsert(silver, places(spark, ("8", "C", state)), ["id"])
        other_rows = [("1", "A", "x"), ("2", "A", "d'${y}"), ("3", "A", "x")]
        assert_layer_matches(silver, *other_rows, ("8", "C", state))


def test_merge_recovery_drops_old_partition_of_moved_row(spark, silver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Layer, "replace_partitions", lambda layer, df: sys.exit())
        merge.upsert(silver, places(spark, ("3", "C", "é")), ["id"])
    merge.finish_interrupted_merge(silver)
    catalog.register(silver)
    assert_layer_matches(silver, ("1", "A", "x"), ("2", "A", "d'${y}"), ("3", "C", "é"))


def test_rewrite_updates_layer_in_place(silver):
    merge.rewrite(
        silver, lambda df: df.filter("id <> '2'").withColumn("state", F.lit("x"))
    )
    assert_layer_matches(silver, ("1", "A", "x"), ("3", "B", "x"))


def test_reload_replaces_one_country_and_drops_stale_state_partitions(spark, silver):
    unaffected_files = get_partition_files(silver, "B")
    snapshot_df = places(
        spark, ("5", "A", "x"), ("6", "A", ""), ("7", "B", "x"), ("8", "a", "x")
    )
    for _ in range(2):
        merge.reload_partition(silver, snapshot_df, {"country": "A"})
        assert_layer_matches(
            silver, ("5", "A", "x"), ("6", "A", None), ("3", "B", None)
        )
    merge.reload_partition(silver, places(spark), {"country": "A"})
    assert_layer_matches(silver, ("3", "B", None))
    assert get_partition_files(silver, "B") == unaffected_files


def test_reload_task_failure_leaves_files_unchanged(spark, silver):
    mtimes_before = get_parquet_mtimes(silver.path)
    with pytest.raises(Exception, match="is not true"):
        merge.reload_partition(
            silver,
            inject_task_failure(places(spark, ("5", "A", "x"))),
            {"country": "A"},
        )
    assert get_parquet_mtimes(silver.path) == mtimes_before


def test_synchronize_rewrites_only_changed_partitions(spark, silver):
    unaffected_files = get_partition_files(silver, "B")
    source_rows = [("1", "A", "x"), ("1", "A", "x"), ("3", "B", None), ("4", "C", "z")]
    merge.synchronize(silver, places(spark, *source_rows))
    assert_layer_matches(silver, *source_rows)
    assert get_partition_files(silver, "B") == unaffected_files

    mtimes_after_sync = get_parquet_mtimes(silver.path)
    merge.synchronize(silver, places(spark, *source_rows))
    assert get_parquet_mtimes(silver.path) == mtimes_after_sync


def test_quarantine_rerun_overwrites_both_outputs(spark, lake):
    quarantine_bad_keys(
        lake, places(spark, ("1", "A", "x"), ("1", "A", "x"), (None, "A", "x"))
    )
    accepted, quarantine = quarantine_bad_keys(lake, places(spark, ("1", "A", "x")))
    assert (accepted.read().count(), quarantine.read().count()) == (1, 0)
