"""Test that compaction preserves all rows and writes the fewest files the row limit allows."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from strata.queries.layout import layer_compaction
from strata.sources.compaction import compact, write_by_load_date
from tests.support import bag, get_parquet_mtimes, local, run_sql


def test_layer_compaction_matches_reference_sql(spark, any_data_dir):
    expected = run_sql(
        any_data_dir,
        """SELECT nullif(country, ''), nullif(state, ''), count(*), count(DISTINCT record_id),
                  count(DISTINCT snapshot_date), ceil(count(*) / 40)::BIGINT
           FROM listing_history GROUP BY ALL""",
    )
    assert bag(layer_compaction(spark, any_data_dir, max_rows_per_file=40)) == bag(
        expected
    )


@pytest.fixture
def loaded(spark, lake):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS value",
        "date_add(DATE '2025-06-01', int(id % 4)) AS day",
        "if(id < 2500, 'hot', string(id % 2)) AS country",
    )
    layer = lake.layer("loaded", df.schema, ["country"])
    write_by_load_date(layer, df, "day", min_tasks=12)
    assert bag(layer.read()) == bag(df)
    return layer


def test_each_file_contains_one_load_date(loaded):
    for file in local(loaded.path).rglob("*.parquet"):
        assert len(pq.read_table(file)["day"].unique()) == 1


def test_splits_skewed_partition_with_duplicates_into_full_files(lake, loaded):
    mtimes_before = get_parquet_mtimes(loaded.path)
    target = lake.layer("compacted", loaded.schema, ["country"])
    compact(loaded, target, 250)
    assert bag(target.read()) == bag(loaded.read())
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in local(target.path).rglob("*.parquet")
    ]
    assert row_counts == [250] * 12
    assert get_parquet_mtimes(loaded.path) == mtimes_before


@pytest.mark.parametrize("suffix", ["", "/", "/..", "/inner"])
def test_rejects_target_path_overlapping_source(loaded, suffix):
    with pytest.raises(ValueError, match="another folder"):
        compact(loaded, replace(loaded, path=loaded.path + suffix), 250)
