"""Tests that query plans scale to large tables by minimizing reads and handling data skew."""

import re

import pytest
from pyspark.sql import functions as F

from strata.operators.history import records_as_of
from strata.operators.keyed import lookup_join, reduce_hot_keys, deduplicate_by_id
from strata.queries.defaults import RESTORED_DAY
from strata.queries.registry import discover_jobs
from strata.session import session_settings
from strata.sources.tables import read_table
from tests.support import get_parquet_mtimes, get_physical_plan

JOBS = discover_jobs()

# Single-query reports and the columns each should read after column pruning.
COLUMNS_READ = {
    "approx_stage_durations": "execution_id stage attempt event_type event_ts",
    "duplicate_ids": "id",
    "failure_recovery_times": "event_id table_name stage attempt event_type event_ts error_name",
    "gold_location_rollup": "brewery_type country state",
    "gold_type_transitions": "record_id table_name snapshot_date id brewery_type country",
    "late_arrivals": "record_id table_name snapshot_date received_at",
    "null_ids_by_location": "id country state",
    "partition_layout_comparison": "city country state",
    "quality_verdict_per_snapshot": "record_id table_name snapshot_date id",
    "snapshot_volume_anomalies": "record_id table_name snapshot_date",
}

# Lower the size thresholds so Spark treats the test data as large tables.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_reports_prune_columns_and_avoid_expensive_operators(spark, data_dir, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(JOBS[name](spark, data_dir))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert set(scanned_columns) == set(COLUMNS_READ[name].split())
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_records_as_of_pushes_date_filter_down_to_every_scan(spark, data_dir):
    restored = records_as_of(
        read_table(spark, data_dir, "listing_history"), RESTORED_DAY, ["id"]
    )
    scans = re.findall("FileScan.*", get_physical_plan(restored))
    assert scans and all("LessThanOrEqual(snapshot_date" in scan for scan in scans)


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one third of the rows share a country."""
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "sha2(string(id), 256) AS id",
        "if(id % 3 = 0, 'hot', string(id % 3000)) AS country",
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        yield df


def test_lookup_join_splits_hot_key_across_tasks(skewed):
    joined = lookup_join(skewed, skewed.groupBy("country").count(), ["country"])
    partitions = (
        joined.withColumn("task", F.spark_partition_id()).toArrow().group_by("task")
    )
    partition_sizes = partitions.aggregate([("id", "count")])["id_count"].to_pylist()
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_only_hot_keys_are_reduced_before_window(skewed, monkeypatch):
    def deduplicate_by_country(df):
        return df.dropDuplicates(["country"])

    assert reduce_hot_keys(skewed, ["country"], deduplicate_by_country) is skewed
    monkeypatch.setattr("strata.operators.keyed.HOT_ROWS", 1_000)
    assert (
        reduce_hot_keys(skewed, ["country"], deduplicate_by_country).count() == 20_001
    )


def test_snapshot_changes_shuffles_by_id_once(spark, data_dir):
    plan = get_physical_plan(JOBS["snapshot_changes"](spark, data_dir))
    assert plan.count("Exchange hashpartitioning(id") == 1


def test_write_splits_only_hot_partitions_across_tasks(lake, skewed):
    layer = lake.layer("skewed", skewed.schema, ["country"])
    layer.replace(skewed.filter("country IN ('hot', '1')"))
    assert len(get_parquet_mtimes(f"{layer.path}/country=hot")) >= 8
    assert len(get_parquet_mtimes(f"{layer.path}/country=1")) == 1


def test_stream_partially_deduplicates_before_shuffle(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS record_id"
    )
    df.write.parquet(input_dir)
    stream = deduplicate_by_id(
        spark.readStream.schema(df.schema).parquet(input_dir), "record_id"
    )
    writer = stream.writeStream.trigger(availableNow=True)
    query = writer.start(output_dir, checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    assert spark.read.parquet(output_dir).count() == 20_001
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
