"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from strata.operators import sketches
from strata.queries import executions, history, quality
from tests.support import bag, run_sql


def test_approx_distinct_listings_are_within_five_percent(spark, any_data_dir):
    reference = run_sql(
        any_data_dir,
        """SELECT ['day_country', 'day', 'country', 'all'][grouping(snapshot_date, land) + 1],
                  snapshot_date, land, count(DISTINCT id)
           FROM (SELECT *, nullif(country, '') AS land FROM listing_history WHERE id IS NOT NULL)
           GROUP BY CUBE (snapshot_date, land)""",
    )
    exact_counts = {row[:3]: row[3] for row in bag(reference)}
    rows = history.approx_distinct_listings(spark, any_data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert abs(row.approx_listings - exact_counts[row[:3]]) <= max(
            2, 0.05 * exact_counts[row[:3]]
        )


def test_hll_sketches_stay_small_and_merge_without_double_counting(spark):
    df = spark.range(600_000).selectExpr("id % 200000 AS key", "id % 3 AS day")
    sketches_df = sketches.build_hll_sketches(df, "key", ["day"])
    assert sketches_df.agg(F.max(F.length("summary"))).first()[0] < 17_000
    (overall,) = sketches.estimate_distinct_counts(sketches_df, {"all": ()}).collect()
    assert abs(overall.estimate - 200_000) < 10_000


def assert_frequent_values(estimates, exact_counts, total):
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_approx_filler_values_are_within_error_bounds(spark, any_data_dir):
    reference = run_sql(
        any_data_dir,
        """SELECT c, v, count(*)
           FROM (UNPIVOT brewery_listings ON id, name, phone, website_url INTO NAME c VALUE v)
           GROUP BY ALL""",
    )
    total = run_sql(any_data_dir, "SELECT id FROM brewery_listings").num_rows
    estimates = {
        row[:2]: row[2]
        for row in bag(quality.approx_filler_values(spark, any_data_dir))
    }
    assert_frequent_values(
        estimates, {row[:2]: row[2] for row in bag(reference)}, total
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total, id_col = 600_000, F.col("id")
    value_col = (
        F.when(id_col % 3 == 0, "")
        .when(id_col % 1500 < 5, "just enough")
        .when(id_col % 1500 == 7, "too rare")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(total, numPartitions=5).select(value_col.alias("text"))
    frequent_values = sketches.find_frequent_values(df, ["text"]).collect()
    estimates = {row.field_value: row.approx_rows for row in frequent_values}
    assert_frequent_values(
        estimates, {"": 200_000, "just enough": 1_200, "too rare": 400}, total
    )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_data_dir
):
    reference = run_sql(
        any_data_dir,
        """SELECT stage, list(seconds ORDER BY seconds) AS seconds FROM (
               SELECT stage, date_diff('microsecond', min(event_ts) FILTER (event_type = 'started'),
                             min(event_ts) FILTER (event_type = 'succeeded')) / 1e6 AS seconds
               FROM stage_events GROUP BY execution_id, stage, attempt
           ) WHERE seconds >= 0 GROUP BY stage""",
    )
    durations = {row["stage"]: row["seconds"] for row in reference.to_pylist()}
    rows = executions.approx_stage_durations(spark, any_data_dir).collect()
    assert {row.stage: row.attempts for row in rows} == {
        s: len(v) for s, v in durations.items()
    }
    for row in rows:
        seconds = durations[row.stage]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in seconds
            assert (
                bisect_left(seconds, estimate) <= (quantile + 0.005) * len(seconds) + 1
            )
            assert (
                bisect_right(seconds, estimate) >= (quantile - 0.005) * len(seconds) - 1
            )
