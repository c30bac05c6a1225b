"""Jobs that publish, refresh and report on the gold layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators.gold import compare_counts, counts_by_age, location_rollup
from strata.operators.transform import (
    nullify_empty_partition_values,
    count_groups,
    downcast_counts,
)
from strata.plans.recovery import backfill_gold
from strata.plans.table_run import publish_gold
from strata.queries.defaults import RUN_TIME
from strata.session import materialize
from strata.sources import merge
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import LISTINGS

_TOP_STATES_SQL = """
    SELECT * FROM (
        SELECT country, brewery_type, state, aggregated,
               rank() OVER (PARTITION BY country, brewery_type ORDER BY aggregated DESC)
                   AS state_rank
        FROM IDENTIFIER(:gold)
        WHERE brewery_type IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
    )
    WHERE state_rank <= :ranks
"""


def gold_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish listing counts per type and location, partitioned by country and state.

    Counts rows rather than distinct ids and keeps null groups, so the total matches the silver row
    count. Registers the table, records the run timestamp and returns the written data.
    """
    lake = Lake.scratch(spark)
    publish_gold(lake, run_time, read_table(spark, data_dir, "brewery_listings"))
    return downcast_counts(lake.gold.read())


def gold_top_states(spark: SparkSession, data_dir: str, max_rank: int = 3) -> DataFrame:
    """Query the gold table for the top states per country and type, including ties.

    Returns one row per state ranked up to ``max_rank``, with its count and rank. Groups with a null
    type, country or state are excluded.
    """
    lake = Lake.scratch(spark)
    publish_gold(lake, RUN_TIME, read_table(spark, data_dir, "brewery_listings"))
    return spark.sql(_TOP_STATES_SQL, args={"gold": lake.gold.table, "ranks": max_rank})


def gold_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gold counts by state, country and world, with each type's share of its location.

    Returns one row per type and location at each ``rollup_level``. Only the level distinguishes a
    rolled-up column from an actual null value.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    return location_rollup(count_groups(listings_df, LISTINGS.group_by))


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold for every archived snapshot date.

    This recovers the history lost to daily overwrites. Each ``gold_date`` uses every feed's latest
    snapshot as of that date, regardless of quality checks. Writes the table partitioned by
    ``gold_date`` and returns the written data.
    """
    return backfill_gold(
        Lake.scratch(spark), read_table(spark, data_dir, "listing_history")
    ).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh gold from each feed's previous snapshot to its latest.

    Only partitions whose counts changed are rewritten, and those that become empty are dropped.
    Returns one row per group in either version, with its before and after counts and the delta.
    """
    history_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "listing_history")
    )
    counts_df = materialize(
        counts_by_age(history_df, LISTINGS.group_by, max_age=1), "recent-counts"
    )
    before_df = counts_df.filter("age = 1").drop("age")
    after_df = counts_df.filter("age = 0")
    gold = Lake.scratch(spark).gold
    gold.replace(before_df)
    merge.synchronize(gold, after_df)
    return compare_counts(before_df, gold.read(), LISTINGS.group_by)
