"""DuckDB reference queries for the jobs in ``strata.queries.gold``."""

from strata.queries.shared_sql import RECORDS, SILVER

GOLD_PUBLISH = f"""
SELECT brewery_type, count(*)::INT AS aggregated, country, state FROM {SILVER} GROUP BY ALL
"""

GOLD_TOP_STATES = f"""
SELECT country, brewery_type, state, count(*) AS aggregated,
       (rank() OVER (PARTITION BY country, brewery_type ORDER BY count(*) DESC))::INT AS state_rank
FROM brewery_listings WHERE brewery_type IS NOT NULL AND country <> '' AND state <> ''
GROUP BY country, brewery_type, state QUALIFY state_rank <= 3
"""

GOLD_LOCATION_ROLLUP = f"""
WITH silver AS {SILVER}, levels AS (
    SELECT 'state' AS rollup_level, country, state, brewery_type, count(*) AS aggregated
    FROM silver GROUP BY ALL
    UNION ALL SELECT 'country', country, NULL, brewery_type, count(*) FROM silver GROUP BY ALL
    UNION ALL SELECT 'world', NULL, NULL, brewery_type, count(*) FROM silver GROUP BY ALL
)
SELECT *, (sum(aggregated) OVER (PARTITION BY rollup_level, country, state))::BIGINT
              AS location_total,
       aggregated / location_total AS type_share
FROM levels
"""

GOLD_BACKFILL = f"""
WITH records AS {RECORDS}, standing AS (
    SELECT gold_date, table_name, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT snapshot_date AS gold_date FROM records)
    JOIN (SELECT DISTINCT table_name, snapshot_date FROM records) ON snapshot_date <= gold_date
    GROUP BY gold_date, table_name
)
SELECT gold_date, brewery_type, country, state, count(*) AS aggregated
FROM standing JOIN records USING (table_name, snapshot_date) GROUP BY ALL
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT brewery_type, country, state,
       count(*) FILTER (recency = 2) AS aggregated_before,
       count(*) FILTER (recency = 1) AS aggregated_after,
       aggregated_after - aggregated_before AS delta
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY snapshot_date DESC) AS recency
    FROM {RECORDS}
)
WHERE recency <= 2 GROUP BY brewery_type, country, state
"""
