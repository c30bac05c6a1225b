"""DuckDB reference queries for the jobs in ``strata.queries.layout``."""

from strata.queries.shared_sql import BRONZE, SILVER, expand_template

LAYER_TABLES_CREATE = f"""
WITH sizes AS (
    SELECT count(*) AS silver_rows, count(DISTINCT (brewery_type, country, state)) AS gold_rows,
           count(DISTINCT (country, state)) AS partition_count
    FROM {SILVER}
)
SELECT unnest(['silver', 'silver_anom']) AS layer,
       '{expand_template("# string", separator=",")}' AS column_list,
       'country,state' AS partitioned_by, partition_count, silver_rows AS row_count
FROM sizes
UNION ALL
SELECT 'gold', 'brewery_type string,aggregated bigint,country string,state string',
       'country,state', partition_count, gold_rows
FROM sizes
"""

CATALOG_PARTITION_SYNC = f"""
SELECT country, state,
       count(*) FILTER (snapshot = 1) AS rows_before, count(*) FILTER (snapshot = 2) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'dropped' ELSE 'kept' END
           AS change_type,
       rows_after > 0 AS listed
FROM (SELECT *, 1 AS snapshot FROM {SILVER} UNION ALL SELECT *, 2 FROM {BRONZE})
GROUP BY country, state
"""

SILVER_PARTITION_LOOKUP = """
SELECT * FROM brewery_listings WHERE country = 'Norvath Union' AND state = 'Caldrith'
"""

PARTITION_SPELLING_VARIANTS = f"""
SELECT country, state, row_count, first_value(country) OVER ranked AS main_country,
       first_value(state) OVER ranked AS main_state, row_number() OVER ranked = 1 AS is_main
FROM (SELECT country, state, count(*) AS row_count FROM {SILVER} GROUP BY ALL)
WINDOW place AS (PARTITION BY lower(trim(country, ' ')), lower(trim(state, ' '))),
       ranked AS (place ORDER BY row_count DESC, country, state)
QUALIFY count(*) OVER place > 1
"""

PARTITION_LAYOUT_COMPARISON = expand_template(
    f"""
    SELECT '#' AS layout, count(*) AS partition_count,
           count(*) FILTER (size < 100) AS small_partitions, max(size) AS largest_rows,
           max(size) / sum(size) AS largest_share, median(size) AS median_rows
    FROM (
        SELECT count(*) AS size
        FROM (SELECT country, state, nullif(city, '') AS city FROM {SILVER}) GROUP BY #
    )
    """,
    ["country", "country,state", "city", "country,state,city"],
    " UNION ALL ",
)
