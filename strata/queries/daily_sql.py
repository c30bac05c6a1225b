"""DuckDB reference queries for the jobs in ``strata.queries.daily``."""

from strata.queries.shared_sql import (
    BRONZE,
    RESPONSES,
    parse_payloads_sql,
    expand_template,
    explode_listings_sql,
    never_ran_sql,
    parse_timestamp_sql,
)
from strata.spec import STAGES

_FEED_LAYER_CTES = f"""
responses AS {RESPONSES}, landed AS (
    SELECT * FROM responses WHERE verdict IN ('ok', 'empty')
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY fetched_at, response_id) = 1
), silver AS {explode_listings_sql("landed", keep="table_name,")}
"""

DAILY_RUN = f"""
WITH {_FEED_LAYER_CTES}, passing AS (
    SELECT table_name FROM silver GROUP BY table_name HAVING count(*) = count(DISTINCT id)
)
SELECT table_name, brewery_type, count(*)::INT AS aggregated, country, state
FROM silver JOIN passing USING (table_name) GROUP BY ALL
"""

DAILY_RUN_FAILED_FEEDS = f"""
WITH {_FEED_LAYER_CTES}
SELECT table_name, 'bronze' AS stage, last(verdict ORDER BY fetched_at, response_id) AS reason
FROM responses ANTI JOIN landed USING (table_name) GROUP BY table_name
UNION ALL SELECT table_name, 'dataquality', 'empty' FROM landed WHERE verdict = 'empty'
UNION ALL SELECT table_name, 'dataquality', if(count(DISTINCT [id]) < count(*), 'duplicate', 'null')
FROM silver GROUP BY table_name HAVING count(DISTINCT id) < count(*)
"""

_DUE_PREDICATE = f"{never_ran_sql('health_check_#')} OR {parse_timestamp_sql('health_check_#')} < DATE '2025-06-01'"
_STORED_LISTINGS = explode_listings_sql(
    parse_payloads_sql("bronze_objects"), keep="table_name,"
)
_GROUP_COLUMNS = "table_name, brewery_type, country, state"

# A stage's "due" flag is null if its run timestamp is malformed, which stops the feed.
DAILY_RUN_NEXT_DAY = f"""
WITH {_FEED_LAYER_CTES}, earlier AS {_STORED_LISTINGS}, dues AS (
    SELECT table_name, {expand_template(f"{_DUE_PREDICATE} AS #_due", STAGES)},
           bronze_due AND response_id IS NOT NULL AS lands,
           lands OR NOT bronze_due AS at_silver,
           at_silver AND silver_due IS NOT NULL AS at_anom,
           at_anom AND silver_anom_due IS NOT NULL AND dataquality_due IS NOT NULL AS at_checks
    FROM (SELECT table_name FROM api_responses UNION SELECT table_name FROM bronze_objects)
    LEFT JOIN run_parameters USING (table_name) LEFT JOIN landed USING (table_name)
), versions AS (
    SELECT *, if(at_silver AND silver_due AND lands, fresh, NOT fresh) AS in_silver,
           if(at_anom AND silver_anom_due AND lands, fresh, NOT fresh) AS in_anom
    FROM (SELECT *, false AS fresh FROM earlier UNION ALL SELECT *, true FROM silver)
    JOIN dues USING (table_name)
), judged AS (
    SELECT table_name,
           count(*) FILTER (NOT fresh) = count(DISTINCT id) FILTER (NOT fresh) AS passed,
           count(*) FILTER (in_silver) = count(DISTINCT id) FILTER (in_silver)
               AND bool_or(in_silver) AS passes
    FROM versions GROUP BY table_name
)
SELECT {_GROUP_COLUMNS}, count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (in_anom) AS anonymized_rows,
       count(*) FILTER (
           if(at_checks AND (passes OR NOT dataquality_due) AND gold_due,
              in_silver, passed AND NOT fresh)
       ) AS aggregated
FROM versions JOIN judged USING (table_name)
GROUP BY {_GROUP_COLUMNS} HAVING silver_rows + anonymized_rows + aggregated > 0
"""

# The message column is free-form text, so it is omitted.
DAILY_RUN_OUTAGE_NOTICES = f"""
WITH failed AS (
    SELECT table_name, stage, if(stage = 'bronze', 'no_payload', reason) AS reason
    FROM ({DAILY_RUN_FAILED_FEEDS})
)
SELECT 1 AS run_number, table_name, coalesce(stage, 'gold') AS stage,
       coalesce(reason, 'error') AS reason
FROM (SELECT DISTINCT table_name FROM api_responses) LEFT JOIN failed USING (table_name)
UNION ALL SELECT 2, * FROM failed
"""

FEED_STAGE_START = f"""
WITH sizes AS (
    SELECT table_name, count(*) AS records, count(DISTINCT ({_GROUP_COLUMNS})) AS gold_rows
    FROM {_STORED_LISTINGS} GROUP BY table_name
), feeds AS (
    SELECT *, {expand_template(f"{_DUE_PREDICATE} AS #_due", ["silver", "gold"])},
           silver_due AND only_objects AS silver_ran,
           gold_due AND silver_ran AND records > 0 AS gold_ran
    FROM {parse_payloads_sql("bronze_objects")}
    FULL JOIN run_parameters USING (table_name) LEFT JOIN sizes USING (table_name)
), starts (table_name, stage, due, ran, started, old_stamp, size) AS (
    SELECT table_name, 'silver', silver_due, silver_ran, '2025-06-01 10:00:00',
           health_check_silver, records
    FROM feeds
    UNION ALL
    SELECT table_name, 'gold', gold_due, gold_ran, '2025-06-01 11:00:00',
           health_check_gold, gold_rows
    FROM feeds
)
SELECT table_name, stage,
       CASE WHEN ran THEN 'ran' WHEN NOT due THEN 'skipped' ELSE 'failed' END AS status,
       if(ran, started, old_stamp) AS stamp, if(ran, coalesce(size, 0), 0) AS rows_stored
FROM starts
"""

DAILY_RUN_STOP_ON_FAILURE = f"""
WITH snapshot AS (
    SELECT count(*) AS records, count(DISTINCT (brewery_type, country, state)) AS gold_rows,
           count(*) > 0 AND count(*) = count(DISTINCT id) AS passes
    FROM {BRONZE}
), stages (stage_order, stage, status, rows_stored) AS (
    SELECT 1, 'bronze', 'ran', records FROM snapshot
    UNION ALL SELECT 2, 'silver', 'ran', records FROM snapshot
    UNION ALL SELECT 3, 'silver_anom', 'ran', records FROM snapshot
    UNION ALL SELECT 4, 'dataquality', if(passes, 'ran', 'failed'), NULL FROM snapshot
    UNION ALL SELECT 5, 'gold', if(passes, 'ran', 'not_reached'), if(passes, gold_rows, NULL)
    FROM snapshot
)
SELECT stage_order, stage, status, if(status = 'ran', '2025-06-01 06:00:00', NULL) AS stamp,
       rows_stored
FROM stages
"""

DAILY_RUN_RESTART = f"""
SELECT brewery_type, count(*)::INT AS aggregated, country, state
FROM (
    SELECT * FROM {BRONZE} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY brewery_type NULLS LAST, country NULLS LAST, state NULLS LAST
    ) = 1
)
GROUP BY ALL
"""

DAILY_RUN_OTHER_TABLE = """
SELECT c_mktsegment, count(*)::INT AS aggregated, c_nationkey FROM customer
WHERE (SELECT count(*) = count(DISTINCT c_custkey) FROM customer) GROUP BY ALL
"""
