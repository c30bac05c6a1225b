"""DuckDB SQL reference queries for the jobs in ``strata.queries.bronze``."""

from strata.queries.shared_sql import (
    BRONZE,
    RESPONSES,
    SILVER,
    parse_payloads_sql,
    expand_template,
    explode_listings_sql,
    never_ran_sql,
    parse_timestamp_sql,
)

BRONZE_INGEST = f"""
WITH feeds AS (
    SELECT table_name FROM api_responses UNION SELECT table_name FROM bronze_objects
), first_good AS (
    SELECT * FROM {RESPONSES} WHERE verdict IN ('ok', 'empty')
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY fetched_at, response_id) = 1
), judged AS (
    SELECT table_name, response_id, fetched_at, health_check_bronze AS old_stamp,
           len(first_good.elements) AS new_records,
           CASE WHEN old.only_objects THEN len(old.elements) END AS old_records,
           {never_ran_sql("health_check_bronze")}
               OR {parse_timestamp_sql("health_check_bronze")} < DATE '2025-06-01' AS due,
           due AND response_id IS NOT NULL AS lands
    FROM feeds
    LEFT JOIN run_parameters USING (table_name)
    LEFT JOIN first_good USING (table_name)
    LEFT JOIN {parse_payloads_sql("bronze_objects")} AS old USING (table_name)
)
SELECT table_name,
       CASE WHEN lands THEN 'replaced' WHEN NOT due THEN 'skipped' ELSE 'failed' END AS outcome,
       CASE WHEN lands THEN response_id END AS response_id,
       CASE WHEN lands THEN new_records ELSE old_records END AS records,
       CASE WHEN lands THEN strftime(fetched_at, '%Y-%m-%d %H:%M:%S') ELSE old_stamp END
           AS health_check_bronze
FROM judged
"""

BRONZE_EXPIRE_SUPERSEDED = f"""
WITH landed AS (
    SELECT table_name, response_id, len(elements) AS new_records
    FROM {RESPONSES} WHERE verdict IN ('ok', 'empty')
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY fetched_at, response_id) = 1
), earlier AS (
    SELECT table_name, CASE WHEN only_objects THEN len(elements) END AS old_records
    FROM {parse_payloads_sql("bronze_objects")}
)
SELECT table_name, response_id,
       CASE WHEN response_id IS NULL THEN 0 ELSE coalesce(old_records, 0) END AS records_removed,
       coalesce(new_records, old_records, 0) AS records_left
FROM landed FULL JOIN earlier USING (table_name)
"""

RESPONSE_VALIDATION = f"""
SELECT response_id, table_name, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN len(elements) END AS records
FROM {RESPONSES}
"""

BRONZE_SCHEMA_DRIFT = f"""
WITH objects AS MATERIALIZED (
    SELECT table_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM {parse_payloads_sql("bronze_objects")} WHERE only_objects
), found AS (
    SELECT table_name, entry.key AS json_key,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(element) AS entry
    QUALIFY row_number() OVER (PARTITION BY table_name, place, entry.key ORDER BY entry.id DESC) = 1
    UNION ALL
    SELECT table_name,
           unnest([k FOR k IN [{expand_template("'#'")}] IF k NOT IN json_keys(element)]), 'missing'
    FROM objects
)
SELECT json_key, json_type, count(*) AS records, count(DISTINCT table_name) AS feeds,
       json_key IN ({expand_template("'#'")}) AS declared,
       NOT (declared AND json_type IN ('string', 'null')) AS drifted
FROM found GROUP BY json_key, json_type
"""

CROSS_FEED_IDS = f"""
SELECT id, count(DISTINCT table_name) AS feeds, count(*) AS row_count,
       min(table_name) AS first_feed, max(table_name) AS last_feed
FROM {explode_listings_sql(parse_payloads_sql("bronze_objects"), keep="table_name,")}
WHERE id IS NOT NULL GROUP BY id HAVING feeds > 1
"""

BRONZE_SILVER_RECONCILIATION = f"""
WITH bronze AS {BRONZE}, silver AS {SILVER}, sides AS (
    SELECT country, state, 'bronze' AS side FROM bronze
    UNION ALL SELECT country, state, 'silver' FROM silver
    UNION ALL SELECT country, state, 'both' FROM (FROM bronze INTERSECT ALL FROM silver)
)
SELECT country, state,
       count(*) FILTER (side = 'bronze') AS bronze_rows,
       count(*) FILTER (side = 'silver') AS silver_rows,
       count(*) FILTER (side = 'both') AS matched_rows,
       bronze_rows = silver_rows AND silver_rows = matched_rows AS in_sync
FROM sides GROUP BY country, state
"""
