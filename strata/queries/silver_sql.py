"""DuckDB reference queries for the jobs in ``strata.queries.silver``."""

from strata.queries.shared_sql import (
    BRONZE,
    COLUMNS,
    LATEST_RECORDS,
    RECORDS,
    SILVER,
    parse_payloads_sql,
    expand_template,
    normalize_partitions_sql,
)

SILVER_PUBLISH = f"SELECT * FROM {BRONZE}"

SILVER_ONCE_PER_DAY = f"""
WITH older AS (
    SELECT count(*) AS silver_rows, count(DISTINCT (country, state)) AS partition_count
    FROM {SILVER}
)
SELECT 1 AS start_number, 'ran' AS status, '2025-05-31 06:00:00' AS stamp, * FROM older
UNION ALL SELECT 2, 'skipped', '2025-05-31 06:00:00', * FROM older
UNION ALL SELECT 3, 'ran', '2025-06-01 00:00:00', count(*), count(DISTINCT (country, state))
FROM {BRONZE}
"""

SILVER_UPSERT = f"""
SELECT {COLUMNS} FROM {LATEST_RECORDS}
UNION ALL SELECT * FROM {SILVER} ANTI JOIN listing_history USING (id)
"""

SILVER_COUNTRY_RELOAD = f"""
SELECT * FROM {BRONZE} WHERE country = 'Norvath Union'
UNION ALL SELECT * FROM {SILVER} WHERE country IS DISTINCT FROM 'Norvath Union'
"""

SILVER_QUARANTINE = f"""
SELECT *, CASE WHEN id IS NULL THEN 'null_key'
               WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_key'
               ELSE 'accepted' END AS route
FROM {SILVER}
"""

SILVER_DEDUPLICATE = f"""
SELECT * FROM {SILVER} WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {expand_template("(# IS NULL)::INT", separator=" + ")}, {expand_template("# NULLS LAST")}
) = 1
"""

SILVER_UNIFY_SPELLINGS = f"""
SELECT * EXCLUDE (size)
         REPLACE (first(country) OVER place AS country, first(state) OVER place AS state)
FROM (SELECT *, count(*) OVER (PARTITION BY country, state) AS size FROM {SILVER})
WINDOW place AS (
    PARTITION BY lower(trim(country, ' ')), lower(trim(state, ' '))
    ORDER BY size DESC, country, state
)
"""

SILVER_LAST_GOOD_SNAPSHOT = f"""
WITH records AS {RECORDS}, snapshots AS (
    SELECT table_name, snapshot_date, count(*) = count(DISTINCT id) AS passes
    FROM records GROUP BY table_name, snapshot_date
), chosen AS (
    SELECT table_name, max(snapshot_date) AS snapshot_date
    FROM snapshots WHERE passes GROUP BY table_name
)
SELECT table_name, snapshot_date, {COLUMNS},
       (SELECT count(*)::INT FROM snapshots AS s
        WHERE s.table_name = chosen.table_name AND s.snapshot_date > chosen.snapshot_date)
           AS newer_failed
FROM records JOIN chosen USING (table_name, snapshot_date)
"""

_WIDE_LISTINGS = f"""(
    SELECT {expand_template("element ->> '$.#' AS #")},
           CASE WHEN json_type(element, '$.verified') = 'BOOLEAN'
                THEN (element ->> '$.verified') = 'true' END AS verified,
           CASE WHEN json_type(element, '$.tags') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(element, '$.tags[*]'))
                THEN element ->> '$.tags[*]' END AS tags,
           CASE WHEN json_type(element, '$.owner.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(element ->> '$.owner.id' AS BIGINT) END AS owner_id,
           CASE WHEN json_type(element, '$.owner.name') = 'VARCHAR'
                THEN element ->> '$.owner.name' END AS owner_name
    FROM (
        SELECT unnest(elements) AS element
        FROM {parse_payloads_sql("bronze_objects")} WHERE only_objects
    )
)"""

SILVER_ADD_COLUMNS = f"SELECT * FROM {normalize_partitions_sql(_WIDE_LISTINGS)}"
