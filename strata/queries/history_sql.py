"""DuckDB reference queries for the jobs in ``strata.queries.history``."""

from strata.queries.shared_sql import COLUMNS, RECORDS, QUALITY_VERDICT, expand_template

QUALITY_VERDICT_PER_SNAPSHOT = f"""
SELECT table_name, snapshot_date, count(*) AS total_rows,
       count(DISTINCT [id]) FILTER (holders > 1) AS duplicate_keys,
       count(*) FILTER (id IS NULL) AS null_keys, {QUALITY_VERDICT} AS verdict
FROM (
    SELECT *, count(*) OVER (PARTITION BY table_name, snapshot_date, id) AS holders FROM {RECORDS}
)
GROUP BY table_name, snapshot_date
"""

SNAPSHOT_VOLUME_ANOMALIES = f"""
SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(row_count) OVER recent END AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count < 0.5 * baseline THEN 'low'
            WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'normal' END AS verdict
FROM (SELECT table_name, snapshot_date, count(*) AS row_count FROM {RECORDS} GROUP BY ALL)
WINDOW recent AS (
    PARTITION BY table_name ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
"""

_NUMBERED_SNAPSHOT_CTES = """
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY snapshot_date) AS number
    FROM (SELECT DISTINCT table_name, snapshot_date FROM listing_history)
), sightings AS (
    SELECT * FROM listing_history JOIN snapshots USING (table_name, snapshot_date)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, number, id ORDER BY record_id DESC) = 1
)
"""

SNAPSHOT_CHANGES = f"""
WITH {_NUMBERED_SNAPSHOT_CTES}, compared AS (
    SELECT coalesce(b.table_name, a.table_name) AS table_name, coalesce(b.id, a.id) AS id,
           coalesce(b.number, a.number + 1) AS number,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           concat_ws(',', {expand_template("CASE WHEN a.# IS DISTINCT FROM b.# THEN '#' END")}) AS differing
    FROM sightings AS a FULL JOIN sightings AS b
      ON a.table_name = b.table_name AND a.id = b.id AND a.number + 1 = b.number
)
SELECT c.table_name, later.snapshot_date, id, earlier.snapshot_date AS previous_date, change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared AS c
JOIN snapshots AS later ON later.table_name = c.table_name AND later.number = c.number
JOIN snapshots AS earlier ON earlier.table_name = c.table_name AND earlier.number = c.number - 1
WHERE differing <> ''
"""

LISTING_VERSIONS = f"""
WITH {_NUMBERED_SNAPSHOT_CTES}, runs AS (
    SELECT table_name, {COLUMNS}, min(snapshot_date) AS valid_from, max(number) + 1 AS number
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY table_name, {COLUMNS} ORDER BY number)
                      AS run
        FROM sightings
    )
    GROUP BY table_name, {COLUMNS}, run
)
SELECT table_name, {COLUMNS},
       (row_number() OVER (PARTITION BY table_name, id ORDER BY valid_from))::INT AS version_number,
       valid_from, snapshots.snapshot_date AS valid_to
FROM runs LEFT JOIN snapshots USING (table_name, number)
"""

GOLD_TYPE_TRANSITIONS = f"""
WITH {_NUMBERED_SNAPSHOT_CTES}, steps AS (
    SELECT id, snapshot_date, nullif(country, '') AS country,
           lag(brewery_type) OVER over_time AS from_type, brewery_type AS to_type
    FROM sightings WINDOW over_time AS (PARTITION BY table_name, id ORDER BY snapshot_date)
    QUALIFY row_number() OVER over_time > 1 AND from_type IS DISTINCT FROM to_type
)
SELECT country, from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS listings,
       max(snapshot_date) AS last_date
FROM steps GROUP BY ALL
"""

SILVER_AS_OF = f"""
SELECT table_name, {COLUMNS} FROM {RECORDS}
WHERE snapshot_date <= DATE '2025-06-12' AND received_at < TIMESTAMP '2025-06-13'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY table_name)
"""

ARCHIVE_ERASE_WITHDRAWN = f"""
WITH recent AS (
    SELECT id FROM listing_history
    QUALIFY dense_rank() OVER (PARTITION BY table_name ORDER BY snapshot_date DESC) <= 3
)
SELECT * FROM {RECORDS} WHERE id IS NULL OR id IN (FROM recent)
"""

LATE_ARRIVALS = f"""
SELECT snapshot_date, days_late, count(*) AS records, count(DISTINCT table_name) AS feeds,
       any_value(arrived_share) AS arrived_share
FROM (
    SELECT *, (received_at::DATE - snapshot_date)::INT AS days_late,
           cume_dist() OVER (PARTITION BY snapshot_date ORDER BY received_at::DATE) AS arrived_share
    FROM {RECORDS}
)
GROUP BY snapshot_date, days_late
"""
