"""DuckDB reference queries for the jobs in ``strata.queries.run_state``."""

from strata.queries.shared_sql import (
    STAGE_NAMES,
    expand_template,
    never_ran_sql,
    parse_timestamp_sql,
)
from strata.spec import STAGES

RUN_STATE_LATEST = """
SELECT table_name, stage, seq, run_ts, count(*) OVER pair AS write_count FROM run_updates
WINDOW pair AS (PARTITION BY table_name, stage) QUALIFY seq = max(seq) OVER pair
"""

_STORED_TIMESTAMPS = expand_template(
    "SELECT table_name, '#' AS stage, health_check_# AS run_ts FROM run_parameters",
    STAGES,
    " UNION ALL ",
)
_TIMESTAMP_COLUMNS = expand_template(
    "max(run_ts) FILTER (stage = '#') AS health_check_#", STAGES
)
_CURRENT_TIMESTAMPS = f"""(
    SELECT table_name, stage, run_ts FROM ({RUN_STATE_LATEST}) WHERE stage IN ({STAGE_NAMES})
    UNION ALL SELECT * FROM ({_STORED_TIMESTAMPS}) ANTI JOIN run_updates USING (table_name, stage)
)"""

RUN_STATE_UPSERT = f"SELECT table_name, {_TIMESTAMP_COLUMNS} FROM {_CURRENT_TIMESTAMPS} GROUP BY table_name"

STAGES_DUE = f"""
SELECT table_name, stage, {parse_timestamp_sql("run_ts")} AS last_run,
       CASE WHEN {never_ran_sql("run_ts")} THEN 'never'
            WHEN last_run::DATE < DATE '2025-06-01' THEN 'earlier'
            WHEN last_run::DATE = DATE '2025-06-01' THEN 'today'
            WHEN last_run::DATE > DATE '2025-06-01' THEN 'future'
            ELSE 'malformed' END AS reason,
       CASE WHEN reason <> 'malformed' THEN reason IN ('never', 'earlier') END AS due
FROM (
    SELECT table_name, unnest([{STAGE_NAMES}]) AS stage
    FROM (SELECT table_name FROM run_parameters UNION SELECT table_name FROM api_responses)
)
LEFT JOIN ({_STORED_TIMESTAMPS}) USING (table_name, stage)
"""

RUN_HEALTH_VIEW = f"""
SELECT table_name, {_TIMESTAMP_COLUMNS},
       (count(*) FILTER (({parse_timestamp_sql("run_ts")})::DATE = DATE '2025-06-15'))::INT AS stages_done,
       stages_done = 5 AS healthy
FROM ({RUN_STATE_LATEST}) WHERE stage IN ({STAGE_NAMES}) GROUP BY table_name
"""

STALE_LAYERS = f"""
WITH RECURSIVE times AS (
    SELECT table_name, stage, {parse_timestamp_sql("run_ts")} AS last_run FROM {_CURRENT_TIMESTAMPS}
), dependencies AS (
    SELECT table_name, unnest(['silver', 'silver_anom', 'dataquality', 'gold']) AS stage,
           unnest(['bronze', 'bronze', 'silver', 'dataquality']) AS upstream
    FROM (SELECT DISTINCT table_name FROM times)
), compared AS (
    SELECT *, CASE WHEN upstream_run IS NOT NULL AND last_run IS NULL THEN 'unstamped'
                   WHEN last_run < upstream_run THEN 'older' END AS own_reason
    FROM dependencies
    LEFT JOIN times USING (table_name, stage)
    LEFT JOIN times AS above (table_name, upstream, upstream_run) USING (table_name, upstream)
), stale AS (
    SELECT table_name, stage FROM compared WHERE own_reason IS NOT NULL
    UNION SELECT c.table_name, c.stage
    FROM compared AS c JOIN stale AS s ON s.table_name = c.table_name AND s.stage = c.upstream
)
SELECT table_name, stage, coalesce(own_reason, 'upstream_stale') AS reason, last_run, upstream_run
FROM compared JOIN stale USING (table_name, stage)
"""

STAGE_STAMP_GAPS = f"""
WITH firsts AS (
    SELECT table_name, stage, stamped::DATE AS run_date, min(stamped) AS stamped
    FROM (SELECT *, {parse_timestamp_sql("run_ts")} AS stamped FROM run_updates) GROUP BY 1, 2, 3
), legs (from_stage, to_stage) AS (
    VALUES ('bronze', 'silver'), ('silver', 'silver_anom'), ('silver_anom', 'dataquality'),
           ('dataquality', 'gold'), ('bronze', 'gold')
)
SELECT a.run_date, from_stage, to_stage, count(*) AS feeds,
       avg(date_diff('second', a.stamped, b.stamped)) AS mean_seconds,
       max(date_diff('second', a.stamped, b.stamped)) AS max_seconds
FROM legs
JOIN firsts AS a ON a.stage = from_stage
JOIN firsts AS b ON b.stage = to_stage AND b.table_name = a.table_name AND b.run_date = a.run_date
WHERE b.stamped >= a.stamped GROUP BY ALL
"""

MISSED_RUN_DAYS = f"""
WITH unserved AS (
    SELECT table_name,
           unnest(generate_series(DATE '2025-06-02', DATE '2025-06-15', INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT table_name FROM run_parameters UNION SELECT table_name FROM run_updates)
    EXCEPT SELECT table_name, ({parse_timestamp_sql("run_ts")})::DATE FROM run_updates WHERE stage = 'gold'
)
SELECT table_name, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS missed_days,
       max(day) = DATE '2025-06-15' AS ongoing
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY table_name ORDER BY day))::INT AS stretch
    FROM unserved
)
GROUP BY table_name, stretch
"""
