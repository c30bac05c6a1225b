"""DuckDB reference queries for the jobs in ``strata.queries.executions``."""

from strata.queries.shared_sql import STAGE_NAMES, parse_timestamp_sql

_EVENTS = """(
    SELECT DISTINCT *,
           event_type = 'failed' AND (attempt >= 4 OR error_name = 'RequestError') AS is_final
    FROM stage_events
)"""

EXECUTION_OUTCOMES = f"""
SELECT execution_id, table_name, min(event_ts) AS started_at, max(event_ts) AS last_event_at,
       arg_max(stage, list_position([{STAGE_NAMES}], stage)) AS last_stage,
       count(DISTINCT (stage, attempt)) AS attempts,
       count(DISTINCT (stage, attempt)) FILTER (event_type = 'failed') AS failed_attempts,
       CASE WHEN bool_or(stage = 'gold' AND event_type = 'succeeded') THEN 'succeeded'
            WHEN bool_or(is_final) THEN 'failed' ELSE 'unfinished' END AS outcome
FROM {_EVENTS} GROUP BY execution_id, table_name
"""

FAILURE_NOTIFICATIONS = f"""
SELECT execution_id, table_name, stage, event_ts AS failed_at, error_name, cause,
       array_to_string(
           list(stage || ':' || attempt || ':' || coalesce(error_name, 'unknown')) OVER so_far, ','
       ) AS error_trail
FROM {_EVENTS} WHERE event_type = 'failed'
WINDOW so_far AS (PARTITION BY execution_id, table_name ORDER BY event_ts, event_id)
QUALIFY is_final AND count(*) FILTER (is_final) OVER so_far = 1
"""

FAILURE_RECOVERY_TIMES = f"""
WITH failures AS (
    SELECT table_name, event_ts,
           (SELECT min(s.event_ts) FROM stage_events AS s
            WHERE s.table_name = f.table_name AND s.stage = 'gold' AND s.event_type = 'succeeded'
              AND s.event_ts > f.event_ts) AS recovered_at
    FROM {_EVENTS} AS f WHERE is_final
)
SELECT table_name, min(event_ts) AS failed_at, count(*) AS failures, recovered_at,
       date_diff('microsecond', failed_at, recovered_at) / 1e6 AS outage_seconds
FROM failures GROUP BY table_name, recovered_at
"""

STAGE_RETRY_REPORT = """
SELECT run_date, stage, count(*) AS stage_runs,
       count(*) FILTER (succeeded AND retried = 0) AS first_try,
       count(*) FILTER (succeeded AND retried > 0) AS recovered,
       count(*) FILTER (NOT succeeded) AS not_succeeded,
       sum(retried)::BIGINT AS retries, sum([0, 2, 6, 14][retried + 1])::BIGINT AS wait_seconds
FROM (
    SELECT stage, min(event_ts)::DATE AS run_date, bool_or(event_type = 'succeeded') AS succeeded,
           least(greatest(max(attempt) - 1, 0), 3) AS retried
    FROM stage_events GROUP BY execution_id, stage
)
GROUP BY run_date, stage
"""

STAMP_LOG_MISMATCHES = f"""
WITH stamped AS (
    SELECT table_name, stage, ({parse_timestamp_sql("run_ts")})::DATE AS run_date, count(*) AS stamps
    FROM run_updates GROUP BY ALL
), logged AS (
    SELECT table_name, stage, run_date, count(*) AS successes
    FROM (
        SELECT table_name, stage, min(event_ts)::DATE AS run_date FROM stage_events
        GROUP BY table_name, execution_id, stage, attempt HAVING bool_or(event_type = 'succeeded')
    )
    GROUP BY ALL
)
SELECT table_name, stage, run_date, coalesce(stamps, 0) AS stamps,
       coalesce(successes, 0) AS successes, if(stamps IS NULL, 'unstamped', 'unlogged') AS problem
FROM stamped FULL JOIN logged USING (table_name, stage, run_date)
WHERE (stamps IS NULL OR successes IS NULL) AND run_date IS NOT NULL AND stage IN ({STAGE_NAMES})
"""
