"""DuckDB reference queries for the final output of the jobs in ``strata.queries.streams``."""

from strata.queries.run_state_sql import RUN_STATE_LATEST
from strata.queries.shared_sql import (
    COLUMNS,
    LATEST_RECORDS,
    RECORDS,
    RESPONSES,
    digests,
    explode_listings_sql,
    never_ran_sql,
    parse_timestamp_sql,
)

STREAM_RESPONSES_TO_SILVER = f"""
WITH latest AS (
    SELECT * FROM {RESPONSES} WHERE verdict IN ('ok', 'empty')
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT * FROM {explode_listings_sql("latest", keep="table_name, response_id,")}
"""

STREAM_ANONYMIZED_ARCHIVE = f"""
SELECT {digests()} FROM (SELECT record_id, table_name, snapshot_date, {COLUMNS} FROM {RECORDS})
"""

STREAM_SILVER_UPSERT = f"SELECT * FROM {LATEST_RECORDS}"

STREAM_GOLD_COUNTS = f"""
SELECT brewery_type, country, state, count(*) AS aggregated
FROM (
    SELECT * FROM {RECORDS}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY table_name)
)
GROUP BY ALL
"""

STREAM_KEY_VIOLATIONS = f"""
SELECT table_name, snapshot_date, id, if(id IS NULL, 'null_key', 'duplicate_key') AS problem,
       count(*) AS records, min(record_id) AS first_record_id
FROM {RECORDS} GROUP BY table_name, snapshot_date, id HAVING id IS NULL OR count(*) > 1
"""

STREAM_RUN_STATE = f"""
SELECT table_name, stage, seq, run_ts,
       {never_ran_sql("run_ts")} OR {parse_timestamp_sql("run_ts")} < DATE '2025-06-15' AS due
FROM ({RUN_STATE_LATEST})
"""

STREAM_FAILURE_RATES = """
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start, stage,
       count(*) AS ended, count(*) FILTER (event_type = 'failed') AS failed,
       failed / ended AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM stage_events))
WHERE event_type IN ('succeeded', 'failed') GROUP BY window_start, stage
"""

STREAM_ATTEMPT_DURATIONS = """
SELECT execution_id, stage, attempt,
       min(event_ts) FILTER (event_type = 'started') AS started_at,
       min(event_ts) FILTER (is_end) AS ended_at,
       coalesce(first(event_type ORDER BY event_ts, event_id) FILTER (is_end), 'open') AS status,
       CASE WHEN ended_at >= started_at
            THEN date_diff('microsecond', started_at, ended_at) / 1e6 END AS duration_seconds
FROM (SELECT *, event_type IN ('succeeded', 'failed') AS is_end FROM stage_events)
GROUP BY execution_id, stage, attempt
"""
