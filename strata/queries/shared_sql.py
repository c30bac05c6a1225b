"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

from strata.spec import LISTING_COLUMNS, STAGES


def expand_template(
    template: str, names: Iterable[str] = LISTING_COLUMNS, separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses a run timestamp, returning null if it is invalid."""
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} THEN {parsed} END"


def never_ran_sql(column: str) -> str:
    """Build a SQL predicate that checks whether a run timestamp is null, empty or whitespace."""
    return f"regexp_full_match(coalesce({column}, ''), '\\s*')"


def parse_payloads_sql(table: str) -> str:
    """Build a subquery that parses ``body`` into ``elements`` and adds an ``only_objects`` flag."""
    return f"""(
        SELECT *, coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements),
                           false) AS only_objects
        FROM (
            SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                           THEN json_extract(try_cast(body AS JSON), '$[*]') END AS elements
            FROM {table}
        )
    )"""


def normalize_partitions_sql(table: str) -> str:
    """Build a subquery that converts an empty country or state to null, as partitioned layers do."""
    return (
        "(SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state) "
        f"FROM {table})"
    )


def explode_listings_sql(payloads: str, keep: str = "") -> str:
    """Build a subquery that explodes valid payloads into listings, with ``keep`` columns first."""
    return normalize_partitions_sql(f"""(
        SELECT {keep} {expand_template("element ->> '$.#' AS #")}
        FROM (SELECT {keep} unnest(elements) AS element FROM {payloads} WHERE only_objects)
    )""")


def digests(columns: Iterable[str] = ("name", "phone")) -> str:
    """Build a select list of all columns, replacing ``columns`` with their SHA-256 digests."""
    return "* REPLACE (" + expand_template("sha256(nullif(#, '')) AS #", columns) + ")"


COLUMNS = expand_template("#")
STAGE_NAMES = expand_template("'#'", STAGES)
SILVER = normalize_partitions_sql("brewery_listings")
BRONZE = explode_listings_sql(parse_payloads_sql("bronze_objects"))
RECORDS = normalize_partitions_sql("(SELECT DISTINCT * FROM listing_history)")

RESPONSES = f"""(
    SELECT *, CASE WHEN status_code IS NULL THEN 'no_answer'
                   WHEN status_code <> 200 THEN 'http_error'
                   WHEN elements IS NULL THEN 'not_array'
                   WHEN NOT only_objects THEN 'bad_element'
                   WHEN len(elements) = 0 THEN 'empty'
                   ELSE 'ok' END AS verdict
    FROM {parse_payloads_sql("api_responses")}
)"""

QUALITY_VERDICT = """
    CASE WHEN duplicate_keys > 0 THEN 'duplicate' WHEN null_keys > 0 THEN 'null'
         WHEN total_rows = 0 THEN 'empty' ELSE 'pass' END
"""

LATEST_RECORDS = f"""(
    SELECT record_id, table_name, snapshot_date, {COLUMNS} FROM {RECORDS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, record_id DESC) = 1
)"""
