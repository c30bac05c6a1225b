"""DuckDB reference queries for the jobs in ``strata.queries.quality``."""

from strata.queries.shared_sql import COLUMNS, SILVER, QUALITY_VERDICT, expand_template

QUALITY_GATE = f"""
WITH repeated AS (SELECT 1 FROM brewery_listings GROUP BY id HAVING count(*) > 1)
SELECT *, {QUALITY_VERDICT} AS verdict FROM (
    SELECT count(*) AS total_rows, (SELECT count(*) FROM repeated) AS duplicate_keys,
           count(*) FILTER (id IS NULL) AS null_keys
    FROM brewery_listings
)
"""

QUALITY_GATE_COMPOSITE_KEY = f"""
WITH repeated AS (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
SELECT *, {QUALITY_VERDICT} AS verdict FROM (
    SELECT count(*) AS total_rows, (SELECT count(*) FROM repeated) AS duplicate_keys,
           count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL) AS null_keys
    FROM lineitem
)
"""

DUPLICATE_IDS = (
    "SELECT id, count(*) AS count FROM brewery_listings GROUP BY id HAVING count(*) > 1"
)

MOST_REPEATED_IDS = f"{DUPLICATE_IDS} ORDER BY count(*) DESC, id NULLS FIRST LIMIT 20"

DUPLICATE_ID_CONFLICTS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT ({COLUMNS})) AS variants,
       concat_ws(',', {expand_template("CASE WHEN count(DISTINCT [#]) > 1 THEN '#' END")}) AS differing_columns
FROM brewery_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NULL_IDS_BY_LOCATION = f"""
SELECT country, state, count(*) FILTER (id IS NULL) AS null_keys, count(*) AS total_rows,
       null_keys / total_rows AS null_share
FROM {SILVER} GROUP BY country, state HAVING null_keys > 0
"""

SILVER_COLUMN_PROFILE = expand_template(
    """(
    WITH top AS (
        SELECT # AS value, count(*) AS copies FROM brewery_listings WHERE # IS NOT NULL
        GROUP BY # ORDER BY copies DESC, value LIMIT 1
    )
    SELECT '#' AS column_name, count(*) AS total_rows, count(*) FILTER (# IS NULL) AS null_rows,
           count(*) FILTER (trim(#, ' ') = '') AS blank_rows, count(DISTINCT #) AS distinct_values,
           max(length(#))::INT AS max_length, (SELECT value FROM top) AS top_value,
           coalesce((SELECT copies FROM top), 0) AS top_rows
    FROM brewery_listings
    )""",
    separator=" UNION ALL ",
)

_DEGREES_PREDICATE = (
    r"regexp_full_match(#, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(# AS DOUBLE)) <= "
)
_FIELD_RULES = {
    "latitude": _DEGREES_PREDICATE + "90",
    "longitude": _DEGREES_PREDICATE + "180",
    "phone": "regexp_full_match(#, '[0-9]{7,15}')",
    "website_url": "(# LIKE 'http://%' OR # LIKE 'https://%') AND NOT contains(#, ' ')",
    "state_province": "# = state",
    "street": "# = address_1",
}

SILVER_FIELD_CHECKS = " UNION ALL ".join(
    f"""SELECT country, '#' AS check_name, count(*) FILTER (# <> '') AS checked_rows,
               count(*) FILTER (# <> '' AND ({rule}) IS NOT TRUE) AS failed_rows
        FROM {SILVER} GROUP BY country""".replace("#", name)
    for name, rule in _FIELD_RULES.items()
)
