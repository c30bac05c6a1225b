"""DuckDB SQL reference queries for the jobs in ``strata.queries.anonymized``."""

from strata.queries.anonymized import ALL_SENSITIVE_COLUMNS, EXAMPLE_SECRET
from strata.queries.shared_sql import BRONZE, SILVER, digests, expand_template
from strata.spec import LISTING_COLUMNS

SILVER_ANONYMIZED_PUBLISH = f"SELECT {digests()} FROM {BRONZE}"

ANONYMIZE_ALL_SENSITIVE = f"SELECT {digests(ALL_SENSITIVE_COLUMNS)} FROM {SILVER}"

_INNER_KEY, _OUTER_KEY = (
    bytes(byte ^ pad for byte in EXAMPLE_SECRET.ljust(64, b"\0")).hex()
    for pad in (0x36, 0x5C)
)
_HMAC = (
    f"sha256(unhex('{_OUTER_KEY}') || "
    f"unhex(sha256(unhex('{_INNER_KEY}') || encode(nullif(#, ''))))) AS #"
)

ANONYMIZE_WITH_SECRET = (
    f"SELECT * REPLACE ({expand_template(_HMAC, ('name', 'phone'))}) FROM {SILVER}"
)

_LEAKS = " UNION ALL ".join(
    f"""SELECT '{sensitive_col}' AS hidden_column, '{plaintext_col}' AS clear_column, count(*) AS checked_rows,
               count(*) FILTER (contains({plaintext_col}, {sensitive_col})) AS leaking_rows
        FROM reduced WHERE length({sensitive_col}) >= 7"""
    for sensitive_col in ("name", "phone")
    for plaintext_col in LISTING_COLUMNS
    if plaintext_col not in ("name", "phone")
)

ANONYMIZED_LEAK_AUDIT = f"""
WITH reduced AS MATERIALIZED (
    SELECT {expand_template("lower(regexp_replace(#, '[^A-Za-z0-9]', '', 'g')) AS #")} FROM brewery_listings
)
{_LEAKS}
"""

ANONYMIZED_GUESS_AUDIT = expand_template(
    """
    SELECT '#' AS hidden_column, count(DISTINCT #) AS digests,
           count(DISTINCT #) FILTER (guessed) AS guessed_digests, count(*) AS hidden_rows,
           count(*) FILTER (guessed) AS guessed_rows, guessed_rows / hidden_rows AS guessed_share
    FROM (SELECT #, # IN (SELECT # FROM listing_history) AS guessed FROM brewery_listings)
    WHERE # <> '' HAVING count(*) > 0
    """,
    ("name", "phone"),
    " UNION ALL ",
)

ANONYMIZED_GROUP_SIZES = f"""
WITH sizes AS (
    SELECT country, count(*) AS size,
           CASE WHEN grouping(city) = 1 THEN 'type' WHEN grouping(postal_code) = 1 THEN 'city'
                WHEN grouping(address_1) = 1 THEN 'postal_code' ELSE 'address' END AS known_columns
    FROM {SILVER} GROUP BY country, state, brewery_type, ROLLUP (city, postal_code, address_1)
)
SELECT known_columns, country, count(*) AS group_count, count(*) FILTER (size = 1) AS unique_rows,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS exposed_rows,
       sum(size)::BIGINT AS total_rows
FROM sizes GROUP BY known_columns, country
"""

ANONYMIZED_SHARED_PHONES = f"""
SELECT phone AS phone_digest, count(DISTINCT id) AS listings,
       count(DISTINCT name) AS distinct_names, count(DISTINCT (country, state)) AS locations
FROM (SELECT {digests()} FROM {SILVER})
WHERE phone IS NOT NULL GROUP BY phone HAVING listings > 1
"""
