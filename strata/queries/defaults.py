"""Default dates, locations and columns for the built-in jobs."""

from datetime import date, datetime

RUN_TIME = datetime(2025, 6, 1, 6, 0, 0)
RUN_DAY = RUN_TIME.date()

# Date range covered by the run logs.
FIRST_LOGGED_DAY = date(2025, 6, 2)
LAST_LOGGED_DAY = date(2025, 6, 15)

RESTORED_DAY = date(2025, 6, 12)

COUNTRY = "Norvath Union"
STATE = "Caldrith"

# Fields newly added to the feed payloads. Nested fields use dot notation.
NEW_COLUMNS = (
    "verified boolean, tags array<string>, `owner.id` bigint, `owner.name` string"
)
