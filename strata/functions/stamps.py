"""Run timestamps (stamps): the start time that a stage records, as a string, when it succeeds.

Timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches exactly yyyy-MM-dd HH:mm:ss. The cast checks that the date and time are valid.
_STAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_BLANK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\z"


def stamp_column(stage: str) -> str:
    """Return the name of the run state column that holds a stage's timestamp."""
    return f"health_check_{stage}"


def datetime_to_stamp(start_time: datetime) -> str:
    """Format ``start_time`` as a run timestamp."""
    return start_time.strftime("%Y-%m-%d %H:%M:%S")


def format_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as a run timestamp, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def parse_stamp(stamp: Column) -> Column:
    """Parse a run timestamp as ``timestamp_ntz``; return null if invalid."""
    return F.when(stamp.rlike(_STAMP_PATTERN), stamp.try_cast("timestamp_ntz"))


def _never_ran(stamp: Column) -> Column:
    return stamp.isNull() | stamp.rlike(_BLANK_PATTERN)


def is_due(stamp: Column, run_day: date) -> Column:
    """Return whether a stage has yet to run on ``run_day``; null if its timestamp is malformed."""
    return _never_ran(stamp) | (parse_stamp(stamp).cast("date") < F.lit(run_day))


def due_reason(stamp: Column, run_day: date) -> Column:
    """Return why a stage is or is not due: never, earlier, today, future or malformed."""
    days_ago = F.datediff(F.lit(run_day), parse_stamp(stamp).cast("date"))
    return (
        F.when(_never_ran(stamp), "never")
        .when(days_ago > 0, "earlier")
        .when(days_ago == 0, "today")
        .when(days_ago < 0, "future")
        .otherwise("malformed")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
