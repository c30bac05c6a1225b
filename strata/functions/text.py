"""Column expressions for text normalisation.

Patterns use Java's predefined character classes. Bracketed unions and negations are equivalent,
but run several times slower when used concurrently on many cores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return F.nullif(text, F.lit(""))


def trim_and_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020) and apply Unicode lowercasing."""
    return F.lower(F.trim(text))


def ascii_alphanumerics(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, lowercased."""
    return F.lower(F.regexp_replace(text, r"\P{Alnum}+", ""))


def alphanumerics(text: Column | str) -> Column:
    """Keep only Unicode letters and digits, lowercased."""
    return F.regexp_replace(F.lower(text), r"(?U)\P{Alnum}+", "")


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens; null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)\p{Alnum}+"), 0
    )


def normalize_phone(phone: Column | str) -> Column:
    """Extract a phone number's digits; null for placeholders (under seven digits, or all zeros)."""
    digits = F.regexp_replace(phone, r"\D+", "")
    return F.regexp_substr(digits, F.lit(r"^(?!0+$)\d{7,}"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
