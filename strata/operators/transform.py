"""What the layers do to a table: conform it, anonymise it and count it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.digests import hmac_sha256_or_null, sha256_or_null
from strata.functions.text import empty_to_null
from strata.spec import GOLD_COUNT_COLUMN, LOCATION, require_text_columns


def nullify_empty_partition_values(
    rows: DataFrame, columns: Sequence[str] = LOCATION
) -> DataFrame:
    """Empty text in partition columns as null, which is how a partitioned layer reads back."""
    text = [name for name, kind in rows.dtypes if name in columns and kind == "string"]
    return rows.withColumns({name: empty_to_null(name) for name in text})


def anonymize(
    rows: DataFrame, columns: Sequence[str], secret: bytes | None = None
) -> DataFrame:
    """Replace text columns in place by their digests: SHA-256, or HMAC-SHA-256 with a secret.

    Equal texts give equal digests, so the result can still be joined and grouped. Without a
    secret, short values such as phone numbers can be found by hashing guesses.

    Raises:
        ValueError: If a column is missing or not text, before any job has run.
    """
    require_text_columns(rows.schema, columns, "sensitive")

    def digest(text: Column) -> Column:
        return (
            sha256_or_null(text)
            if secret is None
            else hmac_sha256_or_null(text, secret)
        )

    return rows.withColumns({name: digest(F.col(name)) for name in columns})


def count_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """The number of rows of each group, as ``aggregated``. Nulls form groups."""
    return rows.groupBy(*by).agg(F.count("*").alias(GOLD_COUNT_COLUMN))


def downcast_counts(gold: DataFrame) -> DataFrame:
    """Gold with 32-bit counts, for consumers that expect them. The layer itself holds 64 bits.

    A count that does not fit is an error, also in a session whose casts would wrap around.
    """
    too_large = F.raise_error(
        f"{GOLD_COUNT_COLUMN} does not fit 32 bits: read the gold layer itself"
    )
    return gold.withColumn(
        GOLD_COUNT_COLUMN,
        F.coalesce(F.col(GOLD_COUNT_COLUMN).try_cast("int"), too_large),
    )
