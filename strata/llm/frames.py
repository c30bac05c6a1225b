"""Column expressions and join helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators.keyed import lookup_join
from strata.session import materialize

# Memory limit for a broadcast table, and the estimated row size excluding string and binary data.
BROADCAST_BYTES = 96 << 20
_ROW_BYTES = 96


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_hash_key(column: str = "text") -> Column:
    """Return 128 bits of the text's SHA-256 as a compact shuffle key, treating null as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256)), 1, 16)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a wide DataFrame to a narrow lookup table of atomic types.

    The lookup table is materialized and measured first. If it fits in ``BROADCAST_BYTES``, it is
    broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled and Spark splits skewed
    partitions.
    """
    sizes = [
        F.octet_length(name)
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_size = sum((F.coalesce(size, F.lit(0)) for size in sizes), F.lit(_ROW_BYTES))
    observation = Observation()
    materialized = materialize(
        lookup_df.observe(observation, F.sum(row_size).alias("bytes")), "facts"
    )
    can_broadcast = (observation.get["bytes"] or 0) <= BROADCAST_BYTES
    return lookup_join(
        df, F.broadcast(materialized) if can_broadcast else materialized, on, how
    )
