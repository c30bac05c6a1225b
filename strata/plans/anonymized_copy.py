"""Write a copy of a table with its sensitive columns hashed."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from strata.functions.digests import PADDED_KEY_PATTERN
from strata.operators.transform import anonymize
from strata.session import session_settings
from strata.sources.layers import Layer

_REDACTION_CONFIG_KEY = "spark.sql.redaction.string.regex"


def redact_hmac_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Redact HMAC keys from the query plans that Spark writes to its event log."""
    patterns = filter(
        None, [spark.conf.get(_REDACTION_CONFIG_KEY, None), PADDED_KEY_PATTERN]
    )
    return session_settings(
        spark, {_REDACTION_CONFIG_KEY: "|".join(f"(?:{p})" for p in patterns)}
    )


def write_anonymized(
    layer: Layer, df: DataFrame, columns: Sequence[str], secret: bytes | None = None
) -> None:
    """Overwrite the layer with ``df``, hashing the given ``columns``.

    Hashing happens before the write's shuffle, so their plaintext values never reach disk.
    """
    anonymized = anonymize(df, columns, secret)
    with redact_hmac_keys(df.sparkSession):
        layer.replace(anonymized)
