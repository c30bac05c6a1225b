"""Disclosure risk audits and analytics for anonymized tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import ascii_alphanumerics
from strata.operators.transform import anonymize
from strata.spec import LOCATION


def audit_leaks(
    df: DataFrame, sensitive_columns: Sequence[str], min_length: int = 7
) -> DataFrame:
    """Count the rows where a sensitive value appears in a plaintext column, per column pair.

    Case and punctuation are ignored. Sensitive values shorter than ``min_length`` are skipped
    because they are prone to false positives.
    """
    plaintext_columns = [name for name in df.columns if name not in sensitive_columns]

    def normalize(name: str) -> Column:
        return F.when(F.octet_length(name) >= min_length, ascii_alphanumerics(name))

    def count_leaks(sensitive_column: str, plaintext_column: str) -> Column:
        is_checked = F.octet_length(sensitive_column) >= min_length
        is_leaked = F.col(plaintext_column).contains(F.col(sensitive_column))
        return F.struct(
            F.lit(sensitive_column).alias("hidden_column"),
            F.lit(plaintext_column).alias("clear_column"),
            F.count_if(is_checked).alias("checked_rows"),
            F.count_if(is_checked & is_leaked).alias("leaking_rows"),
        )

    findings = F.array(
        *[count_leaks(*pair) for pair in product(sensitive_columns, plaintext_columns)]
    )
    return (
        df.withColumns({name: normalize(name) for name in df.columns})
        .agg(findings.alias("findings"))
        .select(F.inline("findings"))
    )


def audit_dictionary_attack(
    anonymized: DataFrame, guesses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the digests in each sensitive column recoverable by hashing the plaintext ``guesses``.

    Both inputs are unioned and aggregated by digest, so a frequent placeholder value shuffles only
    one row per task. HMAC digests never match because the attacker lacks the secret. The result
    contains no plaintext values.
    """

    def unpivot_digests(df: DataFrame, is_guess: bool) -> DataFrame:
        digests = df.unpivot([], list(columns), "hidden_column", "digest")
        return digests.withColumn("is_guess", F.lit(is_guess))

    is_target_digest = ~F.col("is_guess") & F.isnotnull("digest")
    return (
        unpivot_digests(anonymized, False)
        .union(unpivot_digests(anonymize(guesses, columns), True))
        .groupBy("hidden_column", "digest")
        .agg(
            F.count_if(is_target_digest).alias("holders"),
            F.bool_or("is_guess").alias("guessed"),
        )
        .filter(F.col("holders") > 0)
        .groupBy("hidden_column")
        .agg(
            F.count("*").alias("digests"),
            F.count_if("guessed").alias("guessed_digests"),
            F.sum("holders").alias("hidden_rows"),
            F.sum(F.when(F.col("guessed"), F.col("holders")).otherwise(0)).alias(
                "guessed_rows"
            ),
        )
        .withColumn("guessed_share", F.col("guessed_rows") / F.col("hidden_rows"))
    )


def measure_k_anonymity(
    df: DataFrame,
    quasi_identifiers: Mapping[str, Sequence[str]],
    group_by: str,
    k: int = 5,
) -> DataFrame:
    """Count the rows that are unique, and those in equivalence classes smaller than ``k``.

    ``quasi_identifiers`` maps labels to sets of string columns. The result has one row per set
    and value of ``group_by``.
    """
    equivalence_classes = [
        F.struct(F.lit(label).alias("known_columns"), F.array(*columns).alias("group"))
        for label, columns in quasi_identifiers.items()
    ]
    class_size = F.col("count")
    return (
        df.select(group_by, F.inline(F.array(*equivalence_classes)))
        .groupBy("known_columns", group_by, "group")
        .count()
        .groupBy("known_columns", group_by)
        .agg(
            F.count("*").alias("group_count"),
            F.count_if(class_size == 1).alias("unique_rows"),
            F.sum(F.when(class_size < k, class_size).otherwise(0)).alias(
                "exposed_rows"
            ),
            F.sum(class_size).alias("total_rows"),
        )
    )


def find_shared_phones(anonymized: DataFrame) -> DataFrame:
    """Return the phone digests shared by two or more ids in anonymized listings."""
    return (
        anonymized.groupBy(F.col("phone").alias("phone_digest"))
        .agg(
            F.count_distinct("id").alias("listings"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct(F.struct(*LOCATION)).alias("locations"),
        )
        .filter(F.isnotnull("phone_digest") & (F.col("listings") > 1))
    )
