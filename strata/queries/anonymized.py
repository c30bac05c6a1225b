"""Jobs that publish anonymized copies and audit their re-identification risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators import privacy
from strata.operators.transform import anonymize, nullify_empty_partition_values
from strata.plans.anonymized_copy import write_anonymized
from strata.plans.table_run import publish_anonymized
from strata.queries.defaults import RUN_TIME
from strata.sources.bronze import pages_of_bodies
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.spec import LISTINGS

# All columns that can identify an individual business.
ALL_SENSITIVE_COLUMNS = (
    "name",
    "address_1",
    "address_2",
    "address_3",
    "postal_code",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "street",
)

# Placeholder for demos only. Pass a real secret from your secret store.
EXAMPLE_SECRET = b"example-only"

# Column sets an attacker may know in addition to the country, from least to most specific.
QUASI_IDENTIFIERS = {
    "type": ("state", "brewery_type"),
    "city": ("state", "brewery_type", "city"),
    "postal_code": ("state", "brewery_type", "city", "postal_code"),
    "address": ("state", "brewery_type", "city", "postal_code", "address_1"),
}


def silver_anonymized_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish an anonymized copy of the bronze snapshot with name and phone as SHA-256 digests.

    The copy is stored separately from silver, so developers can be granted access to it alone.
    Hashing is deterministic, and null or empty strings are not hashed. Registers the table, records
    the run timestamp and returns the data read back from storage.
    """
    lake = Lake.scratch(spark)
    bodies_df = read_table(spark, data_dir, "bronze_objects")
    lake.bronze.replace(pages_of_bodies(bodies_df), strict=False)
    publish_anonymized(lake, run_time)
    return lake.silver_anom.read()


def anonymize_all_sensitive(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ALL_SENSITIVE_COLUMNS
) -> DataFrame:
    """Publish a copy of silver with each of ``columns`` hashed using SHA-256.

    An address or website identifies a business as reliably as its name. Missing or non-string
    columns are rejected before anything is written. Returns the data read back from storage.
    """
    anonymized_layer = Lake.scratch(spark).silver_anom
    write_anonymized(
        anonymized_layer, read_table(spark, data_dir, "brewery_listings"), columns
    )
    return anonymized_layer.read()


def anonymize_with_secret(
    spark: SparkSession, data_dir: str, secret: bytes = EXAMPLE_SECRET
) -> DataFrame:
    """Publish a copy of silver with keyed hashes to prevent dictionary attacks.

    Name and phone are hashed with HMAC-SHA-256, so copies made with the same secret can still be
    joined. The secret is never written to disk. Returns the data read back from storage.
    """
    anonymized_layer = Lake.scratch(spark).silver_anom
    listings_df = read_table(spark, data_dir, "brewery_listings")
    write_anonymized(anonymized_layer, listings_df, LISTINGS.sensitive, secret)
    return anonymized_layer.read()


def anonymized_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose name or phone leaks through a plaintext column.

    URLs can contain names, and address notes can contain phone numbers. Returns one row per pair of
    sensitive and plaintext columns. Matching is case-insensitive and uses only ASCII alphanumeric
    characters; sensitive values with fewer than seven of them are skipped.
    """
    return privacy.audit_leaks(
        read_table(spark, data_dir, "brewery_listings"), LISTINGS.sensitive
    )


def anonymized_guess_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name and phone digests recoverable by a dictionary attack using archived values.

    A high recovery rate means the copy should be published with a secret. Returns one row per
    sensitive column, with total and recovered counts of digests and rows.
    """
    anonymized_df = anonymize(
        read_table(spark, data_dir, "brewery_listings"), LISTINGS.sensitive
    )
    dictionary_df = read_table(spark, data_dir, "listing_history")
    return privacy.audit_dictionary_attack(
        anonymized_df, dictionary_df, LISTINGS.sensitive
    )


def anonymized_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the k-anonymity of the plaintext columns per country.

    Returns one row per country and column set in ``QUASI_IDENTIFIERS``. A listing counts as unique
    if its equivalence class has one row, and as exposed if it has fewer than five.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    return privacy.measure_k_anonymity(listings_df, QUASI_IDENTIFIERS, "country")


def anonymized_shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone digests shared by multiple listings, which suggest branches or placeholder numbers.

    No plaintext names or phones are needed. Returns one row per digest with two or more ids, with
    distinct counts of ids, name digests and locations.
    """
    listings_df = nullify_empty_partition_values(
        read_table(spark, data_dir, "brewery_listings")
    )
    return privacy.find_shared_phones(anonymize(listings_df, LISTINGS.sensitive))
