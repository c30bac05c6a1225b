"""Test anonymization against standard library digests. All data and secrets are synthetic."""

import hashlib
import hmac

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.privacy import audit_dictionary_attack
from strata.operators.transform import anonymize
from strata.plans.anonymized_copy import redact_hmac_keys, write_anonymized
from strata.session import create_local_df
from tests.support import bag, listings, local, get_physical_plan


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text(), max_size=30),
    st.none() | st.binary(min_size=1) | st.binary(min_size=63, max_size=66),
)
def test_digests_match_hashlib_and_hmac(spark, texts, secret):
    def compute_digest(text):
        if secret is None:
            return hashlib.sha256(text.encode()).hexdigest()
        return hmac.new(secret, text.encode(), "sha256").hexdigest()

    texts = [*texts, None, "", " ", "0", "Café 🍺"]
    df = create_local_df(
        spark, [(text, text) for text in texts], "hidden string, clear string"
    )
    actual = [tuple(row) for row in anonymize(df, ["hidden"], secret).collect()]
    assert actual == [(compute_digest(text) if text else None, text) for text in texts]


@pytest.mark.parametrize("column", ["absent", "Name", "number"])
def test_rejects_missing_or_non_string_column_before_writing(spark, lake, column):
    df = listings(spark, {"id": "1"}).selectExpr("*", "1 AS number")
    with pytest.raises(ValueError, match=column):
        write_anonymized(lake.silver_anom, df, ["phone", column])
    assert not lake.silver_anom.exists()


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        anonymize(listings(spark), ["name"], b"")


def test_output_files_contain_no_sensitive_plaintext_or_secret(spark, lake):
    df = listings(
        spark, {"id": "visible-id", "name": "Hidden Ales", "phone": "5550100001"}
    )
    write_anonymized(lake.silver_anom, df, ["name", "phone"], b"not-a-real-key")
    contents = b"".join(
        f.read_bytes() for f in local(lake.root).rglob("*") if f.is_file()
    )
    assert b"visible-id" in contents
    assert not any(
        text in contents for text in (b"Hidden Ales", b"5550100001", b"not-a-real-key")
    )


def test_hmac_keys_are_redacted_from_query_plans(spark):
    inner_key_hex = bytes(byte ^ 0x36 for byte in b"not-a-real-key").hex().upper()
    df = spark.range(1).selectExpr("string(id) AS name")
    execution = anonymize(df, ["name"], b"not-a-real-key")._jdf.queryExecution()
    assert inner_key_hex in execution.toString()
    with redact_hmac_keys(spark):
        assert inner_key_hex not in execution.toString()


def test_hashing_runs_without_python_workers(spark):
    df = spark.range(1).selectExpr("string(id) AS name")
    assert "Python" not in get_physical_plan(
        anonymize(anonymize(df, ["name"]), ["name"], b"key")
    )


@pytest.mark.parametrize("secret, guessed_rows", [(None, 2), (b"not-a-real-key", 0)])
def test_dictionary_attack_matches_only_unkeyed_digests(spark, secret, guessed_rows):
    df = listings(
        spark, *({"phone": phone} for phone in ("5550101", "5550101", "5550102", ""))
    )
    dictionary_df = listings(spark, {"phone": "5550101"}, {"phone": "5550109"}, {})
    audit_df = audit_dictionary_attack(
        anonymize(df, ["phone"], secret), dictionary_df, ["phone"]
    )
    assert bag(audit_df, "digests", "hidden_rows", "guessed_rows") == {
        (2, 3, guessed_rows): 1
    }
