"""Tests that payload validation and parsing match a strict JSON parser, using synthetic data."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.payloads import validate_payload
from strata.operators.profile import detect_schema_drift
from strata.session import create_local_df
from strata.sources.bronze import pages_of_bodies, parse_records
from strata.spec import LISTINGS
from tests.support import bag

EXPECTED_STATUSES = {
    "[]": "empty",
    " \n[\t]\r\n": "empty",
    "[{}]": "ok",
    '[\n  {"id": "1", "id": 2},\n  {"_seal": 1, "_misfit": {"a": [1, null]}}\n]': "ok",
    '[{"id": "1"}, 5]': "bad_element",
    '[{"id": "1"}, null]': "bad_element",
    '[""]': "bad_element",
    '["{}"]': "bad_element",
    '[[{"id": "1"}]]': "bad_element",
    None: "not_array",
    "": "not_array",
    "null": "not_array",
    '"[]"': "not_array",
    '{"id": "1"}': "not_array",
    '{"id": "1"}\n{"id": "2"}': "not_array",
    '[{"id": "1"}, {"id"': "not_array",
    '[{"id": "1"},]': "not_array",
    '[{"id": "1"}] trailing': "not_array",
    "[][]": "not_array",
    "[],[]": "not_array",
    '[],[{"_seal":"0"}]]}': "not_array",
    '[]],"parts":[[]': "not_array",
    '[]],"other":[[]': "not_array",
    "[{'id': '1'}]": "not_array",
    '[{"x": NaN}]': "not_array",
    '[{"x": 01.5}]': "not_array",
    '[{"x": "raw\ttab"}]': "not_array",
    "\ufeff[]": "not_array",
    "<html></html>": "not_array",
}


def make_payloads_df(spark, bodies):
    return create_local_df(
        spark, [("feed", body) for body in bodies], "table_name string, body string"
    )


def run_payload_checks(spark, bodies, schema=None) -> dict:
    rows = (
        make_payloads_df(spark, bodies)
        .select("body", validate_payload(F.col("body"), schema))
        .collect()
    )
    return {body: tuple(check) for body, check in rows}


def check_payload_strictly(body: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        value = None
    if not isinstance(value, list):
        return "not_array", None
    if not all(isinstance(element, dict) for element in value):
        return "bad_element", None
    return "ok" if value else "empty", len(value)


def test_validate_payload_returns_expected_status(spark):
    assert {
        body: check[0]
        for body, check in run_payload_checks(spark, EXPECTED_STATUSES).items()
    } == EXPECTED_STATUSES


def test_parse_records_skips_invalid_payloads(spark):
    assert parse_records(make_payloads_df(spark, EXPECTED_STATUSES)).count() == 3


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text('a"\\],:{é'),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text('a"'), inner, max_size=2),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["id", "name", "Name", "x"]), JSON_VALUES, max_size=3
)


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(JSON_OBJECTS | JSON_VALUES, max_size=3)
    | st.lists(JSON_OBJECTS, max_size=3)
)
def test_validation_matches_python_json_on_fuzzed_payloads(spark, elements):
    text = json.dumps(elements)
    replacements = ("", "]", '"')
    mutations = {
        text[:i] + char + text[i + 1 :]
        for i in range(len(text))
        for char in replacements
    }
    expected = {body: check_payload_strictly(body) for body in {text, *mutations}}
    assert run_payload_checks(spark, expected) == expected
    assert parse_records(make_payloads_df(spark, expected)).count() == sum(
        n or 0 for _, n in expected.values()
    )


def test_values_must_match_column_types(spark):
    schema = StructType.fromDDL("n int, text string")
    bodies = ['[{"n": 1, "text": [1]}, {"n": null}]', '[{"n": 1}, {"n": "many"}]']
    assert list(run_payload_checks(spark, bodies, schema).values()) == [
        ("ok", 2),
        ("bad_element", None),
    ]


@pytest.mark.parametrize("through_lake", [False, True])
def test_parsed_values_preserve_source_text(spark, lake, through_lake):
    payloads_df = make_payloads_df(
        spark,
        [
            r"""[{"id": 7, "name": "Caf\u00e9 \ud83c\udf7a",
                  "longitude": -1.50, "latitude" : 0.0005,
                  "phone": 12345678901234567890.125, "city": true, "street": {"no":1.10},
                  "address_2": [0.0005, 1.50], "address_3": ["555", "556"], "state": -0,
                  "address_1": "note\": 1.50, more", "postal_code": 1E+3, "Country": "x"}]"""
        ],
    )
    df = parse_records(payloads_df).drop("table_name")
    if through_lake:
        lake.bronze.replace(pages_of_bodies(payloads_df))
        df = lake.bronze.records(LISTINGS.schema).drop("table_name")
    assert {
        name: value for name, value in df.first().asDict().items() if value is not None
    } == {
        "id": "7",
        "name": "Café 🍺",
        "longitude": "-1.50",
        "latitude": "0.0005",
        "phone": "12345678901234567890.125",
        "city": "true",
        "street": '{"no":1.10}',
        "address_1": 'note": 1.50, more',
        "postal_code": "1E+3",
        "address_2": "[0.0005, 1.50]",
        "address_3": '["555", "556"]',
        "state": "-0",
    }


@pytest.mark.parametrize("deep_one", [None, 0, 50, 77])
def test_splitting_payload_into_lines_preserves_all_records(spark, deep_one):
    records = [
        {"id": str(n), "name": '\\"},{' * n, "x": [{"y": {}}]} for n in range(120)
    ]
    records[3]["name"] = "\\" * 200_000
    if deep_one is not None:
        records[deep_one]["x"] = json.loads('{"a":' * 40 + "1" + "}" * 40)
    df = parse_records(make_payloads_df(spark, [json.dumps(records, indent=1)]))
    assert bag(df, "id", "name") == Counter((row["id"], row["name"]) for row in records)


def test_schema_drift_distinguishes_types_and_uses_last_duplicate_key(spark):
    bodies = [
        '[{"id": 1, "id": "1", "a": "{}", "b": {"id": 1}}, {"a": [], "b": null, "ID": false}]'
    ]
    drift = detect_schema_drift(make_payloads_df(spark, [*bodies, "[1]"]), ["id"])
    assert bag(drift, "json_key", "json_type", "drifted") == Counter(
        [
            ("id", "string", False),
            ("id", "missing", True),
            ("ID", "boolean", True),
            ("a", "string", True),
            ("a", "array", True),
            ("b", "object", True),
            ("b", "null", True),
        ]
    )


def test_schema_drift_preserves_quotes_and_spaces_in_keys(spark):
    body = r'[{"a\" b": "\\", " c\\": "\"", "d\u0022 ": " ", "": 1}]'
    drift = detect_schema_drift(make_payloads_df(spark, [body]), [""])
    assert {key for (key,) in bag(drift, "json_key")} == json.loads(body)[0].keys()
