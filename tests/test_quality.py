"""Tests for the empty-table, duplicate-key and null-key checks and their failure precedence."""

import pytest

from strata.operators.quality import QualityError, quality_report
from strata.session import create_local_df


def build_quality_report(spark, ids):
    return quality_report(
        create_local_df(spark, [(value,) for value in ids], "id string"), ["id"]
    )


@pytest.mark.parametrize(
    "ids, figures, message",
    [
        (["a", "b", "c"], (3, 0, 0, "pass"), None),
        (["", "a", "A", "a "], (4, 0, 0, "pass"), None),
        (["a", "a", "b", "b", "b"], (5, 2, 0, "duplicate"), "repeated keys: 2"),
        (["a", None], (2, 0, 1, "null"), "null key: 1"),
        (["a", None, None], (3, 1, 2, "duplicate"), "repeated keys: 1"),
        (["a", "a", None], (3, 1, 1, "duplicate"), "repeated keys: 1"),
        ([], (0, 0, 0, "empty"), "empty"),
    ],
)
def test_quality_report_metrics_verdict_and_error(spark, ids, figures, message):
    report = build_quality_report(spark, ids)
    assert tuple(report.to_frame(spark).first()) == figures
    if message is None:
        report.check()
    else:
        with pytest.raises(QualityError, match=message) as exc_info:
            report.check()
        assert exc_info.value.report == report


def test_sample_contains_top_twenty_duplicate_keys(spark):
    report = build_quality_report(
        spark, [f"key{count}" for count in range(31) for _ in range(count)]
    )
    assert report.duplicate_keys == 29
    assert [tuple(row) for row in report.sample] == [
        (f"key{n}", n) for n in range(30, 10, -1)
    ]


def test_composite_key_is_null_if_any_column_is_null(spark):
    df = create_local_df(spark, [(1, 1), (1, 2), (1, None), (None, 1)], "a int, b int")
    assert tuple(quality_report(df, ["a", "b"]).to_frame(spark).first()) == (
        4,
        0,
        2,
        "null",
    )
