"""Tests for data quality checks and audits, using deliberately invalid data."""

import pytest

from tests.compare import get_final_plan, collect_sorted_rows
from tripyard.quality import audits, checks
from tripyard.quality.checks import QueryCheck
from tripyard.quality.reconciliation import reconcile


def test_each_check_type_counts_violations_and_handles_nulls(frame):
    tables = {
        "child": frame("value int", (-1,), (0,), (2,), (2,), (None,), (None,)),
        "parent": frame("id int", (0,), (0,), (None,)),
    }
    quality_checks = [
        checks.not_null("child", "value"),
        checks.non_negative("child", "value"),
        checks.positive("child", "value"),
        checks.accepted_values("child", "value", [-1, 0, 2]),
        checks.unique("child", "value"),
        checks.unique_combination("child", "value", ["value"]),
        checks.relationships("child", "value", "parent", "id"),
        QueryCheck(
            "child", "value", "total", lambda dfs: dfs["child"].groupBy().sum(), 3
        ),
        QueryCheck("child", "value", "no_single_answer", lambda dfs: dfs["parent"]),
    ]
    assert collect_sorted_rows(
        checks.run_checks(tables, quality_checks), "check_name", "observed", "passed"
    ) == [
        ("accepted_values", 0, True),
        ("no_single_answer", None, False),
        ("non_negative", 1, False),
        ("not_null", 2, False),
        ("positive", 2, False),
        ("relationships", 3, False),
        ("total", 3, True),
        ("unique", 1, False),
        ("unique_combination", 2, False),
    ]


def test_row_checks_on_same_table_share_one_scan(spark):
    row_checks = [
        checks.positive("ids", "id"),
        checks.accepted_values("ids", "id", [1]),
    ]
    assert (
        get_final_plan(checks.run_checks({"ids": spark.range(5)}, row_checks)).count(
            "Range ("
        )
        == 1
    )


def test_failing_rows_are_listed_once_per_failed_check(frame):
    df = frame("value int", (-1,), (0,), (1,), (None,))
    row_checks = [
        checks.positive("rows", "value"),
        checks.non_negative("rows", "value"),
    ]
    failing_rows = collect_sorted_rows(
        checks.find_failing_rows(df, row_checks), "value", "check_name"
    )
    assert failing_rows == [(-1, "non_negative"), (-1, "positive"), (0, "positive")]


@pytest.mark.parametrize(
    ("newest", "age", "status"),
    [
        ("2025-11-03 12:30:00", -0.5, "pass"),
        ("2025-11-02 12:00:00", 24.0, "pass"),
        ("2025-11-01 12:00:00", 48.0, "warn"),
        ("2025-11-01 11:00:00", 49.0, "error"),
        (None, None, "error"),
    ],
)
def test_freshness_counts_wall_clock_hours(frame, newest, age, status):
    report_df = audits.check_freshness(
        frame("at timestamp_ntz", (newest,)), "at", "2025-11-03 12:00:00"
    )
    assert collect_sorted_rows(report_df, "age_hours", "status") == [(age, status)]


def test_column_profile_compares_values_exactly(frame):
    df = frame("fare double, flag string", (0.0, "N"), (-0.0, "N "), (None, ""))
    expected = [("fare", "double", 3, 2, 1), ("flag", "string", 3, 3, 3)]
    assert collect_sorted_rows(audits.profile_columns(df)) == expected


def test_reconciliation_counts_duplicates_and_detects_swapped_values(frame):
    schema = "part string, a double, b double"
    matching_rows = [("same", 1.0, None), ("same", 0.0, 2.0)]
    duplicate_rows = [(None, 1.0, 1.0)] * 3
    stored_df = frame(
        schema,
        *matching_rows,
        ("moved", 1.0, None),
        *duplicate_rows,
        ("gone", None, None)
    )
    source_df = frame(
        schema,
        ("same", -0.0, 2.0),
        matching_rows[0],
        ("moved", None, 1.0),
        (None, 1.0, 1.0),
    )
    report_rows = collect_sorted_rows(
        reconcile(stored_df, source_df, ["part"], ["a", "b"])
    )
    assert [(*row[:6], row[6] == row[7]) for row in report_rows] == [
        ("gone", 1, 0, 0, 1, False, False),
        ("moved", 1, 1, 1, 1, False, False),
        ("same", 2, 2, 0, 0, True, True),
        (None, 3, 1, 0, 2, False, False),
    ]
