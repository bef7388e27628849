"""Tests for trip analytics behaviour that an exact comparison with reference SQL cannot cover."""

from collections import Counter
from datetime import date

import pytest

from tests.compare import connect_duckdb, get_final_plan, collect_sorted_rows
from tests.settings import session_settings
from tripyard.analytics import queries, sql, trips
from tripyard.schemas import YELLOW, ZONES_SCHEMA
from tripyard.sources.dataset import read_trips


def test_preview_returns_ten_source_rows(spark, any_dir):
    preview = Counter(collect_sorted_rows(queries.trip_preview(spark, any_dir)))
    assert preview.total() == 10
    assert preview <= Counter(collect_sorted_rows(read_trips(spark, any_dir, YELLOW)))


def test_approx_distinct_bases_is_close_to_exact_counts(spark, any_dir):
    exact_rows = sorted(
        connect_duckdb(any_dir).sql(sql.EXACT_DISTINCT_BASES).fetchall()
    )
    approx_rows = collect_sorted_rows(queries.approx_distinct_bases(spark, any_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_trip_summary_rounds_half_up_and_prefers_named_zone(frame):
    long_trip = {
        YELLOW.pickup: "2025-11-15 00:00:00.9",
        YELLOW.dropoff: "2025-11-15 01:09:00.1",
    }
    trips_df = frame(
        YELLOW.schema, long_trip, {"pulocationid": 2}, *[{"pulocationid": 1}] * 2
    )
    zones_df = frame(
        ZONES_SCHEMA,
        (1, None, "A", None),
        (2, None, "B", None),
        (3, None, "Unused", None),
    )
    assert collect_sorted_rows(
        trips.summarize_trips(trips_df, YELLOW, zones_df, date(2025, 11, 15))
    ) == [(4, 1, 1.2, "B", 1)]


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(queries.top_pickup_zone_of_day(spark, data_dir))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)" in plan
    assert (
        "<lpep_pickup_datetime:timestamp_ntz,pulocationid:bigint,total_amount:double>"
        in plan
    )
