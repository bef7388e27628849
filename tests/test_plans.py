"""Tests for the writes, validation and incremental behavior of the multi-step pipelines."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    list_data_files,
    get_final_plan,
    collect_sorted_rows,
    get_scan_metric,
)
from tripyard.ingest.file_load import load_files_with_schema_drift
from tripyard.plans.extracts import landing, merges, refresh
from tripyard.plans.extracts.queries import load_content_reconciliation
from tripyard.plans.extracts.sql import FIRST_AND_LAST_EXTRACT_DIFFERENCES
from tripyard.plans.star_schema import build, models, queries, staging
from tripyard.plans.star_schema.build import Sources
from tripyard.quality.schema_guard import SchemaMismatchError
from tripyard.schemas import (
    FOR_HIRE,
    GREEN,
    LANDED_TRIPS_SCHEMA,
    PAYMENT_TYPES_SCHEMA,
    YELLOW,
    ZONES_SCHEMA,
)
from tripyard.sources.monthly import MonthlyFiles


def make_trip(service, pickup, dropoff="2019-03-01", **overrides):
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 1,
        "fare_amount": 10.55,
    }
    return {service.pickup: pickup, service.dropoff: dropoff, **defaults, **overrides}


@pytest.fixture
def sources(frame):
    pickup_time = "2019-01-05 09:30:15"
    return Sources(
        yellow=frame(
            YELLOW.schema,
            make_trip(YELLOW, pickup_time, "2019-01-05 09:45:00"),
            make_trip(YELLOW, pickup_time, "2019-01-05 09:50:00", fare_amount=99.0),
            make_trip(YELLOW, "2019-01-06", pulocationid=999),
            make_trip(YELLOW, "2019-01-07", vendorid=None),
            make_trip(YELLOW, "2019-02-01"),
        ),
        green=frame(GREEN.schema, make_trip(GREEN, pickup_time, payment_type=9)),
        for_hire=frame(FOR_HIRE.schema),
        zones=frame(ZONES_SCHEMA, (1, "Isle", "Unknown Zone", None)),
        payment_types=frame(PAYMENT_TYPES_SCHEMA, (0, "Not stated")),
    )


def test_builds_star_schema_from_synthetic_trips(sources, database, caplog):
    tables = build.build_star_schema(sources, database)

    columns = ("service_type", "revenue_month", "revenue_monthly_fare")
    revenue_rows = collect_sorted_rows(tables["monthly_revenue"], *columns)
    assert revenue_rows == [
        ("Green", date(2019, 1, 1), Decimal("10.55")),
        ("Yellow", date(2019, 1, 1), Decimal("21.10")),
        ("Yellow", date(2019, 2, 1), Decimal("10.55")),
    ]
    fact_rows = collect_sorted_rows(
        tables["fct_trips"], "trip_duration_minutes", "payment_type_description"
    )
    assert (fact_rows[0], fact_rows[-1][1]) == ((15, "Not stated"), "Unknown")
    failed_checks_df = tables["data_tests"].filter("NOT passed")
    assert collect_sorted_rows(
        failed_checks_df, "column_name", "check_name", "observed"
    ) == [
        ("pickup_location_id", "relationships", 1),
        ("revenue_monthly_total_amount", "not_null", 3),
        ("total_amount", "not_null", 4),
        ("total_amount", "not_null", 4),
    ]
    assert "fct_trips.pickup_location_id fails relationships" in caplog.text


def test_rebuild_merges_incrementally_and_dev_target_is_isolated(
    sources, database, frame
):
    build.build_models(sources, database)
    initial_files = list_data_files(build.fact_table(database))

    late_and_new_df = frame(
        GREEN.schema, make_trip(GREEN, "2019-01-20"), make_trip(GREEN, "2019-04-01")
    )
    sources = replace(sources, green=sources.green.union(late_and_new_df))
    dev_tables = build.build_models(*build.select_target(sources, database, "dev"))
    assert dev_tables["fct_trips"].count() == 4
    assert list_data_files(build.fact_table(database)) == initial_files

    assert build.build_models(sources, database)["fct_trips"].count() == 5
    assert initial_files < list_data_files(build.fact_table(database))
    assert (
        build.build_models(sources, database, full_refresh=True)["fct_trips"].count()
        == 6
    )


def test_summaries_scan_only_recent_partitions_after_missed_run(
    sources, database, monkeypatch
):
    trip_df = build.build_models(sources, database)["fct_trips"].limit(1)
    for pickup in ("2019-02-20", "2019-04-01"):
        overrides = {
            "pickup_datetime": F.expr(f"timestamp_ntz'{pickup}'"),
            "vendor_id": F.expr("4L"),
        }
        fact_df = build.store_fact(trip_df.withColumns(overrides), database)

    summarize, input_dfs = models.monthly_revenue, []
    monkeypatch.setattr(
        models, "monthly_revenue", lambda df: input_dfs.append(df) or summarize(df)
    )
    revenue_df, vendors_df = build.store_summaries(database)
    assert collect_sorted_rows(revenue_df) == collect_sorted_rows(summarize(fact_df))
    assert collect_sorted_rows(vendors_df, "vendor_id") == [(1,), (4,)]
    assert [get_scan_metric(df, "numPartitions") for df in input_dfs] == [2]


def test_builds_valid_fact_from_files_with_schema_drift(sources, database, tmp_path):
    drifted_columns = {
        "vendorid": F.col("vendorid").cast("int"),
        "passenger_count": F.lit(3.0),
        "trip_type": F.lit("junk"),
        "payment_type": F.lit("2.0"),
        GREEN.pickup: F.lit("2019-02-05 10:00:00.75"),
    }
    sources.green.write.parquet(f"{tmp_path}/green_tripdata_2019-01.parquet")
    sources.green.withColumns(drifted_columns).write.parquet(
        f"{tmp_path}/green_tripdata_2019-02.parquet"
    )
    green_df = load_files_with_schema_drift(
        [f"{tmp_path}/*.parquet"], database.table("green")
    )

    fact_df = build.build_models(replace(sources, green=green_df), database)[
        "fct_trips"
    ]
    columns = ("passenger_count", "trip_type", "payment_type")
    green_rows = collect_sorted_rows(fact_df.filter("service_type = 'Green'"), *columns)
    assert green_rows == [(3, None, 2), (None, None, 9)]
    with pytest.raises(Exception, match="payment_type is no bigint: junk"):
        staging.stage_yellow(
            sources.yellow.withColumn("payment_type", F.lit("junk"))
        ).collect()


def test_fact_schema_mismatch_raises_before_write(spark, database, awkward_dir):
    valid_df = queries.compute_trip_fact(spark, awkward_dir)
    build.store_fact(valid_df.select(*reversed(valid_df.columns)), database)
    initial_files = list_data_files(build.fact_table(database))

    drifted_df = valid_df.withColumnRenamed("extra", "fee").withColumn(
        "mta_tax", F.lit(0.5)
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        build.store_fact(drifted_df, database, full_refresh=True)
    assert exc_info.value.problems == [
        ("extra", "missing", "decimal(18,3)", None),
        ("mta_tax", "wrong_type", "decimal(18,3)", "double"),
        ("fee", "unexpected", None, "decimal(18,3)"),
    ]
    assert list_data_files(build.fact_table(database)) == initial_files


def test_fact_plan_has_one_shuffle_and_no_python_udfs(spark, awkward_dir):
    plan = get_final_plan(queries.compute_trip_fact(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert "Python" not in plan


@pytest.fixture
def files(frame, tmp_path):
    files = MonthlyFiles(str(tmp_path), "parquet")
    for service, month in [(YELLOW, 1), (GREEN, 1), (YELLOW, 2)]:
        trips_df = frame(
            service.schema, make_trip(service, f"2019-0{month}-10", payment_type=1)
        )
        output_df = trips_df.drop("payment_type") if month == 2 else trips_df
        output_df.write.parquet(files.path(service, date(2019, month, 1)))
    return files


def test_landing_appends_each_run_with_its_extraction_timestamp(files, database):
    assert (
        landing.land_months(files, database, date(2030, 1, 1), date(2030, 2, 1))
        .read()
        .isEmpty()
    )
    landing.land_months(
        files, database, date(2019, 1, 15), date(2019, 2, 1), [YELLOW, GREEN]
    )
    table = landing.land_months(files, database, date(2019, 2, 1), date(2019, 5, 1))

    landed_rows = collect_sorted_rows(
        table.read(), "extracted_at", "taxi_type", "payment_type"
    )
    expected = [("green", 1), ("yellow", 1), ("yellow", None), ("yellow", None)]
    assert [row[1:] for row in landed_rows] == expected
    assert landed_rows[0][0] == landed_rows[2][0] < landed_rows[3][0]


def test_repeated_refresh_changes_only_landing_table(files, database, frame):
    lookup_df = frame(PAYMENT_TYPES_SCHEMA, (1, "Card"))

    def run_refresh(start, **options):
        report_df = refresh.refresh_date_range(
            files,
            lookup_df,
            database,
            start,
            date(2019, 3, 1),
            [YELLOW, GREEN],
            **options,
        )
        return landing.landing_table(database).read().count(), collect_sorted_rows(
            report_df
        )

    january_row = (date(2019, 1, 10), "green", 1, "Card", 1, 10.55)
    february_row = (date(2019, 2, 10), "yellow", None, None, 1, 10.55)
    assert run_refresh(date(2019, 1, 1)) == (3, [january_row, february_row])
    assert run_refresh(date(2019, 2, 1)) == (4, [january_row, february_row])
    assert run_refresh(date(2019, 2, 1), full_refresh=True) == (1, [february_row])


def test_landing_checks_run_incrementally_and_accumulate_totals(files, database, frame):
    refund_df = frame(YELLOW.schema, make_trip(YELLOW, "2019-05-10", fare_amount=-1.0))
    refund_df.write.parquet(files.path(YELLOW, date(2019, 5, 1)))
    for month in (5, 1):
        start = date(2019, month, 1)
        end = date(2019, month, 20)
        refresh.refresh_date_range(
            files, frame(PAYMENT_TYPES_SCHEMA, (1, "Card")), database, start, end
        )
    check_filter = "check_name = 'non_negative'"
    assert collect_sorted_rows(
        refresh.check_log_table(database).read().filter(check_filter), "observed"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        refresh.aggregate_check_results(database).filter(check_filter), "observed"
    ) == [(1,)]


def test_each_extraction_run_scans_only_its_own_rows(frame):
    timestamps = ("2022-03-04 23:59", "2022-02-04", "2022-03-04")
    extracts_df = frame(
        LANDED_TRIPS_SCHEMA, *({"extracted_at": timestamp} for timestamp in timestamps)
    )
    assert [
        get_scan_metric(run_df, "numOutputRows")
        for run_df in merges.iter_extraction_runs(extracts_df)
    ] == [1, 2]


def test_checksums_match_iff_content_matches(spark, any_dir):
    report_df = load_content_reconciliation(spark, any_dir)
    checksum_columns = ["stored_checksum", "source_checksum"]
    assert_matches_sql(
        report_df.drop(*checksum_columns), FIRST_AND_LAST_EXTRACT_DIFFERENCES, any_dir
    )
    for stored, source, matches in collect_sorted_rows(
        report_df, *checksum_columns, "content_matches"
    ):
        assert stored and source and (stored == source) == matches


def test_payment_lookup_rejects_duplicate_keys(database, frame):
    with pytest.raises(ValueError, match="unique"):
        refresh.store_payment_lookup(
            frame(PAYMENT_TYPES_SCHEMA, (1, "Card"), (1, "Cash")), database
        )
    assert not database.table("payment_lookup").exists()


def test_month_reload_preserves_files_of_other_services(database, frame):
    def make_extract(*services, fare):
        rows = ({"taxi_type": service, "fare_amount": fare} for service in services)
        return frame(LANDED_TRIPS_SCHEMA, *rows)

    table = merges.monthly_trips_table(database)
    merges.reload_months(make_extract("yellow", "yellow", "green", fare=1.0), table)
    green_files = {path for path in list_data_files(table) if "green" in path}
    merges.reload_months(make_extract("yellow", fare=2.0), table)
    assert collect_sorted_rows(table.read(), "taxi_type", "fare_amount") == [
        ("green", 1.0),
        ("yellow", 2.0),
    ]
    assert green_files < list_data_files(table)
