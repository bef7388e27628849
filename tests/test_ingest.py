"""Tests for the ingestion jobs, using small files of synthetic trips and malformed lines."""

import gzip
import hashlib
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    connect_duckdb,
    list_data_files,
    get_final_plan,
    collect_sorted_rows,
    get_scan_metric,
    measure_shuffle_bytes,
)
from tests.settings import NO_AUTOMATIC_BROADCAST, session_settings
from tripyard import storage
from tripyard.ingest import (
    api_rides,
    conversion,
    csv_load,
    file_load,
    metrics,
    queries,
    validated,
)
from tripyard.ingest.monthly_merge import MonthlyMerge
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import TABLES
from tripyard.sources.monthly import MonthlyFiles
from tripyard.sources.pages import PaginationConfig
from tripyard.workspace import get_shared_folder

HEADER = ",".join(["VendorID", *YELLOW.schema.names[1:]])


def make_csv_line(vendor=1, origin=1, goal=23):
    return f"{vendor},2021-01-31 23:50:00,,1,0.50,1,,{origin},{goal},1,7.0,0,0,0,0,0,7,"


def write_monthly_csv(folder, suffix, *lines):
    content = "\n".join([HEADER, *lines, ""]).encode()
    path = folder / f"yellow_tripdata_{suffix}"
    path.write_bytes(gzip.compress(content) if suffix.endswith(".gz") else content)


def test_csv_load_overwrites_target_and_rejects_tables(database, tmp_path):
    write_monthly_csv(
        tmp_path,
        "2021-01.csv",
        make_csv_line(1) + "\r",
        "cut,off",
        HEADER,
        "",
        make_csv_line(1),
    )
    write_monthly_csv(tmp_path, "2021-02.csv.gz", make_csv_line(2), make_csv_line("x"))
    table = database.table("trips")
    rejects_table = csv_load.get_rejects_table(table)

    csv_load.load_csv_files(str(tmp_path), table)
    assert collect_sorted_rows(table.read(), "vendorid") == [(1,), (1,), (2,)]
    assert collect_sorted_rows(rejects_table.read(), "reason") == [
        ("field_count",),
        ("vendorid",),
    ]

    csv_load.load_csv_month(str(tmp_path), 2021, 2, table)
    assert collect_sorted_rows(table.read(), "vendorid", "file_month") == [
        (2, date(2021, 2, 1))
    ]
    assert collect_sorted_rows(rejects_table.read(), "line_text") == [
        (make_csv_line("x"),)
    ]
    with pytest.raises(FileNotFoundError):
        csv_load.load_csv_month(str(tmp_path), 2021, 3, table)


def test_file_load_infers_format_from_extension_and_rejects_unsupported(
    database, tmp_path
):
    write_monthly_csv(tmp_path, "2021-01.csv", make_csv_line())
    write_monthly_csv(tmp_path, "2021-01.csv.gz", make_csv_line())
    table = database.table("trips")
    base_path = f"{tmp_path}/yellow_tripdata_2021-01"
    with pytest.raises(file_load.UnsupportedFormatError):
        file_load.load_file(f"{base_path}.csv.gz", table)
    assert not table.exists()

    file_load.load_file(f"{base_path}.csv", table).write.parquet(f"{base_path}.parquet")
    assert collect_sorted_rows(
        file_load.load_file(f"{base_path}.parquet", table), "trip_distance"
    ) == [(0.5,)]
    loaded_df = file_load.load_files_with_schema_drift([f"{tmp_path}/*.parquet"], table)
    assert collect_sorted_rows(loaded_df, "vendorid", "file_month") == [
        (1, date(2021, 1, 1))
    ]


@pytest.fixture
def merge(database, tmp_path):
    write_monthly_csv(tmp_path, "2021-01.csv", make_csv_line(), make_csv_line())
    write_monthly_csv(
        tmp_path,
        "2021-02.csv",
        make_csv_line(),
        make_csv_line(origin=12, goal=3),
        make_csv_line(vendor=2),
    )
    write_monthly_csv(tmp_path, "2021-04.csv")
    return MonthlyMerge(MonthlyFiles(str(tmp_path), "csv"), YELLOW, database)


def test_load_month_is_idempotent(merge):
    for _ in range(2):
        merge.load_month(2021, 1)
    row_id = hashlib.md5(b"12021-01-31 23:50:0012370.5").hexdigest()
    stored_rows = collect_sorted_rows(merge.stored(), "unique_row_id", "filename")
    assert stored_rows == [(row_id, "yellow_tripdata_2021-01.csv")] * 2
    assert merge.staging.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        merge.load_month(2021, 3)


@pytest.mark.parametrize("stop_after", [date(2020, 1, 1), date(2021, 1, 1)])
def test_restarted_backfill_matches_sequential_loads(merge, stop_after):
    merge.backfill(last=stop_after)
    counts = [row[2:] for row in collect_sorted_rows(merge.backfill())]
    assert counts == [(2, 2, 1), (3, 1, 1), (0, 0, 0)]


def test_restarted_backfill_shuffles_mostly_row_ids(spark, merge, tmp_path):
    for month, dropoff_id in (("2021-05", 71), ("2021-06", 72)):
        write_monthly_csv(
            tmp_path,
            f"{month}.csv",
            *(make_csv_line(1, pickup_id, dropoff_id) for pickup_id in range(5000)),
        )
    merge.backfill(last=date(2021, 5, 1))
    num_compared_ids, id_length = 15_000, 32
    assert (
        measure_shuffle_bytes(spark, merge.backfill)
        < 1.25 * num_compared_ids * id_length
    )
    assert merge.stored().count() == 10_003


def test_restarted_backfill_ingests_rows_appended_to_loaded_file(merge, tmp_path):
    merge.backfill().collect()
    write_monthly_csv(
        tmp_path,
        "2021-01.csv",
        make_csv_line(),
        make_csv_line(),
        make_csv_line(vendor=2),
        make_csv_line(vendor=3),
    )
    counts = [row[2:] for row in collect_sorted_rows(merge.backfill())]
    assert counts == [(4, 3, 2), (3, 1, 1), (0, 0, 0)]


def test_heavily_duplicated_rows_are_all_loaded_without_write_skew(
    spark, merge, tmp_path
):
    distinct_lines = (make_csv_line(origin=pickup_id) for pickup_id in range(100, 6100))
    write_monthly_csv(
        tmp_path, "2021-05.csv", *[make_csv_line()] * 3000, *distinct_lines
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert collect_sorted_rows(merge.load_month(2021, 5))[0][2:] == (
            9000,
            9000,
            6001,
        )
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(merge.target))
        < 2000
    )


def test_load_report_prunes_unrelated_month_partitions(merge, tmp_path):
    merge.load_month(2021, 1)
    write_monthly_csv(
        tmp_path,
        "2021-07.csv",
        make_csv_line(vendor="1.0").replace("2021-01", "2021-07"),
    )
    assert get_scan_metric(merge.load_month(2021, 7), "numPartitions") == 1


def test_conversion_skips_completed_months_and_reprocesses_partial_writes(
    database, tmp_path
):
    files = MonthlyFiles(str(tmp_path), "csv.gz")
    converted_table = conversion.get_converted_table(database, YELLOW)

    def run_conversion(years):
        report_df = conversion.convert_and_load(files, database, [YELLOW, GREEN], years)
        return collect_sorted_rows(
            report_df, "file_month", "converted_in_run", "row_count"
        )

    write_monthly_csv(tmp_path, "2020-12.csv.gz", make_csv_line(), make_csv_line())
    write_monthly_csv(
        tmp_path, "2021-01.csv.gz", make_csv_line(), make_csv_line(), make_csv_line()
    )
    assert run_conversion([2020]) == [(date(2020, 12, 1), 1, 2)]
    completed_files = list_data_files(converted_table)

    converted_table.append(
        converted_table.read()
        .limit(1)
        .withColumn("file_month", F.lit(date(2021, 1, 1)))
    )
    assert (
        run_conversion(None)
        == run_conversion(None)
        == [(date(2020, 12, 1), 1, 2), (date(2021, 1, 1), 2, 3)]
    )
    assert completed_files < list_data_files(converted_table)
    assert not database.table("green_tripdata").exists()
    december_df = (
        database.table("yellow_tripdata").read().filter("file_month = '2020-12-01'")
    )
    assert get_scan_metric(december_df, "numFiles") == 1


def test_api_load_overwrites_table_and_reports_failed_feeds(
    database, frame, tmp_path, caplog
):
    ride = {
        "TIP_AMT": 2,
        "Passenger_Count": "2",
        "Trip_Pickup_DateTime": "2009-06-01 10:00:00",
    }
    (tmp_path / "1").write_text(json.dumps([ride, None]))
    endpoints_df = frame(
        "feed_id bigint, url string", (5, f"{tmp_path.as_uri()}/{{page}}")
    )
    table = database.table("rides")
    for _ in range(2):
        feed_status_df = api_rides.load_rides(endpoints_df, table)

    columns = ("record_number", "tip_amt", "passenger_count", "trip_pickup_date_time")
    expected = [(1, 2.0, None, datetime(2009, 6, 1, 10)), (2, None, None, None)]
    assert collect_sorted_rows(table.read(), *columns) == expected
    assert collect_sorted_rows(feed_status_df) == [(5, 2, "missing")]
    assert "missing" in caplog.text

    # Fake URLs: the first has no pages, and the second has an unsupported scheme.
    for url in (f"{tmp_path.as_uri()}/mistyped/{{page}}", "nowhere://{page}"):
        with pytest.raises(
            Exception, match="no endpoint has a first page|failed 1 times"
        ):
            api_rides.load_rides(
                frame(endpoints_df.schema, (5, url)),
                table,
                PaginationConfig(attempts=1),
            )
        assert collect_sorted_rows(table.read(), *columns) == expected


def test_page_bodies_are_not_shuffled(spark, awkward_dir):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "hashpartitioning" not in get_final_plan(
            queries.recorded_api_rides(spark, awkward_dir)
        )


def test_publish_overwrites_only_months_that_pass_validation(spark, database, frame):
    def make_trips(*rows):
        columns = ("file_month", "vendorid", YELLOW.pickup)
        return frame(TABLES["yellow_trips"], *(dict(zip(columns, row)) for row in rows))

    table = validated.get_published_table(database, "trips")
    first_batch_df = make_trips(
        ("2021-01-01", 1, "2021-01-05"), ("2021-02-01", 1, "2021-02-05")
    )
    validated.publish_months(first_batch_df, YELLOW, table)
    second_batch_df = make_trips(
        ("2021-01-01", 2, "2021-01-05"),
        ("2021-01-01", 2, "2021-09-05"),
        ("2021-02-01", None, "2021-02-05"),
        ("2021-04-01", 2, "2021-03-31"),
    )
    report_df = validated.publish_months(second_batch_df, YELLOW, table)

    outcomes = [row[-2:] for row in collect_sorted_rows(report_df)]
    assert outcomes == [
        ("published", 2),
        ("null_ids", 1),
        ("no_rows", 0),
        ("wrong_month", 0),
    ]
    assert collect_sorted_rows(table.read(), "vendorid") == [(1,), (2,), (2,)]
    assert not storage.glob_paths(spark, f"{get_shared_folder(spark)}/staged_*")

    february_report_df = validated.publish_months(
        first_batch_df, YELLOW, table, date(2021, 2, 9), date(2021, 2, 9)
    )
    assert collect_sorted_rows(february_report_df, "status", "published_rows") == [
        ("published", 1)
    ]
    assert get_scan_metric(february_report_df, "numPartitions") == 1


def test_each_load_logs_row_count_and_duration(spark, awkward_dir):
    log_entries = sorted(queries.load_metrics_log(spark, awkward_dir).collect())
    assert [entry.load_number for entry in log_entries] == [1, 2, 3, 4]
    for entry in log_entries:
        assert entry.total_rows == len(
            connect_duckdb(awkward_dir).table(entry.table_name)
        )
        assert (
            entry.duration_seconds
            == (entry.end_time - entry.start_time).total_seconds()
            > 0
        )


def test_failed_load_is_not_logged(spark, database):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        metrics.load_with_metrics(
            spark.range(1).selectExpr("1 / id AS ratio"), database, "ratios"
        )
    assert not metrics.get_metrics_table(database).exists()
