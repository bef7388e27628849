"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

import json
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tripyard.cli.main import main
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import read_trips, table_path
from tripyard.sources.jdbc import embedded_database
from tripyard.sources.monthly import MonthlyFiles
from tripyard.streaming import sql


@pytest.fixture
def run(spark, database, awkward_dir, tmp_path):
    """Return a CLI runner that expands `@name` to a dataset table path and `~` to `tmp_path`."""

    def expand_placeholders(arg):
        if arg.startswith("@"):
            return table_path(awkward_dir, arg[1:])
        return arg.replace("~", str(tmp_path))

    def execute(command, *extra_args):
        return main(
            [
                "--database",
                database.name,
                *map(expand_placeholders, command.split()),
                *extra_args,
            ],
            spark,
        )

    return execute


def size(database, table):
    return database.table(table).read().count()


def test_lists_queries_and_writes_query_output(
    spark, run, awkward_dir, tmp_path, capsys
):
    assert run("list") == 0
    assert "star_schema_build" in capsys.readouterr().out
    assert run("--output ~/preview query trip_preview", awkward_dir) == 0
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10


@pytest.mark.parametrize(
    "line", ["backfill ~ purple 2021-01-01 2021-02-01", "land ~ today today"]
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_failed_data_tests_fail_the_command_but_keep_the_tables(run, database):
    assert (
        run(
            "star-schema @taxi_zones @payment_types @yellow_trips @green_trips @fhv_trips"
        )
        == 1
    )
    assert size(database, "data_tests") == 34
    assert size(database, "monthly_revenue") > 0
    assert database.spark.newSession().table(f"{database.name}.stg_green").count() > 0
    assert (
        run("top-zones Green 2019 --count 2") == run("month-trips Yellow 2019 1") == 0
    )


def test_stale_sources_fail_the_command(run):
    assert run("freshness @green_trips green --now 2025-12-02T12:00") == 0
    assert run("freshness @green_trips green --now 2025-12-04") == 1


def test_file_commands(spark, run, database, frame, tmp_path):
    trip = {
        YELLOW.pickup: "2021-01-05",
        YELLOW.dropoff: "2021-01-06",
        "fare_amount": 5.0,
    }
    ids = dict.fromkeys(["vendorid", "pulocationid", "dolocationid"], 1)
    trips_df = frame(YELLOW.schema, trip | ids)
    writer = trips_df.withColumnRenamed("vendorid", "VendorID").write
    csv_path, gzip_path, parquet_path = (
        MonthlyFiles(str(tmp_path), extension).path(YELLOW, date(2021, 1, 1))
        for extension in ("csv", "csv.gz", "parquet")
    )
    writer.parquet(parquet_path)
    writer.options(header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(csv_path)
    writer.csv(gzip_path, compression="gzip")
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Isle,NA,\n"
    )

    table_by_command = {
        f"load-csv typed {csv_path}": "typed",
        "load-csv-month one_month ~ 2021 1": "one_month",
        f"load-file any_file {parquet_path}": "load_metrics",
        "load-zones ~/zones.csv": "taxi_zones",
        "load-drifting drifted ~/*.parquet": "drifted",
        "publish-months drifted published": "published",
        "merge-month ~ yellow 2021 1": "yellow_merged",
        "backfill ~ yellow 2020-01-01 2022-01-01 --extension csv.gz": "yellow_merged",
        "convert ~ --services yellow --years 2021": "yellow_converted",
        "warehouse yellow ~/*.csv.gz --cluster-by vendorid": "yellow_tripdata_partitioned",
        "define yellow ~/*.parquet": "stg_yellow",
        "reconcile drifted published file_month": "published",
        "land ~ 2021-01-01 2021-01-31": "trip_extracts",
        "merge-extracts trip_extracts by_trip": "by_trip",
        "merge-extracts trip_extracts by_month --by month": "by_month",
        "refresh-range ~ @payment_types 2021-01-01 2021-02-01 --full-refresh": "daily_report",
        "refill one_month typed before": "typed_backup_before",
    }
    for command, table in table_by_command.items():
        assert (run(command), size(database, table)) == (0, 1), command
    assert (
        run("merge-month ~ yellow 2021 1") == 0
    ), "another job took over this job's table"


def test_report_commands(run, tmp_path, capsys):
    assert (
        run("even-files @fhv_trips ~/even --files 2")
        == run("describe @taxi_zones")
        == 0
    )
    assert len(list(tmp_path.glob("even/part-*"))) == 2
    assert "service_zone" in capsys.readouterr().out


def test_stream_and_database_commands(spark, run, database, awkward_dir, capsys):
    assert (
        run("publish @green_trips ~/topic")
        == run("stream green_rides ~/topic ~/first")
        == 0
    )
    assert (
        size(database, "green_rides") == read_trips(spark, awkward_dir, GREEN).count()
    )

    with embedded_database(spark) as connection:
        assert (
            run("stream-to-database zone_counts ~/topic ~/second", connection.url) == 0
        )
        assert run("to-database @payment_types", connection.url, "payments") == 0
        query = 'SELECT "description" FROM payments WHERE EXISTS (SELECT 1 FROM zone_counts)'
        assert run("from-database", connection.url, query) == 0
    assert "Not stated" in capsys.readouterr().out


def test_stream_reports_from_stored_tables_match_reference_sql(
    spark, run, awkward_dir, tmp_path
):
    for job in ("zone_counts", "zone_sessions", "hourly_tips"):
        assert run(f"stream {job} @green_ride_messages ~/{job}") == 0
    assert run("stream sliding_zone_demand @yellow_ride_messages ~/sliding") == 0
    sql_by_report = {
        "peak_hours": sql.HOURS_BY_DEMAND,
        "busiest_slots": sql.BUSIEST_WINDOWS,
        "earliest_slots": sql.EARLIEST_WINDOWS_OF_DAY,
        "longest_session": sql.LONGEST_SESSION,
        "best_tip_hour": sql.MOST_TIPPED_HOUR,
        "zone_peaks": sql.PEAK_WINDOW_PER_ZONE,
    }
    for report, statement in sql_by_report.items():
        assert run(f"--output ~/{report} stream-report {report}") == 0
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{report}"), statement, awkward_dir
        )


def test_api_command(run, database, tmp_path):
    (tmp_path / "1").write_text(json.dumps([{"Tip_Amt": 1}] * 3))
    assert run("load-api rides file://~/{page}") == 0
    assert size(database, "rides") == 3


def test_model_commands(spark, run, tmp_path):
    assert (
        run("train @yellow_trips")
        == run("predict tip_model @yellow_trips --explain")
        == 0
    )
    assert run("export-model tip_model ~/models 2") == 0
    assert run("--output ~/scores score @tip_requests ~/models 2") == 0
    assert spark.read.parquet(f"{tmp_path}/scores").first().model_version == 2
