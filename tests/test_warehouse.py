"""Tests for table layouts and their effect on partition pruning and data skipping."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    list_data_files,
    collect_sorted_rows,
    get_scan_metric,
    measure_shuffle_bytes,
)
from tests.settings import session_settings
from tripyard.schemas import FOR_HIRE, YELLOW
from tripyard.sinks.definitions import DefinitionCatalog, register_definitions
from tripyard.sinks.files import BYTES_PER_MIB, get_file_sizes, write_balanced_files
from tripyard.sources.dataset import read_trips
from tripyard.warehouse import builds, layout, queries
from tripyard.warehouse.layout import DailyTable
from tripyard.warehouse.scans import BenchmarkQuery, compare_scans

SECOND_DAY = date(2024, 3, 2)
EIGHT_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "8"}


@pytest.fixture
def trips(spark):
    """Return 30,000 trips for five vendors over three days, not sorted by day or vendor."""
    return spark.range(0, 30_000, 1, 6).selectExpr(
        "timestamp_ntz'2024-03-01' + make_dt_interval(int(id % 3), 0, 0, id) AS at",
        "id % 5 AS vendor",
        "xxhash64(id) AS noise",
    )


def test_clustered_files_are_sorted_and_date_filters_prune_partitions(database, trips):
    daily = DailyTable(database, "daily", "at", ("vendor",)).store(trips)
    for path in list_data_files(daily.table):
        vendors = pq.read_table(path)["vendor"].to_pylist()
        assert vendors == sorted(vendors)
    assert get_scan_metric(daily.on_days(SECOND_DAY, SECOND_DAY), "numPartitions") == 1
    assert (
        get_scan_metric(
            daily.between("2024-03-02 12:00", "2024-03-03"), "numPartitions"
        )
        == 2
    )


def test_file_key_ranges_in_partition_overlap_only_at_boundaries(
    spark, database, trips
):
    with session_settings(spark, EIGHT_PARTITIONS_CONF):
        daily = DailyTable(database, "daily", "at", ("vendor",)).store(
            trips.filter("day(at) = 2")
        )
    vendors_per_file = [
        pq.read_table(path)["vendor"].to_pylist()
        for path in list_data_files(daily.table)
    ]
    key_ranges = sorted((min(vendors), max(vendors)) for vendors in vendors_per_file)
    assert len(vendors_per_file) == 8
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))


def test_skewed_duplicates_from_one_task_are_split_across_sorted_files(
    spark, database, trips
):
    duplicates_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "NULL AS at", "id % 2 AS vendor", "0 AS noise"
    )
    with session_settings(spark, EIGHT_PARTITIONS_CONF):
        daily = DailyTable(database, "daily", "at", ("vendor",)).store(
            trips.union(duplicates_df)
        )
    null_partition_files = sorted(
        path for path in list_data_files(daily.table) if "day=2024" not in path
    )
    vendors_per_file = [
        pq.read_table(path, partitioning=None)["vendor"].to_pylist()
        for path in null_partition_files
    ]
    assert max(map(len, vendors_per_file)) < 18_000
    assert [vendor for vendors in vendors_per_file for vendor in vendors] == [
        0
    ] * 30_000 + [1] * 30_000
    assert daily.table.read().count() == 90_000


def test_clustering_scans_fewer_rows_for_same_result(database, trips, monkeypatch):
    monkeypatch.setattr(layout, "CLUSTERED_ROW_GROUP_BYTES", 16_384)
    plain = database.table("plain")
    daily = DailyTable(database, "daily", "at").store(plain.replace(trips))
    clustered = DailyTable(database, "clustered", "at", ("vendor",)).store(trips)
    query = BenchmarkQuery(
        "one_vendor", ("noise",), (SECOND_DAY, SECOND_DAY), {"vendor": 2}
    )

    layouts = {"plain": plain, "daily": daily.table, "clustered": clustered.table}
    report_rows = compare_scans(database.spark, layouts, "at", [query]).collect()
    assert {(row.matching_rows, row.answer_checksum) for row in report_rows} == {
        (2000, report_rows[0][3])
    }
    assert [row.rows_read for row in report_rows[:2]] == [30_000, 10_000]
    assert (
        2000 <= report_rows[2].rows_read < 4000
        and report_rows[2].partitions_opened == 1
    )


def test_layout_comparison_shows_column_and_partition_pruning(spark, awkward_dir):
    report_df = queries.layout_scan_comparison(spark, awkward_dir)
    assert (
        len(
            set(
                collect_sorted_rows(
                    report_df, "question", "matching_rows", "answer_checksum"
                )
            )
        )
        == 4
    )
    scan_metrics = {(row.question, row.layout): row for row in report_df.collect()}
    trips_df = read_trips(spark, awkward_dir, YELLOW)
    june_df = trips_df.filter(f"trunc({YELLOW.pickup}, 'month') = '2019-06-01'")
    for name in ("plain", "partitioned", "clustered"):
        assert scan_metrics["one_column", name].rows_read == trips_df.count()
        assert (
            2 * scan_metrics["one_column", name].values_read
            == scan_metrics["two_columns", name].values_read
            > 0
        )
    assert (
        scan_metrics["vendors_in_one_month", "partitioned"].rows_read == june_df.count()
    )
    assert scan_metrics["vendors_in_one_month", "plain"].rows_read == trips_df.count()


def test_build_warehouse_creates_external_plain_and_partitioned_tables(
    database, tmp_path
):
    header = ",".join(FOR_HIRE.schema.names)
    (tmp_path / "fhv_a.csv").write_text(
        f"{header}\nB1,,2019-03-31 23:59:59,7,,,\n,,,,,,\n"
    )
    (tmp_path / "fhv_b.csv").write_text(f"{header}\nb1,,2019-03-31 00:00:00,7,,,\n")
    (tmp_path / "other.csv").write_text("not,for,hire\n")
    patterns = [f"{tmp_path}/fhv_*.csv", f"{tmp_path}/fhv_a.csv"]
    for _ in range(2):
        warehouse = builds.build_warehouse(
            database, FOR_HIRE, patterns, FOR_HIRE.dropoff
        )

    partitions = warehouse.daily.partition_listing().drop("table_name").collect()
    assert list(map(tuple, partitions)) == [("20190331", 2), ("__NULL__", 1)]
    summary_df = builds.summarize_for_hire_bases(
        warehouse, ["B1"], date(2019, 1, 1), date(2019, 3, 31)
    )
    assert collect_sorted_rows(summary_df) == [(3, 2, 1)]
    location_counts_df = builds.compare_pickup_location_counts(
        warehouse.external, warehouse.plain
    )
    assert collect_sorted_rows(location_counts_df) == [(7, 2, 2), (None, 1, 1)]

    with pytest.raises(FileNotFoundError):
        builds.build_warehouse(
            database, FOR_HIRE, [f"{tmp_path}/fvh_*.csv"], FOR_HIRE.dropoff
        )
    for table in (warehouse.daily.table, database.table("fhv_tripdata_plain")):
        assert table.read().count() == 3


def test_new_session_resolves_external_tables_and_views_by_name(
    spark, database, tmp_path
):
    header = ",".join(FOR_HIRE.schema.names)
    (tmp_path / "fhv_a.csv").write_text(f"{header}\nB1,,,7,,,\n,,,,,,\n")
    for _ in range(2):
        builds.create_service_tables(database, FOR_HIRE, [f"{tmp_path}/fhv_?.csv"])
    (tmp_path / "fhv_b.csv").write_text(f'{header}\nB2,,,8.0,,,"two\nlines"\n')
    expected_counts = {
        "fhv_tripdata_external": 3,
        "stg_fhv": 2,
        "fhv_tripdata_plain": 2,
    }

    new_session = spark.newSession()
    assert {
        name: new_session.table(f"{database.name}.{name}").count()
        for name in expected_counts
    } == expected_counts

    # Simulate losing the catalog on process exit, then restore from the saved definitions.
    spark.sql(f"DROP VIEW {database.name}.stg_fhv")
    spark.sql(f"DROP VIEW {database.name}.fhv_tripdata_external")
    spark.sql(f"DROP TABLE {database.name}.fhv_tripdata_external_text")
    assert set(
        register_definitions(new_session, DefinitionCatalog(database).folder)
    ) >= set(expected_counts)
    assert {
        name: new_session.table(name).count() for name in expected_counts
    } == expected_counts
    assert collect_sorted_rows(new_session.table("stg_fhv"), "pickup_location_id") == [
        (7,),
        (8,),
    ]


def test_view_definition_cannot_replace_stored_table(spark, database):
    database.table("numbers").replace(spark.range(3))
    with pytest.raises(ValueError, match="stored table"):
        DefinitionCatalog(database).view("numbers", "SELECT 1 AS id")


@pytest.mark.parametrize("count_type", ["bigint", "double"])
def test_schema_merge_keeps_columns_added_in_later_files(
    frame, database, tmp_path, count_type
):
    frame("passenger_count bigint", (1,)).write.parquet(f"{tmp_path}/a.parquet")
    evolved_df = frame(f"Passenger_Count {count_type}, airport_fee double", (2, 1.25))
    evolved_df.write.parquet(f"{tmp_path}/b.parquet")
    _, stored_df = builds.create_external_and_stored_tables(
        database, YELLOW, [f"{tmp_path}/*.parquet"]
    )
    assert collect_sorted_rows(stored_df, "passenger_count", "airport_fee") == [
        (1, None),
        (2, 1.25),
    ]


def test_balanced_write_overwrites_output_and_handles_skew(spark, tmp_path):
    duplicates_df = spark.range(0, 3000, 1, 2).selectExpr("7 AS same")
    output_dir = tmp_path / "even"
    write_balanced_files(duplicates_df, str(output_dir), 5)
    write_balanced_files(duplicates_df, str(output_dir), 3)
    sizes_mib = [
        path.stat().st_size / BYTES_PER_MIB
        for path in sorted(output_dir.glob("part-*"))
    ]
    report_rows = collect_sorted_rows(
        get_file_sizes(spark, str(output_dir)), "file_number", "row_count", "size_mib"
    )
    assert report_rows == [
        (file_number, 1000, size) for file_number, size in enumerate(sizes_mib, start=1)
    ]


def test_balanced_write_shuffles_fewer_bytes_than_repartition(
    spark, data_dir, tmp_path
):
    trips_df = read_trips(spark, data_dir, YELLOW)
    output_dir = str(tmp_path / "even")
    repartitioned_df = trips_df.repartition(4)
    baseline_bytes = measure_shuffle_bytes(spark, repartitioned_df.collect)
    assert (
        measure_shuffle_bytes(
            spark, lambda: write_balanced_files(trips_df, output_dir, 4)
        )
        < 0.6 * baseline_bytes
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        trips_df
    )


@pytest.mark.parametrize("count", [0, 100])
def test_balanced_write_preserves_types_and_balance_across_batches(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr("tripyard.sinks.files.BYTES_PER_DEAL", 1)
    source_df = spark.range(0, count, 1, 1).selectExpr(
        "id AS `trip.id`",
        "map('stops', array(id, NULL)) AS route",
        "named_struct('fare', CAST(id / 4 AS decimal(18, 3))) AS paid",
        "timestamp_seconds(id) AS instant",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS skipped_hour",
        "parse_json(string(id)) AS extra",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_balanced_files(source_df, str(tmp_path / "even"), 4)
    written_df = spark.read.parquet(str(tmp_path / "even"))
    assert written_df.dtypes == source_df.dtypes
    assert sorted(written_df.toJSON().collect()) == sorted(source_df.toJSON().collect())
    assert set(
        collect_sorted_rows(get_file_sizes(spark, str(tmp_path / "even")), "row_count")
    ) == {(count // 4,)}


def test_file_size_report_accounts_for_every_trip(spark, any_dir):
    file_stats = queries.repartition_file_sizes(spark, any_dir).collect()
    total_rows = read_trips(spark, any_dir, YELLOW).count()
    assert len(file_stats) == 4
    assert sum(file.row_count for file in file_stats) == total_rows
    for file in file_stats:
        assert file.row_count == pytest.approx(total_rows / 4, abs=4)
        assert file.total_rows == total_rows
        assert file.mean_size_mib == pytest.approx(
            sum(row.size_mib for row in file_stats) / 4
        )
