"""Table layout queries over a dataset's yellow trips. Each call writes tables to a new database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import Moment
from tripyard.operators.reshape import count_by
from tripyard.schemas import INTEGER, YELLOW
from tripyard.sinks.files import get_file_sizes, write_balanced_files
from tripyard.sources.dataset import read_trips
from tripyard.warehouse.layout import DailyTable
from tripyard.warehouse.scans import BenchmarkQuery, compare_scans
from tripyard.workspace import create_temp_database, create_temp_folder

JUNE_2019 = (date(2019, 6, 1), date(2019, 6, 30))
JUNE_2019_THROUGH_2020 = (date(2019, 6, 1), date(2020, 12, 31))

BENCHMARK_QUERIES = (
    BenchmarkQuery("one_column", ("pulocationid",)),
    BenchmarkQuery("two_columns", ("pulocationid", "dolocationid")),
    BenchmarkQuery("vendors_in_one_month", ("vendorid",), JUNE_2019),
    BenchmarkQuery("one_vendor_in_range", (), JUNE_2019_THROUGH_2020, {"vendorid": 1}),
)


def pickup_clustered_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per vendor in June 2019, and vendor 1's trips from June 2019 through 2020.

    Reads from a table partitioned by pickup date.
    """
    table = _build_vendor_clustered_table(spark, data_dir, YELLOW.pickup)
    june_counts = count_by(table.on_days(*JUNE_2019), "vendorid", name="trips")
    vendor_1_count = count_by(
        table.on_days(*JUNE_2019_THROUGH_2020).filter("vendorid = 1"), name="trips"
    )
    return june_counts.select(
        F.lit("june_vendors").alias("question"), "vendorid", "trips"
    ).union(
        vendor_1_count.select(F.lit("vendor_1_trips"), F.lit(1).cast(INTEGER), "trips")
    )


def dropoff_clustered_vendors(
    spark: SparkSession,
    data_dir: str,
    first: Moment = date(2024, 3, 1),
    last: Moment = date(2024, 3, 15),
) -> DataFrame:
    """Return each vendor's trip count and latest drop-off between timestamps `first` and `last`.

    Reads from a table partitioned by drop-off date.
    """
    trips = _build_vendor_clustered_table(spark, data_dir, YELLOW.dropoff).between(
        first, last
    )
    return trips.groupBy("vendorid").agg(
        F.count("*").alias("trips"), F.max(YELLOW.dropoff).alias("last_dropoff")
    )


def layout_scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benchmark scan metrics across unpartitioned, partitioned and clustered tables."""
    database = create_temp_database(spark, "warehouse")
    unpartitioned = database.table("plain")
    trips = unpartitioned.replace(read_trips(spark, data_dir, YELLOW))
    partitioned = DailyTable(database, "partitioned", YELLOW.pickup).store(trips)
    clustered = DailyTable(database, "clustered", YELLOW.pickup, ("vendorid",)).store(
        trips
    )
    layouts = {
        "plain": unpartitioned,
        "partitioned": partitioned.table,
        "clustered": clustered.table,
    }
    return compare_scans(spark, layouts, YELLOW.pickup, BENCHMARK_QUERIES)


def repartition_file_sizes(
    spark: SparkSession, data_dir: str, files: int = 4
) -> DataFrame:
    """Repartition the trips into evenly sized Parquet files and report their sizes."""
    folder = create_temp_folder(spark, "even_files")
    write_balanced_files(read_trips(spark, data_dir, YELLOW), folder, files)
    return get_file_sizes(spark, folder)


def _build_vendor_clustered_table(
    spark: SparkSession, data_dir: str, time: str
) -> DailyTable:
    table = DailyTable(
        create_temp_database(spark, "warehouse"),
        "yellow_clustered",
        time,
        ("vendorid",),
    )
    return table.store(read_trips(spark, data_dir, YELLOW))
