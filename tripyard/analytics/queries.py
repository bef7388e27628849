"""Predefined analytics queries over the raw trips in a dataset folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard.analytics import trips
from tripyard.operators.reshape import union_all
from tripyard.schemas import FOR_HIRE, GREEN, YELLOW
from tripyard.sources.dataset import read_table, read_trips


def trip_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return a few arbitrary yellow trips to verify that the table reads correctly."""
    return read_trips(spark, data_dir, YELLOW).limit(count)


def short_trip_count(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2025, 11, 1),
    miles: float = 1.0,
) -> DataFrame:
    """Count the green trips in a month with a distance of at most `miles`."""
    return trips.count_short_trips(
        read_trips(spark, data_dir, GREEN), GREEN, month, miles
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all yellow trips and those with a zero fare."""
    return trips.count_zero_fares(read_trips(spark, data_dir, YELLOW))


def longest_trip_day(
    spark: SparkSession, data_dir: str, error_miles: float = 100.0
) -> DataFrame:
    """Return the pickup day of the longest green trip, excluding distance outliers."""
    return trips.get_longest_trip_day(
        read_trips(spark, data_dir, GREEN), GREEN, error_miles
    )


def top_pickup_zone_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 11, 18)
) -> DataFrame:
    """Return the pickup zone with the highest green trip revenue on the given day."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return trips.get_top_pickup_zone(
        read_trips(spark, data_dir, GREEN), GREEN, zones_df, day
    )


def largest_tip_dropoff_zone(
    spark: SparkSession, data_dir: str, pickup_zone: str = "Quillmere North"
) -> DataFrame:
    """Return the dropoff zone of the highest-tipped green trip from the given pickup zone."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return trips.get_largest_tip_from_zone(
        read_trips(spark, data_dir, GREEN), zones_df, pickup_zone
    )


def trips_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per pickup zone name, including trips with no matching zone."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return trips.count_trips_per_zone(read_trips(spark, data_dir, YELLOW), zones_df)


def rows_by_file_name(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("yellow_tripdata_2020", "green_tripdata_2020"),
    names: Sequence[str] = ("yellow_tripdata_2021-03.csv",),
) -> DataFrame:
    """Count raw rows per source file to verify that the selected files were fully loaded."""
    file_counts_df = union_all(
        trips.count_rows_per_file(read_trips(spark, data_dir, service), service)
        for service in (YELLOW, GREEN)
    )
    return trips.select_files(file_counts_df, prefixes, names)


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct for-hire bases and routes, per month and overall."""
    return trips.estimate_distinct_bases(read_trips(spark, data_dir, FOR_HIRE))
