"""Data quality reports on the raw trips in a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import Moment
from tripyard.operators.reshape import union_all
from tripyard.quality.audits import (
    profile_columns,
    check_freshness,
    find_orphan_locations,
    find_unaccepted_values,
)
from tripyard.schemas import FOR_HIRE, GREEN, SERVICES, YELLOW, Service
from tripyard.sources.dataset import read_table, read_trips, trips_table_name

# Valid codes according to the taxi meter specification.
_COMMON_CODES = {"payment_type": (1, 2, 3, 4, 5), "store_and_fwd_flag": ("Y", "N")}
ACCEPTED_CODES = {
    YELLOW: {**_COMMON_CODES, "ratecodeid": (1, 2, 3, 4, 5, 6)},
    GREEN: {**_COMMON_CODES, "trip_type": (1, 2)},
}


def source_freshness(
    spark: SparkSession, data_dir: str, now: Moment = datetime(2025, 12, 2, 12)
) -> DataFrame:
    """Report the age of each service's latest pickup: `warn` after 24 hours, `error` after 48."""
    reports = (
        _with_table_name(
            service,
            check_freshness(read_trips(spark, data_dir, service), service.pickup, now),
        )
        for service in SERVICES.values()
    )
    column_mapping = {"table_name": "source_name", "newest": "newest_pickup"}
    return union_all(reports).withColumnsRenamed(column_mapping)


def unaccepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code values outside `ACCEPTED_CODES`, with their row counts."""
    return union_all(
        _with_table_name(
            service,
            find_unaccepted_values(read_trips(spark, data_dir, service), accepted),
        )
        for service, accepted in ACCEPTED_CODES.items()
    )


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location IDs in each service's trips that are missing from the zone lookup."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return union_all(
        _with_table_name(
            service, find_orphan_locations(read_trips(spark, data_dir, service), zones)
        )
        for service in SERVICES.values()
    )


def trip_column_profile(
    spark: SparkSession, data_dir: str, service: Service = FOR_HIRE
) -> DataFrame:
    """Profile a service's raw trips: data type, non-null count and distinct count per column."""
    return profile_columns(read_trips(spark, data_dir, service))


def _with_table_name(service: Service, report: DataFrame) -> DataFrame:
    return report.select(F.lit(trips_table_name(service)).alias("table_name"), "*")
