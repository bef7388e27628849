"""The landing table: all raw extracts, with standardized column names."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import timestamp_literal, utc_now
from tripyard.operators.reshape import count_by, union_all
from tripyard.quality import checks
from tripyard.quality.checks import Check, QueryCheck, RowCheck, Tables
from tripyard.schemas import LANDED_TRIPS_SCHEMA, YELLOW, Service
from tripyard.session import create_literal_df
from tripyard.sinks.arrangement import in_ranges
from tripyard.sinks.partitions import by_month
from tripyard.sinks.tables import Database, Table
from tripyard.sources.monthly import MonthlyFiles
from tripyard.sources.parquet_files import read_with_schema_drift

log = logging.getLogger(__name__)

LANDING_TABLE = "trip_extracts"
PAYMENT_LOOKUP_TABLE = "payment_types"

# Extracts have no trip ID, so these columns form the natural key.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
)


def landing_table(database: Database) -> Table:
    """Return the append-only landing table. Monthly partitions let refreshes prune their reads."""
    month_partition = by_month("pickup_datetime", "pickup_month")
    return database.table(LANDING_TABLE, month_partition, arrange=in_ranges)


def harmonize_trips(raw_df: DataFrame, service: Service) -> DataFrame:
    """Conform a service's trips to the landing schema, filling missing columns with null."""
    renamed_df = raw_df.withColumnsRenamed(
        {
            service.pickup: "pickup_datetime",
            service.dropoff: "dropoff_datetime",
            "pulocationid": "pickup_location_id",
            "dolocationid": "dropoff_location_id",
        }
    ).withColumn("taxi_type", F.lit(service.name))
    target_fields = [
        field for field in LANDED_TRIPS_SCHEMA if field.name != "extracted_at"
    ]
    missing_cols = {
        field.name: F.lit(None)
        for field in target_fields
        if field.name not in renamed_df.columns
    }
    cast_cols = (F.col(field.name).cast(field.dataType) for field in target_fields)
    return renamed_df.withColumns(missing_cols).select(*cast_cols)


def land_months(
    files: MonthlyFiles,
    database: Database,
    start: date,
    end: date,
    services: Sequence[Service] = (YELLOW,),
) -> Table:
    """Append the Parquet files for the months from `start` to `end`, inclusive, in one write."""
    return append_to_landing(
        read_extracts(database.spark, files, start, end, services), database
    )


def read_extracts(
    spark: SparkSession,
    files: MonthlyFiles,
    start: date,
    end: date,
    services: Sequence[Service],
) -> DataFrame:
    """Read the rows that `land_months` appends, setting `extracted_at` to the current UTC time."""
    extracts = [
        harmonize_trips(raw_df, service)
        for service in services
        if (raw_df := _read_months(spark, files, service, start, end)) is not None
    ]
    if not extracts:
        return create_literal_df(spark, [], LANDED_TRIPS_SCHEMA)
    return union_all(extracts).withColumn("extracted_at", timestamp_literal(utc_now()))


def append_to_landing(extracts: DataFrame, database: Database) -> Table:
    """Append rows to the landing table, and return it."""
    table = landing_table(database)
    table.append(extracts)
    return table


def landing_checks() -> list[RowCheck]:
    """Return the column checks that every row in the landing table should pass."""
    return [
        checks.not_null(LANDING_TABLE, "pickup_datetime"),
        checks.not_null(LANDING_TABLE, "dropoff_datetime"),
        checks.not_null(LANDING_TABLE, "taxi_type"),
        checks.non_negative(LANDING_TABLE, "fare_amount"),
    ]


def strict_landing_checks() -> list[Check]:
    """Return additional audit checks: positive fares and no duplicate trips."""

    def count_duplicates(tables: Tables) -> DataFrame:
        key_counts = count_by(tables[LANDING_TABLE], *TRIP_KEY, name="copies")
        return key_counts.agg(F.zeroifnull(F.sum(F.col("copies") - 1)))

    return [
        checks.positive(LANDING_TABLE, "fare_amount"),
        QueryCheck(LANDING_TABLE, "*", "no_surplus_rows", count_duplicates, expected=0),
    ]


def lookup_checks() -> list[Check]:
    """Return the payment lookup checks: a unique, non-null key and a non-null description."""
    return [
        checks.not_null(PAYMENT_LOOKUP_TABLE, "payment_type"),
        checks.unique(PAYMENT_LOOKUP_TABLE, "payment_type"),
        checks.not_null(PAYMENT_LOOKUP_TABLE, "description"),
    ]


def _read_months(
    spark: SparkSession, files: MonthlyFiles, service: Service, start: date, end: date
) -> DataFrame | None:
    paths = files.find(spark, service, start, end)
    log.info("%s: %d monthly files from %s to %s", service.name, len(paths), start, end)
    return read_with_schema_drift(spark, list(paths.values())) if paths else None
