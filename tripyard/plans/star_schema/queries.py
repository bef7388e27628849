"""Star schema queries over a dataset directory. Each call that writes uses a new database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import in_interval, next_month
from tripyard.operators.reshape import count_table_rows
from tripyard.plans.star_schema import build, models, reports, staging
from tripyard.plans.star_schema.build import Sources
from tripyard.quality.checks import find_duplicate_keys
from tripyard.schemas import FOR_HIRE, GREEN, YELLOW, Service
from tripyard.sources.dataset import read_table, read_trips
from tripyard.workspace import create_temp_database

_STAGING_FUNCTIONS = {GREEN: staging.stage_green, YELLOW: staging.stage_yellow}


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the whole star schema, and return monthly revenue per zone and service."""
    return _build_star_schema(spark, data_dir)["monthly_revenue"]


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the result of each data test."""
    column_mapping = {
        "table_name": "model",
        "check_name": "test_name",
        "observed": "failures",
    }
    return _build_star_schema(spark, data_dir)["data_tests"].withColumnsRenamed(
        column_mapping
    )


def dev_sample_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models on the one-month development sample and return their row counts."""
    prod_target = Sources.from_dataset(spark, data_dir), create_temp_database(
        spark, "star"
    )
    dev_models = build.build_models(*build.select_target(*prod_target, target="dev"))
    del dev_models["payment_types"]
    return count_table_rows(dev_models, label="model")


def staged_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips with a non-null vendor, conformed to the staging schema."""
    return _staged(spark, data_dir, GREEN)


def staged_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips with a non-null vendor, conformed to the staging schema."""
    return _staged(spark, data_dir, YELLOW)


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of the for-hire trips."""
    staged_df = staging.stage_for_hire(read_trips(spark, data_dir, FOR_HIRE))
    return create_temp_database(spark, "star").publish_view("stg_fhv", staged_df)


def staged_trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green and yellow staging views and write their union to a table."""
    database = create_temp_database(spark, "star")
    green_df, yellow_df = (
        database.publish_view(f"stg_{service.name}", _staged(spark, data_dir, service))
        for service in (GREEN, YELLOW)
    )
    return database.table("int_trips_unioned").replace(
        staging.union_services(green_df, yellow_df)
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys that have multiple staged records before deduplication."""
    key_columns = ("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")
    return find_duplicate_keys(_read_unioned_trips(spark, data_dir), key_columns)


def identified_trips(
    spark: SparkSession, data_dir: str, files_before: date | None = None
) -> DataFrame:
    """Return deduplicated trips with a trip ID and payment type description.

    If `files_before` is set, only monthly files before that date are included.
    """
    payment_types = read_table(spark, data_dir, "payment_types")
    return models.build_identified_trips(
        _read_unioned_trips(spark, data_dir, files_before), payment_types
    )


def compute_trip_fact(
    spark: SparkSession, data_dir: str, files_before: date | None = None
) -> DataFrame:
    """Compute the trip fact table from `identified_trips` without writing it."""
    trips = identified_trips(spark, data_dir, files_before)
    return models.build_trip_fact(trips, _read_zone_dimension(spark, data_dir))


def trip_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip fact table directly from raw trips, without intermediate tables."""
    database = create_temp_database(spark, "star")
    return build.store_fact(
        compute_trip_fact(spark, data_dir), database, full_refresh=True
    )


def trip_fact_incremental(
    spark: SparkSession, data_dir: str, first_run_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Load the fact table from older monthly files, then run an incremental load on all files."""
    database = create_temp_database(spark, "star")
    build.store_fact(
        compute_trip_fact(spark, data_dir, files_before=first_run_before), database
    )
    return build.store_fact(compute_trip_fact(spark, data_dir), database).select(
        "service_type",
        "vendor_id",
        "pickup_datetime",
        "pickup_location_id",
        "pickup_zone",
        "dropoff_datetime",
        "total_amount",
    )


def trips_behind_mark(
    spark: SparkSession, data_dir: str, first_run_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Count the late-arriving trips an incremental run would skip, by service and month.

    Only a full refresh loads these trips.
    """
    existing_df = _read_unioned_trips(spark, data_dir, files_before=first_run_before)
    return reports.count_skipped_late_trips(
        _read_unioned_trips(spark, data_dir), existing_df
    )


def revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per zone and service from raw trips, without writing tables."""
    trips = models.deduplicate_trips(_read_unioned_trips(spark, data_dir))
    return models.monthly_revenue(
        models.with_zone(trips, _read_zone_dimension(spark, data_dir), "pickup")
    )


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension from staged trips, since deduplication never drops a vendor."""
    vendors = models.build_vendor_dimension(_read_unioned_trips(spark, data_dir))
    return create_temp_database(spark, "star").table("dim_vendors").replace(vendors)


def top_zones_in_year(
    spark: SparkSession,
    data_dir: str,
    service: Service = GREEN,
    year: int = 2020,
    count: int = 3,
) -> DataFrame:
    """Return the top pickup zones by revenue for the given service and year."""
    revenue = _compute_monthly_revenue(
        spark, data_dir, service, date(year, 1, 1), date(year + 1, 1, 1)
    )
    return reports.get_top_zones_by_revenue(
        revenue, staging.SERVICE_TYPES[service], year, count
    )


def trips_in_month(
    spark: SparkSession,
    data_dir: str,
    service: Service = GREEN,
    year: int = 2019,
    month: int = 10,
) -> DataFrame:
    """Count the deduplicated trips for the given service and month."""
    start = date(year, month, 1)
    revenue = _compute_monthly_revenue(
        spark, data_dir, service, start, next_month(start)
    )
    return reports.get_monthly_trip_total(
        revenue, staging.SERVICE_TYPES[service], year, month
    )


def _build_star_schema(spark: SparkSession, data_dir: str) -> build.Models:
    sources = Sources.from_dataset(spark, data_dir)
    return build.build_star_schema(sources, create_temp_database(spark, "star"))


def _staged(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    files_before: date | None = None,
) -> DataFrame:
    raw = read_trips(spark, data_dir, service)
    return _STAGING_FUNCTIONS[service](
        raw.filter(F.col("file_month") < files_before) if files_before else raw
    )


def _read_unioned_trips(
    spark: SparkSession, data_dir: str, files_before: date | None = None
) -> DataFrame:
    green_df, yellow_df = (
        _staged(spark, data_dir, service, files_before) for service in (GREEN, YELLOW)
    )
    return staging.union_services(green_df, yellow_df)


def _read_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_zone_dimension(read_table(spark, data_dir, "taxi_zones"))


def _compute_monthly_revenue(
    spark: SparkSession, data_dir: str, service: Service, start: date, end: date
) -> DataFrame:
    """Compute the monthly revenue model for a single service and date range."""
    staged_df = staging.with_service_type(_staged(spark, data_dir, service), service)
    in_range = in_interval(F.col("pickup_datetime"), start, end)
    trips = models.deduplicate_trips(staged_df.filter(in_range))
    return models.monthly_revenue(
        models.with_zone(trips, _read_zone_dimension(spark, data_dir), "pickup")
    )
