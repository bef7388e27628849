"""Read a dataset: a folder that stores each raw input as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.schemas import Service


def trips_table_name(service: Service) -> str:
    """Return the name of a service's raw trips table."""
    return f"{service.name}_trips"


TABLES = {
    **{
        trips_table_name(service): schemas.build_schema(
            service.schema, file_month=schemas.DATE
        )
        for service in schemas.SERVICES.values()
    },
    "trip_extracts": schemas.LANDED_TRIPS_SCHEMA,
    "yellow_csv_lines": schemas.CSV_LINES_SCHEMA,
    "green_ride_messages": schemas.MESSAGES_SCHEMA,
    "yellow_ride_messages": schemas.MESSAGES_SCHEMA,
    "api_pages": schemas.API_PAGES_SCHEMA,
    "tip_requests": schemas.TIP_REQUESTS_SCHEMA,
    "taxi_zones": schemas.ZONES_SCHEMA,
    "payment_types": schemas.PAYMENT_TYPES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read a service's raw trips."""
    return read_table(spark, data_dir, trips_table_name(service))
