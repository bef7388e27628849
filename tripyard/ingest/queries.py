"""Ingestion jobs that read from a dataset directory. Each call writes to a new database."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.ingest import api_rides, csv_load, metrics, validated
from tripyard.ingest.monthly_merge import find_duplicate_ids, with_row_id_and_filename
from tripyard.schemas import FOR_HIRE, GREEN, YELLOW
from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sources import pages
from tripyard.sources.dataset import read_table, read_trips, trips_table_name
from tripyard.sources.jdbc import Connection, embedded_database, read_query
from tripyard.workspace import materialize, create_temp_database

_PICKUP_LOCATION_STATS_SQL = """
SELECT "pulocationid",
       SUM(CAST(1 AS BIGINT)) AS "trips",
       SUM(CAST(CASE WHEN "trip_distance" > 5.0 THEN 1 ELSE 0 END AS BIGINT)) AS "long_trips",
       MIN("lpep_pickup_datetime") AS "first_pickup",
       MAX("lpep_pickup_datetime") AS "last_pickup",
       MAX("tip_amount") AS "largest_tip"
FROM {table}
GROUP BY "pulocationid"
"""


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid yellow taxi CSV lines and return the rejected lines with their reasons."""
    table = create_temp_database(spark, "ingest").table("yellow_trips")
    csv_load.load_lines(
        read_table(spark, data_dir, "yellow_csv_lines"), table, append=True
    )
    return csv_load.get_rejects_table(table).read()


def csv_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load completeness and summary statistics for each yellow taxi CSV file."""
    return csv_load.profile_csv_load(read_table(spark, data_dir, "yellow_csv_lines"))


def recorded_api_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rides from recorded API responses, reading each feed up to its first empty page."""
    recorded_pages = read_table(spark, data_dir, "api_pages")
    feeds_table = create_temp_database(spark, "ingest").table("feeds")
    end_pages = feeds_table.replace(
        pages.find_end_pages(pages.with_status(recorded_pages))
    )
    return api_rides.parse_rides(pages.extract_page_records(recorded_pages, end_pages))


def api_rides_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, credit card share and tips of the recorded API rides."""
    return api_rides.summarize_rides(recorded_api_rides(spark, data_dir))


def trips_with_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green taxi trips with the row ID and filename that a monthly merge assigns."""
    return with_row_id_and_filename(
        read_trips(spark, data_dir, GREEN), GREEN, F.col("file_month"), "csv"
    )


def shared_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row IDs in yellow taxi trips to show what a monthly merge would skip."""
    return find_duplicate_ids(read_trips(spark, data_dir, YELLOW), YELLOW)


def validated_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow taxi months that pass validation and report why the others failed."""
    table = validated.get_published_table(
        create_temp_database(spark, "ingest"), "yellow_trips"
    )
    return validated.publish_months(read_trips(spark, data_dir, YELLOW), YELLOW, table)


def load_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every service, reload the green taxi trips and return the load metrics."""
    database = create_temp_database(spark, "ingest")
    for service in (YELLOW, GREEN, FOR_HIRE, GREEN):
        metrics.load_with_metrics(
            read_trips(spark, data_dir, service), database, trips_table_name(service)
        )
    return metrics.get_metrics_table(database).read()


def database_load_and_query(
    spark: SparkSession,
    data_dir: str,
    connection: Connection | None = None,
    table: str = "green_trips",
    batch_size: int = DatabaseTable.batch_size,
) -> DataFrame:
    """Overwrite a JDBC table with green trips and aggregate by pickup location in the database.

    Without a `connection`, falls back to an embedded database, which only works in local mode.
    """
    with (
        nullcontext(connection) if connection else embedded_database(spark)
    ) as database:
        DatabaseTable(database, table, batch_size).replace(
            read_trips(spark, data_dir, GREEN)
        )
        stats = read_query(
            spark, database, _PICKUP_LOCATION_STATS_SQL.format(table=table)
        )
        return materialize(stats).selectExpr(
            "pulocationid",
            "CAST(trips AS bigint)",
            "CAST(long_trips AS bigint)",
            "CAST(first_pickup AS timestamp_ntz)",
            "CAST(last_pickup AS timestamp_ntz)",
            "largest_tip",
        )
