"""Build warehouse tables from a service's source files and query them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.reshape import count_by, union_all
from tripyard.plans.star_schema.staging import build_staging_query
from tripyard.schemas import Service
from tripyard.sinks.definitions import (
    DefinitionCatalog,
    register_definitions,
    definition_ref,
)
from tripyard.sinks.tables import Database
from tripyard.warehouse.layout import DailyTable, create_external_table


@dataclass(frozen=True)
class Warehouse:
    """A service's trips as an external table, an unpartitioned copy and a day-partitioned table."""

    external: DataFrame
    plain: DataFrame
    daily: DailyTable


def create_external_and_stored_tables(
    database: Database, service: Service, patterns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Create and return an external table over CSV or Parquet files and a materialized copy."""
    name = f"{service.name}_tripdata"
    external = create_external_table(
        database, f"{name}_external", patterns, service.schema
    )
    return external, DefinitionCatalog(database).copy(f"{name}_plain", external)


def build_warehouse(
    database: Database,
    service: Service,
    patterns: Sequence[str],
    time_column: str,
    cluster_by: Sequence[str] = (),
) -> Warehouse:
    """Load files into `<service>_tripdata_partitioned` via external and unpartitioned tables."""
    external, unpartitioned = create_external_and_stored_tables(
        database, service, patterns
    )
    daily = DailyTable(
        database, f"{service.name}_tripdata_partitioned", time_column, tuple(cluster_by)
    )
    return Warehouse(external, unpartitioned, daily.store(unpartitioned))


def create_service_tables(
    database: Database, service: Service, patterns: Sequence[str]
) -> None:
    """Create a service's external table, a materialized copy of it, and a staging view over it."""
    external, _ = create_external_and_stored_tables(database, service, patterns)
    query = build_staging_query(service, external.schema)
    source = definition_ref(f"{service.name}_tripdata_external")
    DefinitionCatalog(database).view(f"stg_{service.name}", query.sql(source))


def describe_service_tables(
    spark: SparkSession, folder: str, services: Sequence[Service]
) -> DataFrame:
    """Register the objects `create_service_tables` saved in `folder` and report current stats.

    A materialized copy that lags behind its external table needs to be refreshed.
    """

    def compute_stats(
        service: Service, kind: str, name: str, location_column: str, pickup_column: str
    ) -> DataFrame:
        return spark.table(name).agg(
            F.lit(service.name).alias("service"),
            F.lit(kind).alias("object_kind"),
            F.count("*").alias("row_count"),
            F.count_distinct(location_column).alias("pickup_locations"),
            F.max(pickup_column).alias("last_pickup"),
        )

    register_definitions(spark, folder)
    return union_all(
        compute_stats(service, *table_spec)
        for service in services
        for table_spec in (
            (
                "external",
                f"{service.name}_tripdata_external",
                "pulocationid",
                service.pickup,
            ),
            ("view", f"stg_{service.name}", "pickup_location_id", "pickup_datetime"),
            ("copy", f"{service.name}_tripdata_plain", "pulocationid", service.pickup),
        )
    )


def compare_pickup_location_counts(external: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare trip counts per pickup location in an external table and its materialized copy."""
    combined = external.select(
        "pulocationid", F.lit(True).alias("is_external")
    ).unionByName(stored.select("pulocationid", F.lit(False).alias("is_external")))
    return combined.groupBy("pulocationid").agg(
        F.count_if("is_external").alias("external_trips"),
        F.count_if(~F.col("is_external")).alias("stored_trips"),
    )


def summarize_for_hire_bases(
    for_hire: Warehouse, bases: Sequence[str], first: date, last: date
) -> DataFrame:
    """Return one row counting all trips, distinct bases, and trips by `bases` in the date range."""
    base = F.col("dispatching_base_num")
    base_trip_count = count_by(
        for_hire.daily.on_days(first, last).filter(base.isin(list(bases)))
    )
    totals = for_hire.plain.agg(
        F.count("*").alias("total_rows"), F.count_distinct(base).alias("distinct_bases")
    )
    return totals.withColumn("listed_base_trips", base_trip_count.scalar())
