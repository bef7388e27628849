"""Build and materialize the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import Moment
from tripyard.plans.star_schema import models, staging
from tripyard.plans.star_schema.data_tests import build_data_tests
from tripyard.quality.checks import report_failures, run_checks
from tripyard.quality.schema_guard import validate_schema
from tripyard.schemas import FOR_HIRE, GREEN, YELLOW, ZONES_SCHEMA, Service
from tripyard.session import run_concurrently
from tripyard.sinks.definitions import DefinitionCatalog, Projection
from tripyard.sinks.loads import merge_newer
from tripyard.sinks.partitions import by_month
from tripyard.sinks.tables import Database, Table
from tripyard.sources.csv_files import read_csv
from tripyard.sources.dataset import read_table, read_trips

type Target = Literal["prod", "dev"]
type Models = dict[str, DataFrame]

DEV_SAMPLE_RANGE = (date(2019, 1, 1), date(2019, 2, 1))

# Fact table property holding the first month whose summaries may be stale. Unset after a rebuild.
_SUMMARY_WATERMARK_PROPERTY = "tripyard.summarized_before"


@dataclass(frozen=True)
class Sources:
    """Raw trips for the three services, plus the two lookup tables.

    `names` maps a service to the SQL relation for its trips. Those services get persistent staging
    views; views backed only by a DataFrame are session-scoped.
    """

    yellow: DataFrame
    green: DataFrame
    for_hire: DataFrame
    zones: DataFrame
    payment_types: DataFrame
    names: Mapping[Service, str] = field(default_factory=dict)

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the sources from a dataset directory."""
        return cls(
            yellow=read_trips(spark, data_dir, YELLOW),
            green=read_trips(spark, data_dir, GREEN),
            for_hire=read_trips(spark, data_dir, FOR_HIRE),
            zones=read_table(spark, data_dir, "taxi_zones"),
            payment_types=read_table(spark, data_dir, "payment_types"),
        )

    def picked_up_in(self, start: Moment, end: Moment) -> "Sources":
        """Return a copy of the sources with trips filtered to `start <= pickup < end`."""

        def build_filter(service: Service) -> Projection:
            start_sql, end_sql = (f"TIMESTAMP_NTZ '{bound}'" for bound in (start, end))
            return Projection(
                ["*"],
                f"{service.pickup} >= {start_sql} AND {service.pickup} < {end_sql}",
            )

        return replace(
            self,
            yellow=build_filter(YELLOW).of(self.yellow),
            green=build_filter(GREEN).of(self.green),
            for_hire=build_filter(FOR_HIRE).of(self.for_hire),
            names={
                service: f"({build_filter(service).sql(name)})"
                for service, name in self.names.items()
            },
        )


def build_star_schema(
    sources: Sources,
    database: Database,
    target: Target = "prod",
    full_refresh: bool = False,
) -> Models:
    """Build every model, then run the data tests and log any failures.

    Test failures do not fail the build. The results are stored and returned as `data_tests`.
    """
    sources, database = select_target(sources, database, target)
    built_models = build_models(sources, database, full_refresh)
    test_results = database.table("data_tests").replace(
        run_checks(built_models, build_data_tests())
    )
    report_failures(test_results)
    return {**built_models, "data_tests": test_results}


def select_target(
    sources: Sources, database: Database, target: Target
) -> tuple[Sources, Database]:
    """Return the target's sources and database. `dev` uses one month and a separate database."""
    if target == "dev":
        return sources.picked_up_in(*DEV_SAMPLE_RANGE), database.sibling("dev")
    if target == "prod":
        return sources, database
    raise ValueError(f"unknown target {target!r}; use 'prod' or 'dev'")


def build_models(
    sources: Sources, database: Database, full_refresh: bool = False
) -> Models:
    """Publish the staging views, write every table, and return them all by name."""

    def create_staging_view(service: Service, raw_df: DataFrame) -> DataFrame:
        name = f"stg_{service.name}"
        query = staging.build_staging_query(service, raw_df.schema)
        if service in sources.names:
            return DefinitionCatalog(database).view(
                name, query.sql(sources.names[service])
            )
        return database.publish_view(name, query.of(raw_df))

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return database.table(name).replace(df)

    green = create_staging_view(GREEN, sources.green)
    yellow = create_staging_view(YELLOW, sources.yellow)
    for_hire = create_staging_view(FOR_HIRE, sources.for_hire)
    unioned_trips, payment_types, zones = run_concurrently(
        database.spark,
        [
            lambda: materialize(
                "int_trips_unioned", staging.union_services(green, yellow)
            ),
            lambda: materialize("seed_payment_types", sources.payment_types),
            lambda: store_zones(sources.zones, database),
        ],
    )
    trips = materialize(
        "int_trips", models.build_identified_trips(unioned_trips, payment_types)
    )
    fact_df = store_fact(models.build_trip_fact(trips, zones), database, full_refresh)
    revenue, vendors = store_summaries(database)
    return {
        "payment_types": payment_types,
        "stg_green": green,
        "stg_yellow": yellow,
        "stg_fhv": for_hire,
        "int_trips_unioned": unioned_trips,
        "int_trips": trips,
        "fct_trips": fact_df,
        "dim_zones": zones,
        "dim_vendors": vendors,
        "monthly_revenue": revenue,
    }


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV, mapping its four columns by position and ignoring header names."""
    return read_csv(spark, path, ZONES_SCHEMA, line_breaks=True, check_header=False)


def store_zones(lookup_df: DataFrame, database: Database) -> DataFrame:
    """Overwrite the zone lookup table and its derived dimension, and return the dimension."""
    seed_df = database.table("seed_zones").replace(lookup_df)
    return database.table("dim_zones").replace(models.build_zone_dimension(seed_df))


def fact_table(database: Database) -> Table:
    """Return the trip fact table, partitioned by pickup month."""
    return database.table("fct_trips", by_month("pickup_datetime", "pickup_month"))


def store_fact(
    fact_df: DataFrame, database: Database, full_refresh: bool = False
) -> DataFrame:
    """Load the full fact table on the first run, then merge only trips after its latest pickup.

    The input is validated against the declared schema before anything is written.
    """
    validate_schema(fact_df, models.FACT_SCHEMA)
    table = fact_table(database)
    merge_newer(fact_df, table, ["trip_id"], "pickup_datetime", full_refresh)
    return table.read()


def store_summaries(database: Database) -> list[DataFrame]:
    """Refresh monthly revenue and the vendor dimension from the fact table, and return both.

    Merges only add trips in the latest stored month or later, so older months are not rescanned.
    """
    fact = fact_table(database)
    revenue = database.table("monthly_revenue")
    vendors = database.table("dim_vendors")
    watermark = (
        revenue.exists()
        and vendors.exists()
        and fact.get_property(_SUMMARY_WATERMARK_PROPERTY)
    )
    if watermark:
        trips = fact.read_around("pickup_datetime", watermark, datetime.max)
        is_finalized = F.coalesce(
            F.col("revenue_month") < F.lit(watermark).cast("date"), F.lit(True)
        )
        revenue_df = (
            revenue.read()
            .filter(is_finalized)
            .unionByName(models.monthly_revenue(trips))
        )
        vendor_ids = vendors.read().select("vendor_id").union(trips.select("vendor_id"))
    else:
        revenue_df, vendor_ids = models.monthly_revenue(fact.read()), fact.read()
    vendors_df = models.build_vendor_dimension(vendor_ids)
    write_tasks = [
        lambda: revenue.replace(revenue_df),
        lambda: vendors.replace(vendors_df),
    ]
    summaries = run_concurrently(database.spark, write_tasks)
    if latest_month := revenue.latest("revenue_month"):
        fact.set_property(_SUMMARY_WATERMARK_PROPERTY, str(latest_month))
    return summaries
