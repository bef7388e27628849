"""Date-range refresh: ingest monthly files, then rebuild that range of staging and the report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numbers import exact_sum
from tripyard.functions.times import Moment, day_of, in_interval
from tripyard.operators.joins import with_lookup
from tripyard.operators.ranking import deduplicate_by_key, largest, smallest
from tripyard.plans.extracts import landing
from tripyard.quality.checks import report_failures, run_checks
from tripyard.schemas import NUMBER, YELLOW, Service
from tripyard.sinks.loads import replace_interval
from tripyard.sinks.partitions import by_month, by_year
from tripyard.sinks.tables import Database, Table
from tripyard.sources.monthly import MonthlyFiles


def staging_table(database: Database) -> Table:
    """Return the staging table of cleaned trips with payment type names."""
    return database.table("staged_trips", by_month("pickup_datetime", "pickup_month"))


def report_table(database: Database) -> Table:
    """Return the daily report table."""
    return database.table("daily_report", by_year("pickup_date", "pickup_year"))


def check_log_table(database: Database) -> Table:
    """Return the table that logs landing check results for the rows added by each refresh."""
    return database.table("landing_check_log")


def aggregate_check_results(database: Database) -> DataFrame:
    """Aggregate logged check results across all refreshes without scanning the landing table."""
    grouped_results = (
        check_log_table(database)
        .read()
        .groupBy("table_name", "column_name", "check_name")
    )
    return grouped_results.agg(
        F.sum("observed").alias("observed"), F.every("passed").alias("passed")
    )


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Return the latest version of each trip with non-null key columns and a non-negative fare."""
    valid_df = extracts.dropna(subset=landing.TRIP_KEY).filter(
        F.col("fare_amount") >= 0
    )
    order_by = largest("extracted_at") + smallest("taxi_type", "payment_type")
    return deduplicate_by_key(valid_df, landing.TRIP_KEY, order_by)


def with_payment_name(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add `payment_type_name`, which is null for codes missing from the lookup."""
    column_mapping = {"payment_type_name": "description"}
    return with_lookup(
        df, "payment_type", payment_types, "payment_type", **column_mapping
    )


def daily_report(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and fares by day, service and payment type (and name, if present)."""
    payment_cols = [
        name for name in ("payment_type", "payment_type_name") if name in trips.columns
    ]
    pickup_date = day_of(F.col("pickup_datetime")).alias("pickup_date")
    return trips.groupBy(pickup_date, "taxi_type", *payment_cols).agg(
        F.count("*").alias("trip_count"),
        exact_sum("fare_amount").cast(NUMBER).alias("fare_total"),
    )


def reload_staging(
    extracts: DataFrame,
    payment_types: DataFrame,
    table: Table,
    start: Moment,
    end: Moment,
) -> None:
    """Recompute the staged trips with `start <= pickup < end`, leaving other rows unchanged."""
    trips = with_payment_name(clean_extracts(extracts), payment_types)
    replace_interval(trips, table, "pickup_datetime", start, end)


def reload_report(trips: DataFrame, table: Table, start: date, end: date) -> None:
    """Recompute the report for `start <= pickup_date < end`, leaving other dates unchanged."""
    interval_trips = trips.filter(in_interval(F.col("pickup_datetime"), start, end))
    replace_interval(daily_report(interval_trips), table, "pickup_date", start, end)


def store_payment_lookup(payment_types: DataFrame, database: Database) -> DataFrame:
    """Validate and overwrite the payment lookup. Reject duplicate codes to prevent join fan-out."""
    check_results = run_checks(
        {landing.PAYMENT_LOOKUP_TABLE: payment_types}, landing.lookup_checks()
    )
    if failures := report_failures(check_results):
        raise ValueError(
            f"the payment lookup fails {[row.check_name for row in failures]}"
        )
    return database.table("payment_lookup").replace(payment_types)


def refresh_date_range(
    files: MonthlyFiles,
    payment_types: DataFrame,
    database: Database,
    start: date,
    end: date,
    services: Sequence[Service] = (YELLOW,),
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the landing, staging and report tables for one interval, and return the report.

    A rerun appends the files to landing again but is idempotent for staging and the report. With
    `full_refresh`, all three tables and the check log are truncated first.
    """
    lookup_df = store_payment_lookup(payment_types, database)
    staging = staging_table(database)
    report = report_table(database)
    if full_refresh:
        for table in (
            landing.landing_table(database),
            check_log_table(database),
            staging,
            report,
        ):
            if table.exists():
                table.clear()

    new_df = landing.read_extracts(database.spark, files, start, end, services)
    landing_table = landing.append_to_landing(new_df, database)
    check_log_table(database).append(
        run_checks({landing.LANDING_TABLE: new_df}, landing.landing_checks())
    )
    report_failures(aggregate_check_results(database))

    reload_staging(
        landing_table.read_around("pickup_datetime", start, end),
        lookup_df,
        staging,
        start,
        end,
    )
    reload_report(
        staging.read_around("pickup_datetime", start, end), report, start, end
    )
    return report.read()
