"""Loads and checks on a dataset's landed extracts. Each load uses a new temporary database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.numbers import exact_sum, round_to_cents
from tripyard.functions.times import month_of, timestamp_literal
from tripyard.operators.joins import anti_join
from tripyard.operators.reshape import union_all
from tripyard.plans.extracts import landing, merges, refresh
from tripyard.quality.checks import find_failing_rows, run_checks
from tripyard.schemas import GREEN, LANDED_TRIPS_SCHEMA, YELLOW
from tripyard.sinks.loads import reload_with_backup
from tripyard.sinks.tables import Table
from tripyard.sources.dataset import read_table, read_trips
from tripyard.workspace import create_temp_database

NEW_SINCE = date(2022, 4, 1)


def harmonized_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw yellow and green trips using the landing table's column names."""
    return union_all(
        landing.harmonize_trips(read_trips(spark, data_dir, service), service)
        for service in (YELLOW, GREEN)
    )


def cleaned_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each valid landed trip, with its payment type name."""
    trips = refresh.clean_extracts(read_table(spark, data_dir, landing.LANDING_TABLE))
    return refresh.with_payment_name(
        trips, read_table(spark, data_dir, landing.PAYMENT_LOOKUP_TABLE)
    )


def full_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and fares by day, service and payment type across all extracts."""
    return refresh.daily_report(cleaned_extracts(spark, data_dir))


def ingest_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the landing table and the payment lookup, and return the results."""
    table_names = (landing.LANDING_TABLE, landing.PAYMENT_LOOKUP_TABLE)
    checks = [
        *landing.landing_checks(),
        *landing.strict_landing_checks(),
        *landing.lookup_checks(),
    ]
    return run_checks(
        {name: read_table(spark, data_dir, name) for name in table_names}, checks
    )


def ingest_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that fail a column check, once per failed check."""
    return find_failing_rows(
        read_table(spark, data_dir, landing.LANDING_TABLE), landing.landing_checks()
    )


def unseen_trips(
    spark: SparkSession, data_dir: str, new_since: date = NEW_SINCE
) -> DataFrame:
    """Return rows extracted on or after `new_since` whose trip key is not in an earlier extract."""
    previous_df, new_df = _split_extracts(
        read_table(spark, data_dir, landing.LANDING_TABLE), new_since
    )
    return anti_join(
        new_df, previous_df, landing.TRIP_KEY, nulls_match=False, skewed=True
    )


def interval_staging_reload(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 1, 1),
    end: date = date(2022, 2, 1),
    new_since: date = NEW_SINCE,
) -> DataFrame:
    """Stage the extracts before `new_since`, then reprocess one interval using all extracts."""
    extracts = read_table(spark, data_dir, landing.LANDING_TABLE)
    payment_types = read_table(spark, data_dir, landing.PAYMENT_LOOKUP_TABLE)
    previous_df, _ = _split_extracts(extracts, new_since)

    table = refresh.staging_table(create_temp_database(spark, "extracts"))
    table.replace(
        refresh.with_payment_name(refresh.clean_extracts(previous_df), payment_types)
    )
    refresh.reload_staging(extracts, payment_types, table, start, end)
    return table.read()


def daily_report_reload(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 2, 1),
    end: date = date(2022, 4, 1),
    new_since: date = NEW_SINCE,
) -> DataFrame:
    """Report on the extracts before `new_since`, then refresh a date range using all extracts."""
    extracts = read_table(spark, data_dir, landing.LANDING_TABLE)
    previous_df, _ = _split_extracts(extracts, new_since)

    table = refresh.report_table(create_temp_database(spark, "extracts"))
    table.replace(refresh.daily_report(refresh.clean_extracts(previous_df)))
    refresh.reload_report(refresh.clean_extracts(extracts), table, start, end)
    return table.read()


def trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extraction run, in order, into a table with one row per trip."""
    table = merges.keyed_trips_table(create_temp_database(spark, "extracts"))
    for batch in merges.iter_extraction_runs(
        read_table(spark, data_dir, landing.LANDING_TABLE)
    ):
        merges.merge_extract(batch, table)
    table.create(LANDED_TRIPS_SCHEMA)
    return table.read()


def month_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extraction run in order, overwriting its service and month partitions."""
    table = merges.monthly_trips_table(create_temp_database(spark, "extracts"))
    table.create(LANDED_TRIPS_SCHEMA)
    for batch in merges.iter_extraction_runs(
        read_table(spark, data_dir, landing.LANDING_TABLE)
    ):
        merges.reload_months(batch, table)
    return table.scan().select("pickup_month", *LANDED_TRIPS_SCHEMA.names)


def load_content_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which services and months have changed at the source since their first extraction."""
    extracts = read_table(spark, data_dir, landing.LANDING_TABLE)
    return merges.reconcile_first_loads(
        extracts, create_temp_database(spark, "extracts")
    )


def backup_then_refill(
    spark: SparkSession, data_dir: str, new_since: date = NEW_SINCE
) -> DataFrame:
    """Back up a table of earlier extracts, reload it with new ones, and return metrics for both."""
    previous_df, new_df = _split_extracts(
        read_table(spark, data_dir, landing.LANDING_TABLE), new_since
    )
    table = create_temp_database(spark, "extracts").table("trips")
    table.replace(previous_df)
    backup = reload_with_backup(new_df, table, label=f"{new_since:%Y_%m}")
    return union_all(map(_compute_monthly_metrics, (table, backup)))


def _split_extracts(
    extracts: DataFrame, new_since: date
) -> tuple[DataFrame, DataFrame]:
    is_new = F.col("extracted_at") >= timestamp_literal(new_since)
    return extracts.filter(~is_new), extracts.filter(is_new)


def _compute_monthly_metrics(table: Table) -> DataFrame:
    month = month_of(F.col("pickup_datetime")).alias("pickup_month")
    metrics = (
        table.read()
        .groupBy("taxi_type", month)
        .agg(
            F.count("*").alias("row_count"),
            round_to_cents(exact_sum("fare_amount")).alias("fare_total"),
        )
    )
    return metrics.select(F.lit(table.name.rpartition(".")[2]).alias("table_name"), "*")
