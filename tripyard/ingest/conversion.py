"""Incrementally convert monthly CSV files to Parquet and load them into raw tables."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.reshape import count_by, union_all
from tripyard.schemas import DATE, INTEGER, TEXT, Service, build_schema
from tripyard.session import create_literal_df, run_concurrently
from tripyard.sinks.arrangement import as_given
from tripyard.sinks.partitions import by_column
from tripyard.sinks.tables import Database, Table
from tripyard.sources.csv_files import read_csv
from tripyard.sources.monthly import MonthlyFiles, source_month

CSV_EXTENSION_GLOB = "{csv,csv.gz}"

_LEDGER_SCHEMA = build_schema(
    table_name=TEXT, file_month=DATE, run=INTEGER, converted_rows=INTEGER
)
_REPORT_SCHEMA = (
    "table_name string, file_month date, converted_in_run int, row_count bigint, "
    "located_rows bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz"
)


def convert_and_load(
    files: MonthlyFiles,
    database: Database,
    services: Sequence[Service],
    years: Collection[int] | None = None,
) -> DataFrame:
    """Convert new months in the given years, rebuild the raw tables and return per-month stats.

    A month is marked as converted in the `converted_months` ledger table only after its files are
    committed. Partial output from an interrupted run is overwritten by the next run.
    """
    spark = database.spark
    ledger = database.table("converted_months")
    ledger.create(_LEDGER_SCHEMA)
    entries = ledger.read().collect()
    run_number = 1 + max((entry.run for entry in entries), default=0)
    converted_months = {(entry.table_name, entry.file_month) for entry in entries}

    def find_pending_files(service: Service) -> dict[date, str]:
        return {
            month: path
            for month, path in files.find(spark, service).items()
            if (years is None or month.year in years)
            and (_raw_table_name(service), month) not in converted_months
        }

    pending = {
        service: paths for service in services if (paths := find_pending_files(service))
    }
    if pending:
        new_entries = run_concurrently(
            spark,
            (partial(_convert_to_parquet, database, *job) for job in pending.items()),
        )
        ledger.append(union_all(new_entries).withColumn("run", F.lit(run_number)))

    converted_tables = {name for name, _ in converted_months}
    services_to_load = (
        service
        for service in services
        if service in pending or _raw_table_name(service) in converted_tables
    )
    reports = run_concurrently(
        spark,
        (
            partial(_load_raw_table, database, service, ledger)
            for service in services_to_load
        ),
    )
    return create_literal_df(
        spark, (row for report in reports for row in report), _REPORT_SCHEMA
    )


def get_converted_table(database: Database, service: Service) -> Table:
    """Return a service's month-partitioned Parquet table. Monthly input files need no shuffle."""
    return database.table(
        f"{service.name}_converted", by_column("file_month"), arrange=as_given
    )


def get_raw_table(database: Database, service: Service) -> Table:
    """Return a service's raw table of all converted months, partitioned by month for pruning."""
    return database.table(
        _raw_table_name(service), by_column("file_month"), arrange=as_given
    )


def _raw_table_name(service: Service) -> str:
    return f"{service.name}_tripdata"


def _convert_to_parquet(
    database: Database, service: Service, paths: dict[date, str]
) -> DataFrame:
    """Convert the monthly CSV files to Parquet and return their ledger entries."""
    spark = database.spark
    table = get_converted_table(database, service)
    trips = read_csv(spark, list(paths.values()), service.schema)
    table.replace_partitions(trips.withColumn("file_month", source_month()))

    partitions = [(month,) for month in paths]
    counts = count_by(
        table.read_partitions(partitions), "file_month", name="converted_rows"
    )
    entries = create_literal_df(spark, partitions, "file_month date").join(
        counts, "file_month", "left"
    )
    return entries.fillna(0).withColumn("table_name", F.lit(_raw_table_name(service)))


def _load_raw_table(database: Database, service: Service, ledger: Table) -> list[tuple]:
    """Overwrite the raw table, reconcile row counts with the ledger and return per-month stats."""
    table_name = _raw_table_name(service)
    entries = ledger.read().filter(F.col("table_name") == table_name).collect()
    trips = get_converted_table(database, service).read_partitions(
        [(e.file_month,) for e in entries]
    )
    stats = (
        get_raw_table(database, service)
        .replace(trips)
        .groupBy("file_month")
        .agg(
            F.count("*"),
            F.count("pulocationid"),
            F.min(service.pickup),
            F.max(service.pickup),
        )
    )
    stats_by_month = {month: values for month, *values in stats.collect()}

    report = []
    for entry in entries:
        row_count, *other_stats = stats_by_month.get(
            entry.file_month, (0, 0, None, None)
        )
        if row_count != entry.converted_rows:
            raise RuntimeError(
                f"{table_name} holds {row_count} rows of {entry.file_month:%Y-%m}, "
                f"but {entry.converted_rows} were converted"
            )
        report.append(
            (table_name, entry.file_month, entry.run, row_count, *other_stats)
        )
    return report
