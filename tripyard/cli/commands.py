"""CLI commands. Each takes the database first; the remaining parameters become CLI arguments."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame

from tripyard import storage
from tripyard.catalog import QUERIES
from tripyard.functions.names import quoted
from tripyard.functions.times import utc_now
from tripyard.ingest import (
    api_rides,
    conversion,
    csv_load,
    file_load,
    metrics,
    validated,
)
from tripyard.ingest.monthly_merge import MonthlyMerge
from tripyard.ml import features, serving, training
from tripyard.ml.model import TipModel
from tripyard.operators.reshape import count_table_rows
from tripyard.plans.extracts import landing, merges, refresh
from tripyard.plans.star_schema.build import (
    Sources,
    Target,
    build_star_schema,
    read_zone_file,
)
from tripyard.plans.star_schema.reports import (
    get_top_zones_by_revenue,
    get_monthly_trip_total,
)
from tripyard.quality import audits, reconciliation
from tripyard.schemas import FOR_HIRE, GREEN, SERVICES, YELLOW, Service
from tripyard.session import create_literal_df, clone_session
from tripyard.sinks.definitions import DefinitionCatalog
from tripyard.sinks.files import get_file_sizes, write_balanced_files
from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sinks.loads import reload_with_backup
from tripyard.sinks.tables import Database, Table
from tripyard.sources.jdbc import Connection, read_query
from tripyard.sources.monthly import MonthlyFiles
from tripyard.streaming import copy_jobs, reports, revision_job, session_job
from tripyard.streaming.consumer import Consumer
from tripyard.streaming.topics import StartMode, Topic
from tripyard.streaming.window_jobs import WINDOW_JOBS
from tripyard.warehouse.builds import (
    build_warehouse,
    create_service_tables,
    describe_service_tables,
)

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

STREAM_JOBS: dict[str, Callable[[Consumer, Database], DataFrame]] = {
    **{name: job.run for name, job in WINDOW_JOBS.items()},
    "zone_sessions": session_job.run_sessions,
    "revised_zone_revenue": revision_job.run_revisions,
    "green_rides": copy_jobs.drain_green_rides,
    "yellow_rides": copy_jobs.copy_yellow_rides,
    "message_archive": copy_jobs.archive_messages,
}

DATABASE_JOBS: dict[str, Callable[[Consumer, DatabaseTable], None]] = {
    **{name: job.run_into for name, job in WINDOW_JOBS.items()},
    "zone_sessions": session_job.keep_sessions,
    "green_rides": copy_jobs.drain,
    "yellow_rides": copy_jobs.pass_through,
}

STREAM_REPORTS: dict[
    str, tuple[Callable[[Database], Table], Callable[[DataFrame], DataFrame]]
] = {
    "peak_hours": (WINDOW_JOBS["zone_counts"].table, reports.hours_by_demand),
    "busiest_slots": (WINDOW_JOBS["zone_counts"].table, reports.busiest_slots),
    "earliest_slots": (WINDOW_JOBS["zone_counts"].table, reports.earliest_slots_of_day),
    "longest_session": (session_job.sessions_table, reports.longest_session),
    "best_tip_hour": (WINDOW_JOBS["hourly_tips"].table, reports.most_tipped_hour),
    "zone_peaks": (
        WINDOW_JOBS["sliding_zone_demand"].table,
        reports.peak_window_per_zone,
    ),
}


class ChecksFailed(Exception):
    """Raised when a command completes but its data quality checks fail."""

    def __init__(self, report: DataFrame):
        super().__init__("data checks failed")
        self.report = report


def command[Function: Callable](function: Function) -> Function:
    """Register a function as a CLI command."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(database: Database, name: Literal[*QUERIES], data_dir: str) -> DataFrame:
    """Run a predefined query over a dataset folder."""
    return QUERIES[name](database.spark, data_dir)


@command
def load_csv(
    database: Database, table: Table, paths: Sequence[str], service: Service = YELLOW
) -> DataFrame:
    """Overwrite a table with valid CSV rows and write invalid rows to its rejects table."""
    csv_load.load_csv_files(paths, table, service)
    return _count_table_rows(table, csv_load.get_rejects_table(table))


@command
def load_csv_month(
    database: Database,
    table: Table,
    root: str,
    year: int,
    month: int,
    service: Service = YELLOW,
) -> DataFrame:
    """Run load-csv on a single monthly file in a folder."""
    csv_load.load_csv_month(root, year, month, table, service)
    return _count_table_rows(table, csv_load.get_rejects_table(table))


@command
def load_file(database: Database, table: str, path: str) -> DataFrame:
    """Overwrite a table from a .parquet or .csv file and record load metrics."""
    metrics.load_with_metrics(
        file_load.read_file(database.spark, path), database, table
    )
    return (
        metrics.get_metrics_table(database)
        .read()
        .orderBy("load_number", ascending=False)
    )


@command
def load_zones(database: Database, path: str) -> DataFrame:
    """Overwrite the taxi_zones table from the zone lookup CSV file."""
    return database.table("taxi_zones").replace(read_zone_file(database.spark, path))


@command
def load_drifting(
    database: Database, table: Table, patterns: Sequence[str]
) -> DataFrame:
    """Overwrite a table from monthly Parquet files with schema drift."""
    file_load.load_files_with_schema_drift(patterns, table)
    return _count_table_rows(table)


@command
def load_api(database: Database, table: Table, urls: Sequence[str]) -> DataFrame:
    """Overwrite a table with rides from paginated API endpoints. Each URL must contain {page}."""
    endpoints_df = create_literal_df(
        database.spark, enumerate(urls, start=1), "feed_id bigint, url string"
    )
    return api_rides.load_rides(endpoints_df, table)


@command
def merge_month(
    database: Database,
    root: str,
    service: Service,
    year: int,
    month: int,
    extension: str = "csv",
) -> DataFrame:
    """Merge one monthly CSV file, inserting only rows that are not already in the table."""
    return MonthlyMerge(MonthlyFiles(root, extension), service, database).load_month(
        year, month
    )


@command
def backfill(
    database: Database,
    root: str,
    service: Service,
    first: date,
    last: date,
    extension: str = "csv",
) -> DataFrame:
    """Run merge-month for a range of months in a single pass."""
    return MonthlyMerge(MonthlyFiles(root, extension), service, database).backfill(
        first, last
    )


@command
def convert(
    database: Database,
    root: str,
    services: Sequence[Service] = tuple(SERVICES.values()),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Convert new monthly CSVs (plain or gzip) to Parquet and rebuild each service's raw table."""
    files = MonthlyFiles(root, conversion.CSV_EXTENSION_GLOB)
    return conversion.convert_and_load(files, database, services, years)


@command
def publish_months(
    database: Database, trips: DataFrame, table: str, service: Service = YELLOW
) -> DataFrame:
    """Publish the trips for each file_month that passes validation."""
    return validated.publish_months(
        trips, service, validated.get_published_table(database, table)
    )


@command
def to_database(
    database: Database,
    rows: DataFrame,
    url: str,
    table: str,
    batch_size: int = DatabaseTable.batch_size,
    properties_file: str | None = None,
) -> None:
    """Overwrite a JDBC table. The properties file lists JDBC properties as key=value lines."""
    DatabaseTable(_build_connection(url, properties_file), table, batch_size).replace(
        rows
    )


@command
def from_database(
    database: Database, url: str, sql: str, properties_file: str | None = None
) -> DataFrame:
    """Push a query down to a relational database over JDBC and read the result."""
    return read_query(database.spark, _build_connection(url, properties_file), sql)


@command
def land(
    database: Database,
    root: str,
    start: date,
    end: date,
    services: Sequence[Service] = (YELLOW,),
) -> DataFrame:
    """Append the monthly Parquet files for a date range to the landing table."""
    files = MonthlyFiles(root, "parquet")
    return _count_table_rows(landing.land_months(files, database, start, end, services))


@command
def refresh_range(
    database: Database,
    root: str,
    payment_types: DataFrame,
    start: date,
    end: date,
    services: Sequence[Service] = (YELLOW,),
    full_refresh: bool = False,
) -> DataFrame:
    """Land a date range, then refresh the cleaned trips and daily report for that range."""
    files = MonthlyFiles(root, "parquet")
    return refresh.refresh_date_range(
        files, payment_types, database, start, end, services, full_refresh
    )


@command
def merge_extracts(
    database: Database,
    extracts: DataFrame,
    table: str,
    by: Literal["trip", "month"] = "trip",
) -> DataFrame:
    """Merge extraction runs into a table by upserting trips or overwriting whole months."""
    if by == "trip":
        target_table = merges.keyed_trips_table(database, table)
        load_batch = merges.merge_extract
    else:
        target_table = merges.monthly_trips_table(database, table)
        load_batch = merges.reload_months
    for batch in merges.iter_extraction_runs(extracts):
        load_batch(batch, target_table)
    return _count_table_rows(target_table)


@command
def refill(
    database: Database, rows: DataFrame, table: Table, backup_label: str
) -> DataFrame:
    """Back up a table, then overwrite its rows."""
    return _count_table_rows(table, reload_with_backup(rows, table, backup_label))


@command
def warehouse(
    database: Database,
    service: Service,
    patterns: Sequence[str],
    partition_by: Literal["pickup", "dropoff"] = "pickup",
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Load a service's files into an unpartitioned table and a table partitioned by day."""
    tables = build_warehouse(
        database, service, patterns, getattr(service, partition_by), cluster_by
    )
    return tables.daily.partition_listing()


@command
def define(database: Database, service: Service, patterns: Sequence[str]) -> DataFrame:
    """Create a persistent external table, staging view and materialized table for a service."""
    create_service_tables(database, service, patterns)
    cloned_session = clone_session(database.spark, {})
    return describe_service_tables(
        cloned_session, DefinitionCatalog(database).folder, [service]
    )


@command
def even_files(
    database: Database, rows: DataFrame, path: str, files: int = 4
) -> DataFrame:
    """Overwrite a folder with a given number of evenly sized Parquet files."""
    write_balanced_files(rows, path, files)
    return get_file_sizes(database.spark, path)


@command
def star_schema(
    database: Database,
    zones: DataFrame,
    payment_types: DataFrame,
    yellow: str,
    green: str,
    for_hire: str,
    target: Target = "prod",
    full_refresh: bool = False,
) -> DataFrame:
    """Build the star schema and run its data tests. Fail if any test fails."""
    trip_sources = {YELLOW: yellow, GREEN: green, FOR_HIRE: for_hire}
    identifiers = {
        service: name
        for service, source in trip_sources.items()
        if (name := _resolve_sql_identifier(source, database))
    }
    trip_dfs = (
        read_table_or_file(source, database) for source in trip_sources.values()
    )
    sources = Sources(*trip_dfs, zones, payment_types, identifiers)
    test_results_df = build_star_schema(sources, database, target, full_refresh)[
        "data_tests"
    ]
    return _require_checks_passed(
        test_results_df.orderBy("passed", "table_name"), "passed"
    )


@command
def top_zones(
    database: Database,
    service_type: Literal["Green", "Yellow"],
    year: int,
    count: int = 3,
) -> DataFrame:
    """Rank pickup zones by revenue for a year, using the existing star schema."""
    return get_top_zones_by_revenue(
        database.table("monthly_revenue").read(), service_type, year, count
    )


@command
def month_trips(
    database: Database, service_type: Literal["Green", "Yellow"], year: int, month: int
) -> DataFrame:
    """Report the total trip count for a month, using the existing star schema."""
    return get_monthly_trip_total(
        database.table("monthly_revenue").read(), service_type, year, month
    )


@command
def freshness(
    database: Database, trips: DataFrame, service: Service, now: datetime | None = None
) -> DataFrame:
    """Report the age of the latest pickup. Fail if it exceeds 48 hours."""
    return _require_checks_passed(
        audits.check_freshness(trips, service.pickup, now or utc_now()),
        "status != 'error'",
    )


@command
def reconcile(
    database: Database, stored: DataFrame, source: DataFrame, slices: Sequence[str]
) -> DataFrame:
    """Compare a table with its source on their common columns. Fail if any slice differs."""
    compare_cols = [
        name for name in stored.columns if name in source.columns and name not in slices
    ]
    return _require_checks_passed(
        reconciliation.reconcile(stored, source, slices, compare_cols),
        "content_matches",
    )


@command
def describe(database: Database, rows: DataFrame) -> DataFrame:
    """Report the row count and each column's non-null and distinct counts."""
    return audits.profile_columns(rows)


@command
def publish(database: Database, trips: DataFrame, topic: Topic) -> None:
    """Publish green trips to a topic, given as a folder or kafka://servers/name."""
    copy_jobs.publish_trips(trips, topic)


@command
def stream(
    database: Database,
    job: Literal[*STREAM_JOBS],
    topic: Topic,
    checkpoint: str,
    start: StartMode = "earliest",
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream a topic to a job's table until caught up, or on a trigger: --every "10 seconds"."""
    consumer = Consumer(
        database.spark, topic, checkpoint, start, every, state_partitions
    )
    return STREAM_JOBS[job](consumer, database)


@command
def stream_report(database: Database, report: Literal[*STREAM_REPORTS]) -> DataFrame:
    """Run a report on a streaming job's output table."""
    get_table, build_report = STREAM_REPORTS[report]
    return build_report(get_table(database).read())


@command
def stream_to_database(
    database: Database,
    job: Literal[*DATABASE_JOBS],
    topic: Topic,
    checkpoint: str,
    url: str,
    every: str | None = None,
    properties_file: str | None = None,
) -> None:
    """Run a streaming job like the stream command, but write the output to a JDBC table."""
    consumer = Consumer(database.spark, topic, checkpoint, every=every)
    DATABASE_JOBS[job](
        consumer, DatabaseTable(_build_connection(url, properties_file), job)
    )


@command
def train(
    database: Database, trips: DataFrame, model: str = "tip_model", tune: bool = False
) -> DataFrame:
    """Train or tune the tip model on yellow trips, save it and report its error metrics."""
    labelled_df = features.filter_labelled(features.select_features(trips))
    if tune:
        tip_model, metrics_df = training.tune(labelled_df)
    else:
        tip_model, holdout_df = training.train(labelled_df)
        metrics_df = tip_model.evaluate(holdout_df)
    serving.store_model(tip_model, metrics_df, database, model)
    return database.table(f"{model}_metrics").read()


@command
def predict(
    database: Database, model: DataFrame, trips: DataFrame, explain: bool = False
) -> DataFrame:
    """Predict tips for yellow trips with a saved model."""
    tip_model = TipModel.from_rows(model)
    features_df = features.select_features(trips)
    return tip_model.explain(features_df) if explain else tip_model.predict(features_df)


@command
def export_model(database: Database, model: DataFrame, root: str, version: int) -> None:
    """Export a saved model to the model registry as a new version."""
    serving.ModelFolder(database.spark, root).export(TipModel.from_rows(model), version)


@command
def score(
    database: Database, requests: DataFrame, root: str, version: int
) -> DataFrame:
    """Score JSON prediction requests with an exported model."""
    registry = serving.ModelFolder(database.spark, root)
    return serving.score_requests(
        requests, registry, version, database.table("unreadable_requests")
    )


def resolve_table(name: str, database: Database) -> Table:
    """Resolve a table name, defaulting to `database` if the name is unqualified."""
    return Table(database.spark, name) if "." in name else database.table(name)


def read_table_or_file(name: str, database: Database) -> DataFrame:
    """Read `name` as a file path if it contains a slash, otherwise as a table."""
    if "/" in name:
        return file_load.read_file(database.spark, name)
    return resolve_table(name, database).read()


def _resolve_sql_identifier(name: str, database: Database) -> str | None:
    """Return a SQL identifier for use in views, or None for CSV, which needs schema inference."""
    if "/" not in name:
        return resolve_table(name, database).identifier
    path = storage.qualify_path(database.spark, name)
    return f"parquet.{quoted(path)}" if path.endswith(".parquet") else None


def _count_table_rows(*tables: Table) -> DataFrame:
    return count_table_rows({table.name: table.read() for table in tables})


def _require_checks_passed(report: DataFrame, pass_condition: str) -> DataFrame:
    if not report.filter(f"NOT ({pass_condition})").isEmpty():
        raise ChecksFailed(report)
    return report


def _build_connection(url: str, properties_file: str | None) -> Connection:
    """Build a JDBC connection. Credentials come from a file to stay out of the process list."""
    lines = Path(properties_file).read_text().splitlines() if properties_file else []
    return Connection(url, dict(line.split("=", 1) for line in lines if "=" in line))
