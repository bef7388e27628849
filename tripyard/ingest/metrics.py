"""Record the row count and duration of each table load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import utc_now
from tripyard.session import create_literal_df
from tripyard.sinks.tables import Database, Table

_METRICS_SCHEMA = (
    "load_number int, table_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "total_rows bigint, duration_seconds double"
)


def get_metrics_table(database: Database) -> Table:
    """Return the append-only metrics table, with one row per successful load and UTC timestamps."""
    return database.table("load_metrics")


def load_with_metrics(df: DataFrame, database: Database, table_name: str) -> None:
    """Overwrite `table_name`, then record the load metrics. Failed loads are not recorded."""
    start = utc_now()
    loaded = database.table(table_name).replace(df)
    end = max(start, utc_now())

    metrics_table = get_metrics_table(database)
    last_load_number = (
        metrics_table.read().agg(F.max("load_number")).first()[0]
        if metrics_table.exists()
        else None
    )
    entry = (
        (last_load_number or 0) + 1,
        table_name,
        start,
        end,
        loaded.count(),
        (end - start).total_seconds(),
    )
    metrics_table.append(create_literal_df(database.spark, [entry], _METRICS_SCHEMA))
