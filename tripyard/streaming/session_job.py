"""Streaming job that sessionizes rides by pickup zone.

Spark emits a session only when the watermark closes it. To account for every ride at the end of a
run, open sessions are copied from the state store to the table with `closed` set to false. The
next run deletes those rows, because the sessions may still be extended.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sinks.partitions import by_column
from tripyard.sinks.tables import Database, Table
from tripyard.sources.jdbc import sql_name
from tripyard.streaming.consumer import Consumer
from tripyard.streaming.rides import green_events
from tripyard.streaming.window_jobs import WINDOW_DAY, ZONE_COLUMN, WindowJob
from tripyard.streaming.windows import count_by_session, with_window_bounds

log = logging.getLogger(__name__)

SESSION_GAP = timedelta(minutes=5)

# Merge sessions within each partition first, so a hot zone shuffles sessions instead of rides.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def zone_sessions(messages: DataFrame) -> DataFrame:
    """Count green rides per pickup zone in session windows with a five-minute inactivity gap."""
    return count_by_session(
        green_events(messages, ZONE_COLUMN), SESSION_GAP, [ZONE_COLUMN]
    )


_CLOSED_SESSIONS_JOB = WindowJob(
    "zone_sessions",
    lambda messages: zone_sessions(messages).withColumn("closed", F.lit(True)),
    keys=("window_start", "window_end", ZONE_COLUMN, "closed"),
    mode="append",
    settings=_MERGE_BEFORE_SHUFFLE,
)


def sessions_table(database: Database) -> Table:
    """Return the result table, which has one row per session, keyed by window bounds and zone."""
    return database.table(_CLOSED_SESSIONS_JOB.name, by_column("closed"), WINDOW_DAY)


@contextmanager
def running_sessions(
    consumer: Consumer, table: Table | DatabaseTable
) -> Iterator[StreamingQuery]:
    """Run the job for the duration of the `with` block, then write the remaining open sessions."""
    if isinstance(table, DatabaseTable):
        table.clear(consumer.spark, f"NOT {sql_name('closed')}")
    elif table.exists():
        table.clear(partition=(False,))
    query = _CLOSED_SESSIONS_JOB.start(consumer, table)
    try:
        yield query
    finally:
        query.stop()
    if consumer.has_position and isinstance(table, DatabaseTable):
        table.upsert(_read_open_sessions(consumer), _CLOSED_SESSIONS_JOB.keys)
    elif consumer.has_position:
        table.replace_partitions(_read_open_sessions(consumer))
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
        log.warning(
            "%s: %d bursts of rides came too late in recent batches",
            table.name,
            dropped_count,
        )


def keep_sessions(consumer: Consumer, table: Table | DatabaseTable) -> None:
    """Write sessions to a catalog or JDBC table until the query terminates."""
    with running_sessions(consumer, table) as query:
        query.awaitTermination()


def run_sessions(consumer: Consumer, database: Database) -> DataFrame:
    """Run the session job until it terminates and return the result table."""
    table = sessions_table(database)
    keep_sessions(consumer, table)
    return table.read()


def _read_open_sessions(consumer: Consumer) -> DataFrame:
    state = (
        consumer.spark.read.format("statestore")
        .load(consumer.checkpoint)
        .select("value.*")
    )
    sessions = state.toDF("session_window", ZONE_COLUMN, "num_trips")
    return with_window_bounds(sessions, "session_window").withColumn(
        "closed", F.lit(False)
    )
