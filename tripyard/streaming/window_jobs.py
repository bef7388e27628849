"""Streaming jobs that upsert tumbling and sliding window aggregates into keyed tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripyard.functions.numbers import exact_sum, round_to_cents
from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sinks.loads import upsert
from tripyard.sinks.partitions import by_day
from tripyard.sinks.tables import Database, Table
from tripyard.streaming.consumer import Consumer, await_all
from tripyard.streaming.copy_jobs import get_rejects_target, start_copy
from tripyard.streaming.rides import green_events, off_calendar, yellow_events
from tripyard.streaming.windows import aggregate_by_window, count_distinct_by_window

FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)

ZONE_COLUMN = "pulocationid"
WINDOW_DAY = by_day("window_start", "window_day")

# Windows are finalized in a separate micro-batch, right after the one that advanced the watermark.
NO_DATA_MICRO_BATCH_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true"
}

# Use RocksDB when state grows with the number of messages rather than the number of windows.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def zone_counts(messages: DataFrame) -> DataFrame:
    """Count green rides per pickup zone in five-minute tumbling windows."""
    return aggregate_by_window(
        green_events(messages, ZONE_COLUMN),
        FIVE_MINUTES,
        [ZONE_COLUMN],
        [_count_trips()],
    ).drop("window_end")


def distinct_zone_counts(messages: DataFrame) -> DataFrame:
    """Compute `zone_counts` after deduplicating messages by payload."""
    payload_hash = F.unhex(F.sha2("payload", 256))
    return count_distinct_by_window(
        green_events(messages, ZONE_COLUMN), FIVE_MINUTES, [ZONE_COLUMN], payload_hash
    ).drop("window_end")


def hourly_tips(messages: DataFrame) -> DataFrame:
    """Sum green ride tips across all zones in hourly tumbling windows."""
    tips = round_to_cents(exact_sum("tip_amount")).alias("total_tips")
    return aggregate_by_window(green_events(messages, "tip_amount"), HOUR, [], [tips])


def hourly_zone_revenue(messages: DataFrame) -> DataFrame:
    """Compute yellow ride counts and revenue per pickup zone in hourly tumbling windows."""
    revenue = round_to_cents(exact_sum("total_amount")).alias("total_revenue")
    events = yellow_events(messages, ZONE_COLUMN, "total_amount")
    return aggregate_by_window(
        events, HOUR, [ZONE_COLUMN], [_count_trips(), revenue]
    ).drop("window_end")


def sliding_zone_demand(messages: DataFrame) -> DataFrame:
    """Count yellow rides per pickup zone in one-hour windows that slide every 15 minutes."""
    return aggregate_by_window(
        yellow_events(messages, ZONE_COLUMN),
        HOUR,
        [ZONE_COLUMN],
        [_count_trips()],
        slide=QUARTER_HOUR,
    )


def _count_trips() -> Column:
    return F.count("*").alias("num_trips")


@dataclass(frozen=True)
class WindowJob:
    """A job that applies `rows` to a stream and upserts by `keys`, so batch replays are idempotent.

    In `update` mode, a window's row is written on its first ride and updated until the watermark
    closes it. In `append` mode, it is written once, when the window closes. Messages selected by
    `rejects` are written to `<table>_rejects`.
    """

    name: str
    rows: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ("window_start", ZONE_COLUMN)
    mode: str = "update"
    settings: Mapping[str, str] = field(default_factory=dict)
    rejects: Callable[[DataFrame], DataFrame] | None = None

    def table(self, database: Database) -> Table:
        """Return the result table. A live micro-batch rewrites only the current day's partition."""
        return database.table(self.name, WINDOW_DAY)

    def start(
        self, consumer: Consumer, target: Table | DatabaseTable
    ) -> StreamingQuery:
        """Start a streaming query that writes to a catalog or JDBC table."""

        def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
            if isinstance(target, Table):
                upsert(batch, target, self.keys)
            else:
                target.upsert(batch, self.keys)

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            results = self.rows(messages)
            if isinstance(target, Table):
                target.create(results.schema)
            return results.writeStream.outputMode(self.mode).foreachBatch(upsert_batch)

        return consumer.launch(
            build_writer, {**NO_DATA_MICRO_BATCH_SETTINGS, **self.settings}
        )

    def run_into(self, consumer: Consumer, target: Table | DatabaseTable) -> None:
        """Write to the target and, if configured, its rejects table until the queries terminate."""
        queries = [self.start(consumer, target)]
        if self.rejects:
            rejects_consumer = consumer.branch("rejects")
            rejects_target = get_rejects_target(target)
            queries.append(start_copy(self.rejects, rejects_consumer, rejects_target))
        await_all(*queries)

    def run(self, consumer: Consumer, database: Database) -> DataFrame:
        """Run the job until it terminates and return the result table."""
        table = self.table(database)
        self.run_into(consumer, table)
        return table.read()


ZONE_COUNTS = WindowJob("zone_counts", zone_counts)
CLOSED_ZONE_COUNTS = replace(ZONE_COUNTS, name="closed_zone_counts", mode="append")
DISTINCT_ZONE_COUNTS = WindowJob(
    "distinct_zone_counts", distinct_zone_counts, settings=ROCKSDB_STATE_STORE_SETTINGS
)
HOURLY_TIPS = WindowJob("hourly_tips", hourly_tips, keys=("window_start", "window_end"))
HOURLY_ZONE_REVENUE = WindowJob(
    "hourly_zone_revenue", hourly_zone_revenue, rejects=off_calendar
)
SLIDING_ZONE_DEMAND = WindowJob(
    "sliding_zone_demand", sliding_zone_demand, rejects=off_calendar
)

WINDOW_JOBS = {
    job.name: job
    for job in (
        ZONE_COUNTS,
        CLOSED_ZONE_COUNTS,
        DISTINCT_ZONE_COUNTS,
        HOURLY_TIPS,
        HOURLY_ZONE_REVENUE,
        SLIDING_ZONE_DEMAND,
    )
}
