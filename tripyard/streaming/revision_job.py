"""Hourly zone totals that accept arbitrarily late rides.

A watermark would drop late rides, and without one streaming state would grow unbounded. The table
therefore stores the running totals, and each micro-batch is merged into the affected day partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripyard.functions.numbers import exact_sum, round_to_cents
from tripyard.operators.joins import anti_join
from tripyard.schemas import INTEGER, TIME, build_schema
from tripyard.session import cached
from tripyard.sinks.tables import Database, Table
from tripyard.streaming.consumer import Consumer, await_all
from tripyard.streaming.copy_jobs import get_rejects_target, start_copy
from tripyard.streaming.rides import off_calendar, yellow_events
from tripyard.streaming.window_jobs import HOUR, WINDOW_DAY, ZONE_COLUMN
from tripyard.streaming.windows import aggregate_by_window

_TOTALS_KEY = ("window_start", ZONE_COLUMN)
_TOTALS_SCHEMA = build_schema(
    window_start=TIME,
    pulocationid=INTEGER,
    num_trips=INTEGER,
    revenue=DecimalType(38, 10),
    deliveries=INTEGER,
    last_batch=INTEGER,
)


def revised_totals_table(database: Database) -> Table:
    """Return the running totals table, which stores unrounded revenue."""
    return database.table("revised_zone_revenue", WINDOW_DAY)


def add_delivery(messages: DataFrame, batch_id: int, table: Table) -> None:
    """Merge a micro-batch into the totals. Each row's `last_batch` makes replays idempotent."""
    measures = [
        F.count("*").alias("num_trips"),
        exact_sum("total_amount").alias("revenue"),
    ]
    batch_totals = (
        aggregate_by_window(
            yellow_events(messages, ZONE_COLUMN, "total_amount"),
            HOUR,
            [ZONE_COLUMN],
            measures,
        )
        .drop("window_end")
        .withColumns({"deliveries": F.lit(1), "last_batch": F.lit(batch_id)})
    )
    with cached(batch_totals):
        existing = table.read_partitions(table.partitions_of(batch_totals))
        unapplied = anti_join(
            batch_totals, existing.filter(F.col("last_batch") >= batch_id), _TOTALS_KEY
        )
        sums = (
            F.sum(name).alias(name) for name in ("num_trips", "revenue", "deliveries")
        )
        grouped = existing.unionByName(unapplied).groupBy(*_TOTALS_KEY)
        table.replace_partitions(
            grouped.agg(*sums, F.max("last_batch").alias("last_batch"))
        )


def run_revisions(consumer: Consumer, database: Database) -> DataFrame:
    """Run until the consumer terminates and return the current totals.

    The totals are reset if the checkpoint has no committed batch. Messages with an invalid event
    time are written to `revised_zone_revenue_rejects`.
    """
    table = revised_totals_table(database)
    if table.exists() and not consumer.has_position:
        table.clear()
    table.create(_TOTALS_SCHEMA)

    merge_batch = partial(add_delivery, table=table)
    await_all(
        consumer.launch(
            lambda messages: messages.writeStream.foreachBatch(merge_batch)
        ),
        start_copy(off_calendar, consumer.branch("rejects"), get_rejects_target(table)),
    )
    return table.read().select(
        *_TOTALS_KEY,
        "num_trips",
        round_to_cents(F.col("revenue")).alias("total_revenue"),
        F.col("deliveries").cast("int"),
    )
