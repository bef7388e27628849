"""Jobs that copy rows between tables and topics, one message per row.

Tables are written through Spark's file sink, whose commit log skips a batch that is replayed after
a crash. JDBC rows carry their `batch_id`, so a replayed batch overwrites its earlier rows. Both
sinks therefore provide exactly-once delivery.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sinks.tables import Database, Table
from tripyard.streaming.consumer import Consumer, await_all
from tripyard.streaming.rides import (
    decode_green,
    decode_yellow,
    encode_rides,
    is_well_formed_green_ride,
)
from tripyard.streaming.topics import Topic


def publish_trips(trips: DataFrame, topic: Topic) -> None:
    """Publish each green trip to a topic as one ride message."""
    topic.publish(encode_rides(trips))


def archive_messages(
    consumer: Consumer, database: Database, name: str = "message_archive"
) -> DataFrame:
    """Copy raw messages to a table and return its contents."""
    table = database.table(name)
    await_all(start_copy(lambda messages: messages, consumer, table))
    return table.refresh().read()


def copy_yellow_rides(consumer: Consumer, database: Database) -> DataFrame:
    """Copy yellow messages that are JSON objects to `yellow_rides` and return its contents."""
    table = database.table("yellow_rides")
    pass_through(consumer, table)
    return table.refresh().read()


def pass_through(consumer: Consumer, target: Table | DatabaseTable) -> None:
    """Decode yellow messages that are JSON objects and write them to `target`."""

    def decode_rides(messages: DataFrame) -> DataFrame:
        return decode_yellow(messages).drop("received_at", "payload")

    await_all(start_copy(decode_rides, consumer, target))


def rejects_table(database: Database) -> Table:
    """Return the table of messages rejected by `drain_green_rides`, with their reasons."""
    return get_rejects_target(database.table("green_rides"))


def get_rejects_target[Target: (Table, DatabaseTable)](target: Target) -> Target:
    """Return the dead-letter table for messages that cannot be loaded into `target`."""
    name = f"{target.name}_rejects"
    return (
        Table(target.spark, name)
        if isinstance(target, Table)
        else replace(target, name=name)
    )


def drain_green_rides(consumer: Consumer, database: Database) -> DataFrame:
    """Copy valid rides to `green_rides` and return its contents. Rejects are stored separately."""
    table = database.table("green_rides")
    drain(consumer, table)
    get_rejects_target(table).refresh()
    return table.refresh().read()


def drain(consumer: Consumer, target: Table | DatabaseTable) -> None:
    """Write valid green rides to `target` and all other messages to its rejects table."""

    def select_valid_rides(messages: DataFrame) -> DataFrame:
        decoded = decode_green(messages).filter(F.col("reason").isNull())
        return decoded.drop("received_at", "payload", "reason")

    def select_rejects(messages: DataFrame) -> DataFrame:
        decoded = decode_green(messages.filter(~is_well_formed_green_ride()))
        return decoded.filter(F.col("reason").isNotNull()).select(
            "msg_offset", "payload", "reason"
        )

    await_all(
        start_copy(select_valid_rides, consumer.branch("rides"), target),
        start_copy(
            select_rejects, consumer.branch("rejects"), get_rejects_target(target)
        ),
    )


def start_copy(
    transform: Callable[[DataFrame], DataFrame],
    consumer: Consumer,
    target: Table | DatabaseTable,
) -> StreamingQuery:
    """Start appending to `target`, truncating it first if the checkpoint has no committed batch."""
    df = transform(consumer.messages(in_batches=True))
    if isinstance(target, Table):
        if target.exists() and not consumer.has_position:
            target.clear()
        target.create(df.schema)
        return consumer.configure(df.writeStream.format("parquet")).toTable(target.name)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        target.upsert(
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), ["batch_id"]
        )

    if not consumer.has_position:
        target.clear(consumer.spark)
    return consumer.configure(df.writeStream.foreachBatch(upsert_batch)).start()
