"""Topics: append-only logs of messages with a `msg_offset`, a `received_at` and a `payload`."""

import uuid
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.functions.times import from_epoch_millis, timestamp_literal, utc_now
from tripyard.schemas import INTEGER, MESSAGES_SCHEMA, TEXT, build_schema

type StartMode = Literal["earliest", "latest"]

START_MODES = ("earliest", "latest")

_SEGMENTED_MESSAGE_SCHEMA = build_schema(MESSAGES_SCHEMA, segment=INTEGER)


class Topic(Protocol):
    """Message broker interface used by the streaming jobs."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish one unkeyed message per `payload`."""

    def stream(
        self,
        spark: SparkSession,
        start: StartMode,
        checkpoint: str,
        limit_batch_size: bool,
    ) -> DataFrame:
        """Read the topic as a stream. `start` is ignored once `checkpoint` contains offsets.

        `limit_batch_size` splits a backlog into bounded micro-batches instead of a single batch.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic in which each publish appends a numbered segment.

    Can also read a plain Parquet table of messages. Concurrent publishers are not supported.
    """

    path: str
    batch_bytes: int = 64 * 1024**3

    def publish(self, payloads: DataFrame) -> None:
        spark = payloads.sparkSession
        latest_segment = self._scan(spark).filter(
            F.col("segment") == self._next_segment(spark) - 1
        )
        last_offset = latest_segment.agg(
            F.coalesce(F.max("msg_offset"), F.lit(-1))
        ).first()[0]
        offset = F.monotonically_increasing_id() + (last_offset + 1)
        self.append(
            payloads.withColumns(
                {"msg_offset": offset, "received_at": timestamp_literal(utc_now())}
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages atomically, preserving their offsets and timestamps."""
        spark = messages.sparkSession
        staging_path = f"{self.path}/_incoming_{uuid.uuid4().hex}"
        messages.select(*MESSAGES_SCHEMA.names).write.parquet(staging_path)
        storage.commit_staged_path(
            spark, staging_path, f"{self.path}/segment={self._next_segment(spark)}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self._scan(spark).drop("segment")

    def stream(
        self,
        spark: SparkSession,
        start: StartMode,
        checkpoint: str,
        limit_batch_size: bool,
    ) -> DataFrame:
        reader = spark.readStream.schema(_SEGMENTED_MESSAGE_SCHEMA)
        if limit_batch_size:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        messages = reader.parquet(self._pattern(spark))
        if first_segment := self._first_segment(spark, start, checkpoint):
            messages = messages.filter(F.col("segment") >= first_segment)
        return messages.drop("segment")

    def _pattern(self, spark: SparkSession) -> str:
        """Return the folder (created if missing), or the glob needed to stream a single file."""
        if not storage.exists(spark, self.path):
            storage.make_folder(spark, self.path)
        parent, _, name = self.path.rpartition("/")
        return (
            self.path if storage.is_folder(spark, self.path) else f"{parent}/{{{name}}}"
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_SEGMENTED_MESSAGE_SCHEMA).parquet(
            self._pattern(spark)
        )

    def _next_segment(self, spark: SparkSession) -> int:
        segments = storage.glob_paths(spark, f"{self.path}/segment=*")
        return 1 + max((int(path.rpartition("=")[2]) for path in segments), default=0)

    def _first_segment(
        self, spark: SparkSession, start: StartMode, checkpoint: str
    ) -> int:
        """Return the starting segment, persisted on the first run. Zero means the whole topic."""
        marker_path = f"{checkpoint}/first_segment"
        if not storage.exists(spark, marker_path):
            first_segment = self._next_segment(spark) if start == "latest" else 0
            storage.write_text_atomic(spark, marker_path, str(first_segment))
        return int(storage.read_text(spark, marker_path))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Offsets are unique per partition. Requires Spark's Kafka connector."""

    servers: str
    name: str
    batch_messages: int = 100_000_000

    def publish(self, payloads: DataFrame) -> None:
        writer = payloads.select(F.col("payload").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def stream(
        self,
        spark: SparkSession,
        start: StartMode,
        checkpoint: str,
        limit_batch_size: bool,
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if limit_batch_size:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_messages)
        return from_kafka_records(
            reader.options(subscribe=self.name, startingOffsets=start).load()
        )


def topic_at(address: str) -> Topic:
    """Return a `KafkaTopic` for a `kafka://servers/name` address, otherwise a `FolderTopic`."""
    if address.startswith("kafka://"):
        return KafkaTopic(*address.removeprefix("kafka://").split("/", 1))
    return FolderTopic(address)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        from_epoch_millis(F.unix_millis("timestamp")).alias("received_at"),
        F.col("value").cast(TEXT).alias("payload"),
    )
