"""A streaming job's topic subscription: starting offsets, checkpoint and trigger."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripyard import storage
from tripyard.session import clone_session
from tripyard.streaming.topics import START_MODES, StartMode, Topic

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Consumer:
    """Reads `topic` and stores its offsets and window state under `checkpoint`.

    If `every` is a trigger interval, such as "10 seconds", the job runs until stopped. Otherwise it
    processes the backlog and exits. Either way, reusing the checkpoint resumes where it left off.

    Every micro-batch commits files for each of the `state_partitions`, whose count is fixed when
    the job first starts. It defaults to the session's shuffle partition count, or to the number of
    cores for a local session that does not set one.
    """

    spark: SparkSession
    topic: Topic
    checkpoint: str
    start: StartMode = "earliest"
    every: str | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_MODES:
            raise ValueError(f"start must be one of {START_MODES}, not {self.start!r}")

    @property
    def has_position(self) -> bool:
        """Whether the checkpoint contains a committed micro-batch."""
        return bool(storage.glob_paths(self.spark, f"{self.checkpoint}/commits/[0-9]*"))

    def branch(self, name: str) -> "Consumer":
        """Return a copy with its own checkpoint, for one sink of a multi-sink job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def messages(self, in_batches: bool = False) -> DataFrame:
        """Read the topic as a stream. The backlog is one batch by default, so none of it is late."""
        return self.topic.stream(self.spark, self.start, self.checkpoint, in_batches)

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Apply this consumer's checkpoint location and trigger to a writer."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)

    def launch(
        self,
        build_writer: Callable[[DataFrame], DataStreamWriter],
        spark_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query defined by `build_writer` in a cloned session with `spark_conf` set."""
        spark_conf = dict(spark_conf or {})
        sc = self.spark.sparkContext
        if self.state_partitions:
            spark_conf[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        elif sc.master.startswith("local") and not self.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        ):
            spark_conf[_SHUFFLE_PARTITIONS_KEY] = str(sc.defaultParallelism)
        isolated_consumer = replace(self, spark=clone_session(self.spark, spark_conf))
        return self.configure(build_writer(isolated_consumer.messages())).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
