"""Utilities for creating Spark sessions, caching DataFrames and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# On a local filesystem, opening files is cheap, and direct listing and renaming are fastest.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster configured by spark-submit."""
    builder = SparkSession.builder.appName("tripyard")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    core_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **core_conf, **(settings or {})})


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a session with the same catalog and config, applying `overrides` only to the clone."""
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - clone.conf.getAll.items():
        # Configs that cannot be set at runtime are application-wide, so they are already shared.
        with nullcontext() if key in overrides else suppress(AnalysisException):
            clone.conf.set(key, value)
    return clone


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is kept, so lost blocks are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_most: int = 4
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with size statistics from a few Python rows, such as a job report."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
