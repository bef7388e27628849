"""Temporary shared storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripyard import storage
from tripyard.functions.names import quoted
from tripyard.sinks.tables import Database

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspace_stack: list[ExitStack] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting it as the checkpoint directory if none is set.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripyard-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return storage.qualify_path(spark, folder)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, remove the temporary folders and databases this module created within the context.

    Those created outside the context are retained, because a lazily evaluated DataFrame may
    still read them.
    """
    with ExitStack() as cleanup_stack:
        _workspace_stack.append(cleanup_stack)
        try:
            yield
        finally:
            _workspace_stack.remove(cleanup_stack)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder inside the shared folder."""
    folder, cleanup = _create_folder_with_cleanup(spark, label)
    _register_cleanup(cleanup)
    return folder


def create_temp_database(spark: SparkSession, label: str) -> Database:
    """Create an empty, uniquely named database inside the shared folder."""
    folder = create_temp_folder(spark, label)
    db_name = folder.rpartition("/")[2]

    def drop_databases_with_prefix() -> None:
        for (matched_db,) in spark.sql(f"SHOW DATABASES LIKE '{db_name}*'").collect():
            spark.sql(f"DROP DATABASE {quoted(matched_db)} CASCADE")

    _register_cleanup(drop_databases_with_prefix)
    return Database.create(spark, db_name, f"{folder}/tables")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new temporary folder and delete it on exit, even if an exception is raised."""
    folder, cleanup = _create_folder_with_cleanup(spark, label)
    try:
        yield folder
    finally:
        cleanup()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder to avoid recomputing it on reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_folder_with_cleanup(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], object]]:
    """Create a randomly named folder and return its path and a callback that deletes it."""
    folder = f"{get_shared_folder(spark)}/{label}_{uuid.uuid4().hex[:16]}"
    fs, hadoop_path = storage.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder, lambda: fs.delete(hadoop_path, True)


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    if _workspace_stack:
        _workspace_stack[-1].callback(cleanup)
