"""Runtime helpers for corpus operators: code distribution, materialization and Arrow batching."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.llm.ragged import run_start_mask
from tripyard.llm.words import CHUNK_BYTES, iter_text_chunks
from tripyard.workspace import create_temp_folder, get_shared_folder

_contexts_with_code: WeakSet[SparkContext] = WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    if spark.sparkContext in _contexts_with_code:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [(resources.files("tripyard"), "tripyard")]
        for folder, name in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((entry, f"{name}/{entry.name}"))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    path = f"{get_shared_folder(spark)}/tripyard_{uuid.uuid4().hex[:16]}.zip"
    fs, fs_path = storage.get_filesystem_and_path(spark, path)
    stream = fs.create(fs_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _contexts_with_code.add(spark.sparkContext)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table is
    compressed, supports column pruning, and gives the optimizer accurate size statistics.
    """
    path = f"{create_temp_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying `func` to Arrow chunks of about `chunk_bytes`."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
        return pa.concat_arrays(results or [func(texts)])

    # The UDF must be marked nondeterministic, or the optimizer re-evaluates it for filters on it.
    return F.arrow_udf(map_chunks, return_type).asNondeterministic()(text)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches.

    Unlike a grouped map, this allows many small groups to be processed in one call.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        last_group_start = int(
            np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
