"""Parquet exports for consumers that do not use the catalog."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tripyard.operators.reshape import count_by
from tripyard.schemas import TEXT

BYTES_PER_MIB = 1024 * 1024

# Bytes a task buffers before splitting rows across files, so that each slice compresses well.
BYTES_PER_DEAL = 16 * BYTES_PER_MIB


def write_balanced_files(df: DataFrame, path: str, num_files: int) -> None:
    """Overwrite `path` with `num_files` files, distributing rows round-robin to avoid skew.

    Each file is written by a single task that must fetch all its rows. The rows are therefore
    shuffled as compressed Arrow batches, which are far smaller than individually serialized rows.
    """

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield from pa.ipc.open_stream(payload.as_py())

    # `mapInArrow` cannot resolve column names that contain a dot.
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    packed_df = _pack_round_robin_batches(renamed_df, num_files).repartitionById(
        num_files, "file"
    )
    balanced_df = packed_df.mapInArrow(deserialize_batches, renamed_df.schema).toDF(
        *df.columns
    )
    balanced_df.write.option("maxRecordsPerFile", 0).parquet(path, mode="overwrite")


def get_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return each Parquet file's row count and size, with the mean size and total row count."""
    sizes_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    counts_df = count_by(
        spark.read.parquet(path), F.col("_metadata.file_path").alias("file_path")
    )
    file_stats_df = sizes_df.join(counts_df, "file_path", "left").fillna(
        {"row_count": 0}
    )

    path_window = Window.orderBy("file_path")
    full_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_mib = F.col("length") / BYTES_PER_MIB
    return file_stats_df.select(
        F.row_number().over(path_window).alias("file_number"),
        "row_count",
        size_mib.alias("size_mib"),
        F.avg(size_mib).over(full_window).alias("mean_size_mib"),
        F.sum("row_count").over(full_window).alias("total_rows"),
    )


def _pack_round_robin_batches(df: DataFrame, num_files: int) -> DataFrame:
    """Split each task's rows round-robin into Arrow IPC streams tagged with an output file ID."""

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= BYTES_PER_DEAL:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer).combine_chunks()

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        offset = TaskContext.get().partitionId()
        for table in buffer_batches(batches):
            for start in range(min(num_files, len(table))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_table(
                        table.take(np.arange(start, len(table), num_files))
                    )
                file_id = pa.array([(offset + start) % num_files], pa.int32())
                yield pa.record_batch(
                    {"file": file_id, "parcel": [sink.getvalue().to_pybytes()]}
                )
            offset += len(table)

    # Sort by row hash so that file assignment is deterministic across task retries. Maps and
    # variants are not hashable, so cast them and any types that may contain them to strings.
    hash_columns = (
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            and field.dataType != VariantType()
            else F.col(field.name).cast(TEXT)
        )
        for field in df.schema
    )
    sorted_df = df.sortWithinPartitions(F.xxhash64(*hash_columns))
    return sorted_df.mapInArrow(serialize_batches, "file int, parcel binary")
