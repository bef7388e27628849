"""Read and write training data as Arrow stream files of fixed-length sequences.

A token folder holds `.arrows` files and a `manifest` table that lists them in order. Documents are
packed contiguously, so only the last sequence of a file is padded. Each row contains:

- `input_ids`: a fixed-size list of unsigned 16-bit ids, or 32-bit ones for a large vocabulary;
- `attention_mask`: a fixed-size list of booleans, false on padding;
- `documents`: id, offset and length of each document that begins in the sequence.

Each task attempt writes a uniquely named file, and the manifest lists only successful attempts.
A lost executor may therefore leave an orphaned file, but never an invalid file in the manifest.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.llm.documents import document_key_columns, text_or_empty
from tripyard.llm.encoding import Encoder, Encoding, worker_encoder
from tripyard.llm.ragged import Ragged
from tripyard.llm.runtime import ship_code, get_shuffle_partitions
from tripyard.llm.words import iter_text_chunks

MANIFEST_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    sequence_length: int = 2048,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize all texts, write them to a new token folder and return its manifest.

    Rows are sorted by `order_by`, defaulting to ascending `doc_id` with nulls last and ties broken
    by text hash. Duplicates are kept. A null or empty text yields only the EOS token, and a long
    one spans multiple sequences. Empty input gives an empty manifest. Other columns are ignored.
    The only shuffle happens before tokenization, as texts are smaller than their token ids.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = documents.sparkSession
    ship_code(spark)
    storage.make_folder(spark, folder)
    folder, encoding_bc = storage.qualify_path(
        spark, folder
    ), spark.sparkContext.broadcast(encoding)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(
            batches, worker_encoder(encoding_bc.value), sequence_length
        )
        if (first := next(sequences, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex[:12]}.arrows"
        totals = np.zeros(3, np.int64)
        fs, path = _resolve_filesystem(f"{folder}/{file_name}")
        with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, first.schema
        ) as writer:
            for batch in chain([first], sequences):
                writer.write_batch(batch)
                num_tokens = batch["attention_mask"].flatten().true_count
                totals += len(batch["documents"].flatten()), num_tokens, len(batch)
        counts = dict(zip(("n_documents", "n_tokens", "n_sequences"), totals[:, None]))
        yield pa.record_batch(
            {"part": np.int32([partition_id]), "file": [file_name], **counts}
        )

    doc_id, text_key = document_key_columns()
    sort_exprs = list(order_by) or [F.col("doc_id").isNull(), doc_id, text_key]
    keys = [f"key_{position}" for position in range(len(sort_exprs))]
    texts_df = documents.select(doc_id, F.make_valid_utf8(text_or_empty()), *sort_exprs)
    partitioned_df = texts_df.toDF("doc_id", "text", *keys).repartitionByRange(*keys)
    manifest_df = (
        partitioned_df.sortWithinPartitions(*keys)
        .drop(*keys)
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with `first_token`, the total token count of all preceding files."""
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.withColumn(
        "first_token", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a token folder as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds little-endian
    unsigned 32-bit integers.
    """
    ship_code(spark)
    folder = storage.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{folder}/{entry['file']}")
            with fs.open_input_file(path) as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    return manifest_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random access to one file's sequences for a data loader. Does not require a Spark session."""

    def __init__(self, path: str):
        with pa.memory_map(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._starts = np.cumsum([0, *map(len, self._batches)])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and mask as zero-copy views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index = int(np.searchsorted(self._starts, index, "right")) - 1
        batch = self._batches[batch_index]
        row = int(index - self._starts[batch_index])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, seq_len: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences, buffering leftover tokens for the next chunk."""
    ids = np.empty(0, encoder.id_type)
    starts = np.empty(0, np.int64)
    documents = pa.array([], _DOCUMENT_TYPE)
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for chunk in iter_text_chunks(batch["text"]):
            encoded = encoder.encode(batch["text"][chunk])
            new_starts = len(ids) + encoded.offsets[:-1]
            fields = [batch["doc_id"][chunk], new_starts % seq_len, encoded.lengths]
            new_documents = pa.StructArray.from_arrays(fields, type=_DOCUMENT_TYPE)
            documents = pa.concat_arrays([documents, new_documents])
            ids = np.concatenate([ids, encoded.values])
            starts = np.concatenate([starts, new_starts])
            if end := len(ids) - len(ids) % seq_len:
                num_docs = int(np.searchsorted(starts, end))
                yield _build_sequence_batch(
                    ids[:end], starts[:num_docs], documents[:num_docs], seq_len
                )
                ids = ids[end:]
                starts = starts[num_docs:] - end
                documents = documents[num_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, starts, documents, seq_len)


def _build_sequence_batch(
    ids: np.ndarray, starts: np.ndarray, documents: pa.Array, seq_len: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % seq_len)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "documents": pa.ListArray.from_arrays(offsets.astype(np.int32), documents),
        }
    )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Invert `_pack_sequences`, buffering documents that span batches until they are complete."""
    ids = np.empty(0, "<u4")
    documents = pa.array([], _DOCUMENT_TYPE)
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([ids, unpadded_ids.to_numpy()], dtype="<u4")
        documents = pa.concat_arrays([documents, batch["documents"].flatten()])
        lengths = documents.field("n_tokens").to_numpy()
        num_complete = int(np.searchsorted(np.cumsum(lengths), len(ids), "right"))
        complete_docs = Ragged.from_lengths(ids, lengths[:num_complete])
        yield pa.record_batch(
            {
                "doc_id": documents.field("doc_id")[:num_complete],
                "start": start + complete_docs.offsets[:-1],
                "n_tokens": lengths[:num_complete],
                "ids": pa.array(
                    [tokens.tobytes() for tokens in complete_docs.each()], pa.binary()
                ),
            }
        )
        num_consumed = int(complete_docs.offsets[-1])
        ids = ids[num_consumed:]
        documents = documents[num_complete:]
        start = start + num_consumed
