"""Build a vocabulary of any size and encode documents as blocks of word ids.

The most frequent words are broadcast, so nearly all tokens are encoded without a shuffle. Each
block lists its remaining distinct words and resolves their ids by joining with the rare-word table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.ragged import Ragged, pack, find_sorted_indices, unpack
from tripyard.llm.runtime import ship_code, stored
from tripyard.llm.words import ALPHANUMERIC, hash_words, iter_text_chunks

BLOCK_BYTES = 4 << 20
WORDS_PER_BUCKET = 1 << 20

BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

_BLOCK_SCHEMA = "block long, tokens binary, lengths array<long>, unsettled array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of `size` words with ids below `id_limit`.

    `common` holds the sorted hashes of the broadcast words, with ids starting at `FIRST_WORD`.
    `rare` is a materialised table of `word` and `id` for the remaining words, if there are any.
    """

    common: np.ndarray
    rare: DataFrame | None
    size: int
    id_limit: int

    @classmethod
    def of(cls, documents: DataFrame, min_count: int, max_broadcast_words: int) -> Self:
        """Build a vocabulary of the words that occur at least `min_count` times in `text`.

        At most `max_broadcast_words` of them are placed in `common`.
        """
        ship_code(documents.sparkSession)
        partial_counts = documents.select("text").mapInArrow(
            _count_words, "word long, n long"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        words = stored(word_counts.filter(F.col("n") >= min_count), "words")
        size = words.count()
        if size <= max_broadcast_words:
            return cls(_collect_sorted_words(words), None, size, FIRST_WORD + size)

        histogram = (
            words.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(max_broadcast_words + 1)
        )
        frequencies, counts = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        is_common = F.col("n") > int(
            frequencies[np.cumsum(counts) > max_broadcast_words].max()
        )
        common = _collect_sorted_words(words.filter(is_common))

        num_buckets = math.ceil((size - len(common)) / WORDS_PER_BUCKET)
        bucket = F.pmod("word", F.lit(num_buckets))
        rank = (
            F.row_number().over(Window.partitionBy(bucket).orderBy("word")).cast("long")
            - 1
        )
        word_id = rank * num_buckets + bucket + (FIRST_WORD + len(common))
        rare = stored(
            words.filter(~is_common).select("word", word_id.alias("id")), "rare_words"
        )
        return cls(common, rare, size, rare.agg(F.max("id")).first()[0] + 1)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode documents into a materialised table with one row per `block`.

        `tokens` holds the packed word ids, with each document terminated by `BOUNDARY`, and
        `lengths` holds the token count per document. Every input column other than `text` becomes
        an array with one value per document.
        """
        common_broadcast = documents.sparkSession.sparkContext.broadcast(self.common)
        has_rare = self.rare is not None

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"], BLOCK_BYTES):
                    yield _encode_block(
                        next(block_ids), batch[chunk], common_broadcast.value, has_rare
                    )

        array_fields = (
            f"{name} array<{dtype}>" for name, dtype in documents.drop("text").dtypes
        )
        blocks = stored(
            documents.mapInArrow(
                encode_partition, ", ".join([_BLOCK_SCHEMA, *array_fields])
            ),
            "token_blocks",
        )
        if not has_rare:
            return blocks.drop("unsettled")
        unresolved = blocks.select("block", F.posexplode("unsettled")).toDF(
            "asker", "at", "word"
        )
        matches_by_block = (
            unresolved.join(self.rare, "word").drop("word").groupBy("asker")
        )
        schema = blocks.drop("unsettled").schema
        first_temp_id = FIRST_WORD + len(self.common)
        cogrouped = blocks.groupBy("block").cogroup(matches_by_block)
        resolved = cogrouped.applyInArrow(
            lambda block, ids: _resolve_word_ids(block, ids, first_temp_id), schema
        )
        return stored(resolved, "token_blocks")


def unpack_block_tokens(block: pa.Table | pa.RecordBatch) -> Ragged:
    """Unpack one row of `Vocabulary.encode` output into token ids per document."""
    lengths = block["lengths"][0].values.to_numpy()
    return Ragged.from_lengths(
        unpack(block["tokens"][0].as_py(), lengths.sum()), lengths
    )


def _hash_words(texts: pa.Array) -> Ragged:
    words = hash_words(texts, ALPHANUMERIC)
    return Ragged(words.values.view(np.int64), words.offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], BLOCK_BYTES):
            words, counts = np.unique(
                _hash_words(batch["text"][chunk]).values, return_counts=True
            )
            yield pa.record_batch({"word": words, "n": counts})


def _collect_sorted_words(words: DataFrame) -> np.ndarray:
    return np.sort(words.select("word").toArrow()["word"].to_numpy())


def _encode_block(
    block_id: int, batch: pa.RecordBatch, common: np.ndarray, has_rare: bool
) -> pa.RecordBatch:
    """Encode a batch as one block. Words in `unsettled` get temporary ids after the common ids."""
    words = _hash_words(batch["text"])
    unique_words, inverse = np.unique(words.values, return_inverse=True)
    indices = find_sorted_indices(common, unique_words)
    ids = np.where(indices < 0, UNKNOWN, FIRST_WORD + indices)
    is_unresolved = (indices < 0) & has_rare
    ids[is_unresolved] = FIRST_WORD + len(common) + np.arange(is_unresolved.sum())
    tokens = Ragged(ids[inverse], words.offsets).ended_with(BOUNDARY)

    arrays = {"lengths": tokens.lengths, "unsettled": unique_words[is_unresolved]}
    arrays |= {name: batch[name] for name in batch.column_names if name != "text"}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {"block": [block_id], "tokens": [pack(tokens.values)], **row}
    )


def _resolve_word_ids(
    block: pa.Table, matches: pa.Table, first_temp_id: int
) -> pa.Table:
    """Replace temporary ids (`first_temp_id` and up) with matched vocabulary ids or `UNKNOWN`."""
    ids = np.full(len(block["unsettled"][0]), UNKNOWN)
    ids[matches["at"].to_numpy()] = matches["id"].to_numpy()
    tokens = unpack_block_tokens(block).values
    is_unresolved = tokens >= first_temp_id
    tokens[is_unresolved] = ids[tokens[is_unresolved] - first_temp_id]
    column_index = block.column_names.index("tokens")
    return block.set_column(column_index, "tokens", [[pack(tokens)]]).drop_columns(
        "unsettled"
    )
