"""Word shingle sets for documents, and the compact profiles used in a set similarity join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.count_tree import is_similar
from tripyard.llm.documents import document_key_columns, text_or_empty
from tripyard.llm.ragged import Ragged, distinct, pack, unpack
from tripyard.llm.runtime import stored
from tripyard.llm.words import (
    NON_SPACE,
    hash_ngrams,
    hash_words,
    mix64,
    iter_text_chunks,
)

# A prefix token packs a shingle's frequency level above 48 bits of its hash. Tokens at or above
# this value may occur in very many sets. Lower ones occur in at most a small fraction of them.
FIRST_FREQUENT_TOKEN = 1 << 62

_NUM_FREQUENCY_LEVELS = FIRST_FREQUENT_TOKEN >> 48
_NUM_SLICES = 256
_PROFILE_SCHEMA = (
    "doc_id long, text_key long, digest binary, size long, counts binary, "
    "prefix array<long>, short_prefix long"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words yields a single shingle. The other two settings only affect performance: `groups` is the
    count vector dimension, and `counter_bits` sizes the table that estimates shingle frequencies.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 256
    counter_bits: int = 22

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.groups) < 1
            or 1 << self.counter_bits < _NUM_SLICES
        ):
            raise ValueError(
                "shingle_words and groups must be positive, counter_bits at least 8"
            )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as an exact ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for chunk in iter_text_chunks(texts):
            for word_hashes in hash_words(texts[chunk], NON_SPACE).each():
                shape = tuple(range(min(self.shingle_words, len(word_hashes)) or 1))
                yield distinct(mix64(hash_ngrams(word_hashes, shape)))

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets produced by `shingles` meet the similarity threshold."""
        combined = np.concatenate([left, right])
        return is_similar(
            len(combined) - len(distinct(combined)), len(combined), self.fraction
        )


def build_set_profiles(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Materialize a table with a unique `set_id` and a shingle set profile for each input row.

    A profile holds the set's `digest`, `size`, count vector and `prefix`: enough of its rarest
    shingles to guarantee an overlap with any similar set. If the other set is at least as large,
    the first `short_prefix` of them are sufficient.
    """
    texts_df = documents.select(*document_key_columns(), text_or_empty().alias("text"))
    levels_bc = texts_df.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts_df, similarity)
    )
    threshold = similarity.fraction
    min_overlap_ratio = 2 * threshold / (1 + threshold)

    def build_profile(shingles: np.ndarray) -> tuple:
        size, levels = len(shingles), levels_bc.value
        group_ids = (shingles >> 32).view(np.int64) % similarity.groups
        counts = np.bincount(group_ids, minlength=similarity.groups)
        tokens = (
            levels[shingles & (len(levels) - 1)].astype(np.uint64) << 48
            | shingles >> 16
        )
        prefix = np.sort(tokens)[: size - math.ceil(threshold * size) + 1].astype(
            np.int64
        )
        short_prefix_length = size - math.ceil(min_overlap_ratio * size) + 1
        return (
            xxhash.xxh3_128_digest(shingles),
            size,
            pack(counts),
            prefix,
            short_prefix_length,
        )

    def build_profile_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            profiles = map(build_profile, similarity.shingles(batch["text"]))
            digests, sizes, counts, prefixes, short_prefix_lengths = zip(*profiles)
            tokens = Ragged.from_lengths(
                np.concatenate(prefixes), list(map(len, prefixes))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "digest": digests,
                    "size": sizes,
                    "counts": counts,
                    "prefix": tokens.to_lists(),
                    "short_prefix": short_prefix_lengths,
                }
            )

    profiles_df = texts_df.mapInArrow(build_profile_batches, _PROFILE_SCHEMA)
    return stored(
        profiles_df.withColumn("set_id", F.monotonically_increasing_id()),
        "set_profiles",
    )


def _compute_frequency_levels(
    texts_df: DataFrame, similarity: SimilaritySettings
) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and rank the buckets by frequency, from 0.

    Any shingle ordering gives the same matches. Rarest first keeps boilerplate out of the prefixes.
    """
    num_counters = 1 << similarity.counter_bits
    slice_width = num_counters // _NUM_SLICES

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for shingles in similarity.shingles(batch["text"]):
                counts[(shingles & (num_counters - 1)).view(np.int64)] += 1
        if counts.any():
            slices = list(map(pack, counts.reshape(_NUM_SLICES, slice_width)))
            yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "counts": slices})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + unpack(
                    counts.as_py(), slice_width
                )
        if totals:
            packed = list(map(pack, totals.values()))
            yield pa.record_batch({"slice": list(totals), "counts": packed})

    schema = "slice long, counts binary"
    counts_df = texts_df.select("text").mapInArrow(count_shingles, schema)
    totals = np.zeros((_NUM_SLICES, slice_width), np.int64)
    for slice_id, counts in (
        counts_df.repartition("slice").mapInArrow(sum_counts, schema).collect()
    ):
        totals[slice_id] = unpack(counts, slice_width)
    distinct_counts = distinct(totals.ravel())
    frequent_cutoff = 2 * totals.mean() + 256
    bin_edges = distinct_counts[
        :: math.ceil(len(distinct_counts) / (_NUM_FREQUENCY_LEVELS - 1))
    ]
    levels = (
        np.searchsorted(bin_edges, row)
        + _NUM_FREQUENCY_LEVELS * (row > frequent_cutoff)
        for row in totals
    )
    return np.concatenate([row.astype(np.uint16) for row in levels])
