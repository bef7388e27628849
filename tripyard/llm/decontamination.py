"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array over a shard of its documents and binary-searches it for every
suffix of the benchmark items. Matches that span a full window are extended to their maximal length.
The benchmark is broadcast in blocks of bounded size, so the search never shuffles the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    unique_column_name,
    text_or_empty,
    join_results,
)
from tripyard.llm.ragged import Ragged, concat_ranges, run_offsets
from tripyard.llm.runtime import map_texts, ship_code, stored
from tripyard.llm.suffix_array import SuffixArray
from tripyard.llm.words import ALPHANUMERIC, hash_words

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_MATCH_RESULT_SCHEMA = "n_words long, matches array<struct<start long, length long, item_id string, item_start long>>"


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `matches` and `n_hit` (the number of words covered by at least one match).

    `benchmark` must have `item_id` and `text` columns. A match is a verbatim passage of at least
    `window` words from an item, or the entire item if it is shorter. Each match extends to the
    first mismatch and has `start`, `length`, `item_id` (as a string) and `item_start`. Offsets are
    zero-based, and offsets and lengths are in words. Together, the matches cover every occurrence
    of every window. A window repeated within an item is attributed to its first occurrence.

    Null and empty texts have no words or matches, and long texts are not truncated. Items without
    an id match with a null id, and duplicate items match once. Every row of `documents` is
    returned, with no matches if the benchmark is empty. Existing columns with the same names as the
    outputs are overwritten. The corpus is scanned once per `block_bytes` of benchmark text.
    """
    result_col = unique_column_name(documents, "_findings")
    matches = F.col(result_col)["matches"]
    output_cols = {
        "n_words": F.col(result_col)["n_words"],
        "matches": matches,
        "n_hit": _count_covered_words(matches),
    }
    annotated_df = _with_match_results(
        documents, result_col, benchmark, window, block_bytes
    )
    return annotated_df.withColumns(output_cols).drop(result_col)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, with columns unchanged."""
    result_col = unique_column_name(documents, "_findings")
    annotated_df = _with_match_results(
        documents, result_col, benchmark, window, block_bytes
    )
    return annotated_df.filter(F.size(F.col(result_col)["matches"]) == 0).drop(
        result_col
    )


def _with_match_results(
    documents: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Search the first block inline; materialize the others' sparse matches and join them once."""
    if window < 1:
        raise ValueError("window must be positive")
    ship_code(documents.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_index: int) -> Column:
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        broadcast = documents.sparkSession.sparkContext.broadcast(
            _Block.of(block_df.toArrow(), window)
        )
        return map_texts(
            text_or_empty(),
            lambda texts: broadcast.value.find(texts),
            _MATCH_RESULT_SCHEMA,
            SHARD_BYTES,
        )

    def materialize_matches(block_index: int) -> DataFrame:
        matches_df = documents.select(
            *document_key_columns(),
            search_block(block_index)["matches"].alias("matches")
        )
        return stored(
            matches_df.filter(F.size("matches") > 0).dropDuplicates(DOCUMENT_KEY),
            "block_hits",
        )

    if num_blocks == 1:
        return documents.withColumn(result_col, search_block(0))
    stored_df = reduce(
        lambda acc, df: acc.union(df), map(materialize_matches, range(1, num_blocks))
    )
    stored_df = stored_df.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )
    stored_df = stored(stored_df, "benchmark_hits")
    stored_col = unique_column_name(documents, "_earlier")
    joined_df = join_results(
        documents, stored_df, lambda result: {stored_col: result["matches"]}
    )

    inline_matches = F.col(result_col)["matches"]
    merged = F.col(result_col).withField(
        "matches",
        F.coalesce(F.sort_array(F.concat(inline_matches, stored_col)), inline_matches),
    )
    return (
        joined_df.withColumn(result_col, search_block(0))
        .withColumn(result_col, merged)
        .drop(stored_col)
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        num_words = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(num_words.alias("words"), end.alias("end"))

    return F.aggregate(
        matches, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_match
    )["words"]


def _hash_words(texts: pa.Array) -> Ragged:
    hashes = hash_words(texts, ALPHANUMERIC)
    return Ragged((hashes.values >> 2).view(np.int64), hashes.offsets)


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items and the window length for each item."""

    item_ids: pa.Array
    items: Ragged
    windows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> "_Block":
        items = _hash_words(table["text"].combine_chunks())
        return cls(
            table["item_id"].combine_chunks(), items, items.lengths.clip(1, window)
        )

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and sorted matches for each text."""
        words = _hash_words(texts)
        shard = SuffixArray(words)
        match_rows = np.array(sorted(self._matches(shard)), np.int64).reshape(
            -1, len(_MATCH_FIELDS)
        )
        positions, lengths, item_indices, item_starts = match_rows.T
        offsets = np.searchsorted(positions, shard.offsets)
        starts = positions - np.repeat(shard.offsets[:-1], np.diff(offsets))
        fields = [starts, lengths, self.item_ids.take(item_indices), item_starts]
        matches = Ragged(
            pa.StructArray.from_arrays(fields, _MATCH_FIELDS), offsets
        ).to_lists()
        return pa.StructArray.from_arrays(
            [words.lengths, matches], ["n_words", "matches"]
        )

    def _matches(self, shard: SuffixArray) -> Iterator[tuple[int, int, int, int]]:
        num_windows = self.items.lengths - self.windows + 1
        item_indices = np.repeat(np.arange(len(num_windows)), num_windows)
        starts = concat_ranges(0, num_windows)
        low, high = shard.search(
            self.items.values,
            self.items.offsets[item_indices] + starts,
            self.windows[item_indices],
        )
        matched_windows = np.flatnonzero(low < high)
        for item_windows in Ragged(
            matched_windows, run_offsets(item_indices[matched_windows])
        ).each():
            # Identical windows share a suffix range and all other ranges are disjoint, so
            # deduplicating by range start yields each position only once.
            item_windows = item_windows[
                np.unique(low[item_windows], return_index=True)[1]
            ]
            hit_counts = high[item_windows] - low[item_windows]
            positions = shard.suffixes[concat_ranges(low[item_windows], hit_counts)]
            hits = sorted(
                zip(
                    positions.tolist(),
                    np.repeat(starts[item_windows], hit_counts).tolist(),
                )
            )
            yield from self._extended(shard, int(item_indices[item_windows[0]]), hits)

    def _extended(
        self, shard: SuffixArray, item_index: int, hits: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Extend each window to the first mismatch, skipping those covered by an earlier match."""
        item_words = self.items.values[
            self.items.offsets[item_index] : self.items.offsets[item_index + 1]
        ]
        window = int(self.windows[item_index])
        last_match_end = 0
        for position, start in hits:
            if position + window > last_match_end:
                doc_words = shard.symbols[position : position + len(item_words) - start]
                length = int(
                    np.append(
                        doc_words != item_words[start : start + len(doc_words)], True
                    ).argmax()
                )
                last_match_end = position + length
                yield position, length, item_index, start
