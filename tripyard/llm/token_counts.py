"""Exact token counts for a SentencePiece BPE vocabulary, using vectorized merges.

Texts are split into pre-tokens that no merge can cross, deduplicated per batch and stored in one
ragged array. Each iteration merges the lowest-ranked pair of every sequence at once. A sequence is
finished when it has no mergeable pairs left, and its remaining symbols are its tokens.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripyard.llm.documents import text_or_empty
from tripyard.llm.ragged import Ragged, distinct, find_sorted_indices
from tripyard.llm.runtime import map_texts, ship_code
from tripyard.llm.words import iter_text_chunks

SPACE_MARKER = "\u2581"

# One merge per iteration is quadratic in length. Longer sequences use an equivalent heap merge.
MAX_VECTORIZED_LENGTH = 256

# A character's symbol is its code point. Longer pieces get ids above this end-of-sequence sentinel.
_END_SENTINEL = 0x110000
_UTF8_LIMITS = (0x80, 0x800, 0x10000)

_BATCH_BYTES = 4 << 20
_MERGE_BATCH_BYTES = 128 << 10


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`, each text's token count under the model, excluding BOS and EOS tokens.

    Null or empty texts have zero tokens, and long texts are never truncated. Strings that look
    like special tokens are treated as plain text. Rows are counted independently with no shuffle,
    so ids, duplicates and other columns have no effect. Empty input gives empty output, and an
    existing `n_tokens` column is replaced. Only the vocabulary is broadcast.
    """
    ship_code(documents.sparkSession)
    counter_bc = documents.sparkSession.sparkContext.broadcast(
        PieceCounter.from_file(model_file)
    )
    counts = map_texts(
        F.make_valid_utf8(text_or_empty()),
        lambda texts: pa.array(counter_bc.value.count(texts)),
        "long",
        _BATCH_BYTES,
    )
    return documents.withColumn("n_tokens", counts)


@dataclass(frozen=True)
class PieceCounter:
    """A BPE token counter backed by vocabulary lookup arrays.

    `pairs` holds the sorted keys of all mergeable pairs. `ranks` and `results` are parallel to it,
    with an extra trailing rank for "no pair". `neighbours` holds the character bigrams that occur
    in any piece. `costs` is each symbol's token count: one, or its byte length if out of vocabulary.
    """

    model: SentencePieceProcessor
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    neighbours: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "PieceCounter":
        """Load a BPE model with byte fallback. Raise ValueError if its token counts differ."""
        model = SentencePieceProcessor(model_file=path)
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        symbols = {
            piece: ord(piece) if len(piece) == 1 else symbol_id
            for symbol_id, piece in enumerate(scores, start=_END_SENTINEL + 1)
        }
        merges = sorted(
            (
                _key(symbols[piece[:split]], symbols[piece[split:]]),
                -score,
                symbols[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        pairs, negated_scores, results = map(np.array, zip(*merges))
        ranks = np.append(
            np.unique(negated_scores, return_inverse=True)[1], len(merges)
        )
        bigrams = {_key(ord(a), ord(b)) for piece in scores for a, b in pairwise(piece)}

        costs = np.zeros(_END_SENTINEL + 1 + len(scores), np.int8)
        costs[:_END_SENTINEL] = 1 + np.searchsorted(
            _UTF8_LIMITS, np.arange(_END_SENTINEL), "right"
        )
        costs[list(symbols.values())] = 1

        counter = cls(model, pairs, ranks, results, np.array(sorted(bigrams)), costs)
        probe_text = "".join(scores) + "\U0010ffff"
        if counter.count(pa.array([probe_text]))[0] != len(model.encode(probe_text)):
            raise ValueError(
                f"{path} is not a word-bounded BPE model with byte fallback"
            )
        return counter

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = pa.array(map(self.model.normalize, texts.to_pylist()), pa.string())
        data = Ragged.from_strings(normalized)
        word_offsets = distinct(
            np.concatenate([_find_space_run_starts(data.values), data.offsets])
        )
        words = Ragged(data.values, word_offsets).to_strings().dictionary_encode()
        counts = np.empty(len(words.dictionary), np.int64)
        for chunk in iter_text_chunks(words.dictionary, _MERGE_BATCH_BYTES):
            counts[chunk] = self._count_words(words.dictionary[chunk])
        return Ragged(
            counts[words.indices.to_numpy()],
            np.searchsorted(word_offsets, data.offsets),
        ).sums()

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word: split at bigrams that occur in no piece, then merge each segment."""
        text = Ragged.from_strings(words).values.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        word_offsets = Ragged.from_lengths(
            code_points, pc.utf8_length(words).to_numpy()
        ).offsets
        is_boundary = (
            find_sorted_indices(
                self.neighbours, _key(code_points[:-1], code_points[1:])
            )
            < 0
        )
        segments = Ragged(
            code_points,
            distinct(np.concatenate([np.flatnonzero(is_boundary) + 1, word_offsets])),
        )

        is_long = segments.lengths > MAX_VECTORIZED_LENGTH
        counts = np.empty(len(is_long), np.int64)
        counts[~is_long] = self._merge_in_step(segments.take(np.flatnonzero(~is_long)))
        counts[is_long] = list(
            map(self._merge_one, segments.take(np.flatnonzero(is_long)).each())
        )
        return Ragged(counts, np.searchsorted(segments.offsets, word_offsets)).sums()

    def _merge_in_step(self, sequences: Ragged) -> np.ndarray:
        terminated = sequences.ended_with(_END_SENTINEL)
        symbols = terminated.values
        lengths = terminated.lengths
        pair_ids = self._find(symbols, np.roll(symbols, -1))
        counts = np.empty(len(lengths), np.int64)
        active = np.arange(len(lengths))
        while len(active):
            # Packing the position into the low bits breaks rank ties by the leftmost pair.
            sort_keys = _key(self.ranks[pair_ids], np.arange(len(pair_ids)))
            best_pos = (
                np.minimum.reduceat(sort_keys, np.cumsum(lengths) - lengths)
                & 0xFFFFFFFF
            )
            can_merge = pair_ids[best_pos] >= 0
            keep_mask = np.repeat(can_merge, lengths)
            final_costs = Ragged.from_lengths(
                self.costs[symbols[~keep_mask]], lengths[~can_merge]
            )
            counts[active[~can_merge]] = final_costs.sums()

            pos = best_pos[can_merge]
            symbols[pos] = self.results[pair_ids[pos]]
            pair_ids[pos - 1] = self._find(symbols[pos - 1], symbols[pos])
            pair_ids[pos] = self._find(symbols[pos], symbols[pos + 2])
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        return counts

    def _merge_one(self, code_points: np.ndarray) -> int:
        symbols = [_END_SENTINEL, *code_points.tolist(), _END_SENTINEL]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap, pair_cache = [], {}

        def push_candidate(pos: int) -> None:
            key = _key(symbols[pos], symbols[next_pos[pos]])
            if key not in pair_cache:
                pair_cache[key] = int(
                    find_sorted_indices(self.pairs, np.array([key]))[0]
                )
            if (pair_id := pair_cache[key]) >= 0:
                heapq.heappush(heap, (int(self.ranks[pair_id]), pos, key))

        for position in range(1, len(code_points)):
            push_candidate(position)
        while heap:
            _, pos, key = heapq.heappop(heap)
            if _key(symbols[pos], symbols[right := next_pos[pos]]) == key:
                symbols[pos], symbols[right] = (
                    int(self.results[pair_cache[key]]),
                    _END_SENTINEL,
                )
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return int(self.costs[symbols].sum())

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return find_sorted_indices(self.pairs, _key(left, right))


def _key[Number: (int, np.ndarray)](high: Number, low: Number) -> Number:
    return high << 32 | low


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of space markers in UTF-8 data."""
    first, second, third = SPACE_MARKER.encode()
    offsets = np.flatnonzero(data == first)
    offsets = offsets[(data[offsets + 1] == second) & (data[offsets + 2] == third)]
    return offsets[np.diff(offsets, prepend=-4) != 3]
