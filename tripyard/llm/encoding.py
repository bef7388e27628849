"""Encode texts as token ids using the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripyard.llm.ragged import Ragged, find_sorted_indices
from tripyard.llm.words import hash_spans

# Maximum number of token ids cached per worker. Entries are keyed by word hash and never evicted.
REMEMBERED_IDS = 5_000_000

# The tokenizer uses about 1 KB of memory per result, so strings are encoded in small batches.
_STRINGS_PER_CALL = 256


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id.

    `by_word` requires a tokenizer that drops whitespace. It produces the same ids several times
    faster by tokenizing each distinct word once instead of on every occurrence.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Load a `.json` tokenizer on the driver. Executors do not need a copy of the file."""
        encoding = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word and not Encoder(encoding).drops_white_space():
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return encoding


class Encoder:
    """Applies an `Encoding`, without special tokens, truncation or padding."""

    def __init__(self, encoding: Encoding):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype(np.uint16 if max_id < 1 << 16 else np.uint32)
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)
        self._word_ids = self._by_library(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, with the end-of-document id appended."""
        ids = (
            self._by_word(texts) if self._encoding.by_word else self._by_library(texts)
        )
        return ids.ended_with(self._encoding.end_id)

    def drops_white_space(self) -> bool:
        """Check whether a sample text gets the same ids when encoded whole and word by word."""
        text = " One  word,\tand\r\nanother \x0b\x0cone. "
        text_ids, word_ids = (
            self._by_library(pa.array(parts)) for parts in ([text], text.split())
        )
        return np.array_equal(text_ids.values, word_ids.values)

    def _by_library(self, strings: pa.Array) -> Ragged:
        values, lengths = [np.empty(0, self.id_type)], []
        string_list = strings.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(string_list), _STRINGS_PER_CALL):
            batch = string_list[start : start + _STRINGS_PER_CALL]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids = [result.ids for result in results]
            values.append(np.fromiter(chain.from_iterable(ids), self.id_type))
            lengths += map(len, ids)
        return Ragged.from_lengths(np.concatenate(values), np.array(lengths, np.int64))

    def _by_word(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, calling the tokenizer for cache misses."""
        word_bytes = Ragged.from_strings(words)
        hashes = hash_spans(
            word_bytes.values.tobytes(), word_bytes.offsets[:-1], word_bytes.offsets[1:]
        )
        sort_order = np.argsort(hashes)
        cache_indices = find_sorted_indices(self._hashes, hashes[sort_order])
        hits = sort_order[cache_indices >= 0]
        misses = sort_order[cache_indices < 0]
        cached_ids = self._word_ids.take(
            self._numbers[cache_indices[cache_indices >= 0]]
        )
        new_ids = self._by_library(words.take(misses))

        if len(self._word_ids.values) + len(new_ids.values) <= REMEMBERED_IDS:
            insert_at = np.searchsorted(self._hashes, hashes[misses])
            self._numbers = np.insert(
                self._numbers, insert_at, len(self._hashes) + np.arange(len(misses))
            )
            self._hashes = np.insert(self._hashes, insert_at, hashes[misses])
            self._word_ids = self._word_ids.followed_by(new_ids)
        return cached_ids.followed_by(new_ids).take(
            np.argsort(np.concatenate([hits, misses]))
        )


@lru_cache(maxsize=1)
def worker_encoder(encoding: Encoding) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(encoding)
