"""Vectorised 64-bit hashing of words and word n-grams over Arrow batches."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.llm.ragged import Ragged, batch_slices, concat_ranges

# Chunking keeps intermediate arrays small relative to worker memory, regardless of batch size.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_lookup(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of word bytes, applied after ASCII lowercasing. All non-ASCII bytes are word bytes.
NON_SPACE = _build_byte_lookup(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_lookup(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes. A longer text gets its own slice, unsplit."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.Array, word_byte_lookup: bytes) -> Ragged:
    """Hash every word of each text after ASCII lowercasing. Null texts produce no words."""
    terminated = Ragged.from_strings(texts).ended_with(ord(" "))
    data = terminated.values.tobytes().lower()
    is_word_byte = np.frombuffer(data.translate(word_byte_lookup), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Ragged(
        hash_spans(data, starts, ends), np.searchsorted(starts, terminated.offsets)
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:end]` in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        return mix64(
            (uint64_view[offset] & _BYTE_MASKS[remaining.clip(max=8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_block_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_block_counts)
    tail_hashes = hash_block(
        starts[span_indices] + 8 * concat_ranges(1, tail_block_counts),
        ends[span_indices],
    )
    hashes[long_spans] += Ragged.from_lengths(tail_hashes, tail_block_counts).sums()
    return hashes


def hash_ngrams(word_hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash the n-grams defined by the relative word `offsets` that fit within a single text.

    `(0, 1, 2)` gives trigrams, and `(0, 2)` gives skip-grams with a one-word gap.
    """
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.full(
        count, sum(1 << offset for offset in offsets) % (1 << 64), np.uint64
    )
    for offset in offsets:
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return hashes
