"""Ragged arrays: variable-length sequences stored in one flat array for vectorized processing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Convert strings to byte sequences, treating nulls as empty."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences as views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the sequences at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate this ragged array with `other`."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence, or 0 if it is empty."""
        totals = np.zeros(len(self.offsets) - 1, self.values[:0].sum().dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to every sequence."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_lists(self) -> pa.ListArray:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_strings(self) -> pa.LargeStringArray:
        """Convert UTF-8 byte sequences to an Arrow string array."""
        buffers = map(pa.py_buffer, (self.offsets, self.values))
        return pa.LargeStringArray.from_buffers(len(self.offsets) - 1, *buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split `values` into runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_sorted_indices(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.searchsorted(keys, targets).clip(max=len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. Oversized items get their own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        yield slice(start, start := max(stop, start + 1))


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers compactly to reduce shuffle size.

    Values are stored as byte planes, least significant first. Trailing all-zero planes are omitted.
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return planes[:byte_width].tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    """Decode `count` integers encoded by `pack`."""
    byte_width = len(packed) // max(count, 1)
    value_bytes = np.zeros((count, 8), np.uint8)
    value_bytes[:, :byte_width] = (
        np.frombuffer(packed, np.uint8).reshape(byte_width, count).T
    )
    return value_bytes.view("<i8").ravel()


def pack_each(sequences: Ragged) -> pa.BinaryArray:
    """Encode each sequence with a vectorized `pack`. Sequences may be short but not empty."""
    values = sequences.values.astype("<u8")
    lengths = sequences.lengths
    max_values = np.maximum.reduceat(values, sequences.offsets[:-1])
    widths = np.searchsorted(1 << np.arange(0, 64, 8, np.uint64), max_values, "right")
    packed = Ragged.from_lengths(np.empty(widths @ lengths, np.uint8), widths * lengths)
    for plane, value_indices, packed_indices in _iter_byte_planes(
        packed.offsets, lengths
    ):
        packed.values[packed_indices] = values.view(np.uint8)[plane::8][value_indices]
    return packed.to_strings().cast(pa.binary())


def unpack_each(encoded: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode the output of `pack_each` into one flat integer array."""
    packed = Ragged.from_strings(encoded)
    values = np.zeros(lengths.sum(), "<i8")
    for plane, value_indices, packed_indices in _iter_byte_planes(
        packed.offsets, lengths
    ):
        values.view(np.uint8)[plane::8][value_indices] = packed.values[packed_indices]
    return values


def _iter_byte_planes(
    offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each byte plane's number, its value indices and their indices in the packed bytes."""
    widths = np.diff(offsets) // lengths
    starts = np.cumsum(lengths) - lengths
    for plane in range(widths.max(initial=0)):
        sizes = np.where(widths > plane, lengths, 0)
        yield plane, concat_ranges(starts, sizes), concat_ranges(
            offsets[:-1] + plane * lengths, sizes
        )
