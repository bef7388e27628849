"""An R-tree self-join over count vectors.

Each set is mapped to a point by hashing its tokens into groups and counting the tokens per group.
Within a group, two sets share at most the smaller of their counts, so the sum of the element-wise
minima is an upper bound on their overlap. Applied to the upper corners of two bounding boxes, the
same sum bounds the overlap of any pair of points they contain.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8

# Number of box pairs expanded per batch. Each has up to FANOUT ** 2 child pairs.
_PAIRS_PER_BATCH = 256


def is_similar[Size: (int, np.ndarray)](
    overlap: Size, size_sum: Size, threshold: Fraction
) -> Size:
    """Check in exact arithmetic whether two sets meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _Boxes(NamedTuple):
    """The bounding boxes of one tree level: upper corner, cell range and set size range."""

    corner: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.corner), FANOUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        return _Boxes(
            *(ufunc.reduceat(bounds, starts) for ufunc, bounds in zip(reducers, self))
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the box pairs that may contain two similar sets from the same cell."""
        size_sums = self.smallest[left] + self.smallest[right]
        mask = self.last_cell[left] >= self.first_cell[right]
        mask &= is_similar(
            np.minimum(self.largest[left], self.largest[right]), size_sums, threshold
        )
        left = left[mask]
        right = right[mask]
        size_sums = size_sums[mask]
        max_overlap = np.minimum(self.corner[left], self.corner[right]).sum(
            axis=1, dtype=np.int64
        )
        mask = is_similar(max_overlap, size_sums, threshold)
        return left[mask], right[mask]


class CountTree:
    """A packed R-tree over count vectors. Input must be sorted by cell, then by set size.

    The cell is treated as an extra dimension, so a single tree indexes all cells in a batch.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        sizes = counts.sum(axis=1, dtype=np.int64)
        points = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        self._levels = [_Boxes(points, cells, cells, sizes, sizes)]
        while len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all same-cell point pairs whose overlap bound meets the threshold."""
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 2, root, root)] if len(self._levels) > 1 else []
        while stack:
            height, left, right = stack.pop()
            boxes = self._levels[height]
            left = np.add.outer(left * FANOUT, left_child).ravel()
            right = np.add.outer(right * FANOUT, right_child).ravel()
            is_valid = (right < len(boxes.corner)) & (
                left <= right if height else left < right
            )
            left, right = boxes.promising(left[is_valid], right[is_valid], threshold)
            if not height:
                yield left, right
                continue
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((height - 1, left[batch], right[batch]))
