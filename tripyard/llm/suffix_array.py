"""A suffix array over the words of one shard of documents."""

import numpy as np

from tripyard.llm.ragged import Ragged, run_start_mask


class SuffixArray:
    """A generalized suffix array over sequences of non-negative symbols.

    Each sequence ends with a unique negative sentinel, so matches cannot span sequences.
    """

    def __init__(self, sequences: Ragged):
        self.symbols, self.offsets = sequences.ended_with(0)
        self.symbols[self.offsets[1:] - 1] = -np.arange(1, len(self.offsets))
        self.suffixes = _sort_suffixes(self.symbols)

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each given slice of `pattern`, return the range of `suffixes` that start with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        active, depth = np.flatnonzero(lengths > 0), 0
        while len(active):
            targets = pattern[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at `depth` is >= target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    suffixes = np.argsort(symbols)
    active = np.arange(len(symbols))
    keys = symbols[suffixes]
    ranks = np.empty(len(symbols), np.int64)
    depth = 1
    while len(active):
        is_run_start = run_start_mask(keys)
        ranks[suffixes[active]] = np.maximum.accumulate(
            np.where(is_run_start, active, 0)
        )
        active = active[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = suffixes[active]
        keys = ranks[tied] * len(symbols) + ranks[tied + depth]
        order = np.argsort(keys)
        suffixes[active], keys, depth = tied[order], keys[order], 2 * depth
    return suffixes
