"""Find all occurrences of many short patterns using a suffix array (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from dwellfit.llm.ragged import (
    counts_to_offsets,
    owners,
    concat_ranges,
    find_run_starts,
)


class SuffixArray:
    """Suffix array over a sequence of code points, sorted by the first `depth` characters of each suffix."""

    def __init__(self, code_points: np.ndarray, depth: int):
        is_present = np.bincount(code_points, minlength=1) > 0
        # Symbols are numbered from 1, reserving 0 as the end-of-text sentinel.
        self._symbol_of = np.append(np.cumsum(is_present) * is_present, 0)
        self._symbols = np.append(
            self._symbol_of[code_points], np.zeros(depth, np.int64)
        )
        self.order = _sort_suffixes(self._symbols, len(code_points), depth)

    def occurrences(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, given concatenated patterns and their lengths.

        Each pattern's suffix range is narrowed by binary search, one character at a time. Adjacent patterns with a
        common prefix share the search for that prefix, so sorted patterns perform best.
        """
        symbols = self._symbol_of.take(code_points, mode="clip")
        pattern_starts = counts_to_offsets(lengths)[:-1]
        can_match = np.bincount(owners(lengths), symbols == 0, len(lengths)) == 0
        low = np.zeros(len(lengths), np.int64)
        high = can_match * len(self.order)
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > offset) & (low < high))
            targets = symbols[pattern_starts[active] + offset]
            run_starts = find_run_starts(low[active] * len(self._symbol_of) + targets)
            representatives = active[run_starts]
            run_lengths = np.diff(run_starts, append=len(active))
            lower_bounds = self._first_at_least(
                targets[run_starts], offset, low[representatives], high[representatives]
            )
            low[active] = lower_bounds.repeat(run_lengths)
            high[active] = self._first_at_least(
                targets[run_starts] + 1, offset, lower_bounds, high[representatives]
            ).repeat(run_lengths)
        return self.order[concat_ranges(low, high - low)], owners(high - low)

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_below = self._symbols[self.order[mid] + offset] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return low


def _sort_suffixes(symbols: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Sort suffixes with a variant of prefix doubling that packs as many ranks as fit in a 64-bit key each round."""
    ranks, prefix_length = symbols.copy(), 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        offsets = range(0, depth, prefix_length)[: 63 // rank_bits]
        keys = np.zeros(size, np.int64)
        for offset in offsets:
            keys <<= rank_bits
            keys |= ranks[offset : offset + size]
        order = np.argsort(keys)
        prefix_length = prefix_length * len(offsets)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)
