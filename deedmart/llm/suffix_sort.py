"""Suffix array construction by merge sort, using prefix hashes for logarithmic-time comparisons.

Many small suffix arrays are built in one batch, so each step is a single vectorized NumPy operation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deedmart.llm.blocks import enumerate_counts

# Base of the polynomial hashes, computed modulo 2**64.
BASE = 0x9E3779B97F4A7C15

# Returns the longest common prefix (LCP) length in bytes for each pair of suffixes.
Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """The strings ``data[starts[n]:starts[n] + lengths[n]]``, in consecutive groups of the given ``sizes``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._longest = int(lengths.max())
        self._data = np.append(data, np.zeros(self._longest + 1, np.uint8))
        self._starts, self._lengths = starts, lengths
        self._place = enumerate_counts(sizes)[1]
        self._powers = np.cumprod(np.full(len(self._data), BASE, np.uint64))
        self._prefixes = np.append(np.uint64(0), np.cumsum(self._data * self._powers))

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's suffix array and each entry's LCP with its predecessor (-1 for a group's first entry).

        Adjacent entries are verified byte by byte. If a hash collision broke the order, re-sort with exact comparisons.
        """
        non_first = np.flatnonzero(self._place)
        for lcp_fn in (self._hashed_extension, self._exact_extension):
            order = self._merge_sort(lcp_fn)
            lcp = np.full(len(order), -1)
            lcp[non_first] = self._exact_extension(
                order[non_first - 1], order[non_first]
            )
            if self._in_order(
                order[non_first - 1], order[non_first], lcp[non_first]
            ).all():
                break
        return order, lcp

    def _merge_sort(self, lcp_fn: Extension) -> np.ndarray:
        """Run a bottom-up merge sort, inserting each suffix of a right run into the left run by binary search."""
        order, width = np.arange(len(self._starts)), 1
        while width <= self._place.max():
            in_right_run = self._place & width > 0
            right_idx = np.flatnonzero(in_right_run)
            right_start = right_idx - self._place[right_idx] % width
            low = right_start - width
            high = right_start.copy()
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                left = order[middle]
                right = order[right_idx[active]]
                is_ordered = self._in_order(left, right, lcp_fn(left, right))
                low[active[is_ordered]], high[active[~is_ordered]] = (
                    middle[is_ordered] + 1,
                    middle[~is_ordered],
                )
            merged = np.full(len(order), -1)
            # The running maximum keeps output positions unique even if a hash collision made comparisons inconsistent.
            merged[np.maximum.accumulate(low) + right_idx - right_start] = order[
                right_idx
            ]
            merged[merged < 0] = order[~in_right_run]
            order, width = merged, 2 * width
        return order

    def _in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        is_smaller = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp == self._lengths[left]) | (
            (lcp < self._lengths[right]) & is_smaller
        )

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find LCP lengths by binary search on prefix hashes, scaling each hash by the other's power of the base."""
        a, b = self._starts[left], self._starts[right]
        prefix_a = self._prefixes[a]
        prefix_b = self._prefixes[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            probe = np.minimum(lcp + (1 << bit), max_lcp)
            equal = (self._prefixes[a + probe] - prefix_a) * power_b == (
                self._prefixes[b + probe] - prefix_b
            ) * power_a
            lcp = np.where(equal, probe, lcp)
        return lcp

    def _exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self._lengths[left], self._lengths[right]),
        )
