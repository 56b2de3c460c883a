"""Bin packing over a histogram of item lengths. The size of the histogram depends only on the bin capacity.

First the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing problem", 1990)
fixes bins that some optimal packing is known to contain. Best-fit decreasing packs the rest.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping

# The item lengths in one bin, in packing order.
Pattern = tuple[int, ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern so that every item is packed."""
    fixed, remaining = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return the dominant bins of up to three items, and the histogram of the remaining items.

    A bin is dominant if it is at least as good as every other way to pack its first item. Removing items preserves
    dominance, so each pattern is repeated as many times as the item counts allow.
    """
    fixed, remaining = Counter(), +Counter(histogram)
    changed = True
    while changed:
        changed = False
        items = _expand_capped_histogram(remaining)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                pattern := _find_dominant_bin(length, items, capacity)
            ):
                num_bins = min(
                    remaining[item] // pattern.count(item) for item in pattern
                )
                fixed[pattern] += num_bins
                remaining -= Counter(
                    {item: num_bins * pattern.count(item) for item in pattern}
                )
                changed = True
                items = _expand_capped_histogram(remaining)
    return fixed, remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Put each item, longest first, into the fullest bin that fits it. Identical bins are updated as a batch."""
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    bins_by_free_space[capacity].append(((), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while remaining:
            while not bins_by_free_space[free_space]:
                free_space += 1
            pattern, num_bins = bins_by_free_space[free_space].pop()
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            bins_by_free_space[free_space - items_per_bin * length].append(
                (pattern + (length,) * items_per_bin, bins_used)
            )
            if bins_used < num_bins:
                bins_by_free_space[free_space].append((pattern, num_bins - bins_used))
            remaining -= bins_used * items_per_bin
    plan = Counter()
    for pattern, num_bins in (
        entry
        for entries in bins_by_free_space.values()
        for entry in entries
        if entry[0]
    ):
        plan[pattern] += num_bins
    return plan


def _expand_capped_histogram(histogram: Mapping[int, int]) -> list[int]:
    """List the items in ascending order, capped at four per length since no dominance check needs more."""
    return [
        length for length in sorted(histogram) for _ in range(min(histogram[length], 4))
    ]


def _find_dominant_bin(length: int, items: list[int], capacity: int) -> Pattern | None:
    free_space = capacity - length
    candidates = items[: bisect_right(items, free_space)]
    if length <= free_space:
        candidates.remove(length)
    if not candidates:
        return (length,)
    longest = candidates[-1]
    if (
        longest == free_space
        or len(candidates) == 1
        or sum(candidates[:2]) > free_space
    ):
        return length, longest
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    # Two more items fit, but never three. Pair each item with the longest preceding item that still fits.
    partner_bounds = (
        (item, bisect_right(candidates, free_space - item, hi=index))
        for index, item in enumerate(candidates)
    )
    pairs = [(item, candidates[end - 1]) for item, end in partner_bounds if end]
    if all(first + second <= longest for first, second in pairs):
        return length, longest
    best = pairs[-1]
    if best[0] == longest and all(
        second <= best[1] or first + second <= longest for first, second in pairs
    ):
        return length, *best
    return None
