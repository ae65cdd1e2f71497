"""Bin packing on a histogram of lengths. Runtime depends on the bin capacity rather than the number of items."""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A combination of item `lengths` and the number of `bins` packed with it."""

    lengths: tuple[int, ...]
    bins: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[BinPattern]:
    """Pack items given as counts by length: fix the dominant sets, then apply best-fit decreasing to the rest."""
    remaining = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"cannot pack a length of {length} into {capacity}")
        remaining[length] = count
    return fix_dominant_sets(remaining) + best_fit_decreasing(remaining)


def fix_dominant_sets(remaining: np.ndarray) -> list[BinPattern]:
    """Apply the Martello-Toth reduction (1990), removing the fixed items from the `remaining` histogram in place.

    A set dominates another if the other's items can be grouped so that each group fits in place of one of its items.
    If a set dominates all others containing a given item, some optimal packing uses it as a bin. Removing items only
    eliminates competing sets, so the set stays dominant for as many bins as its items can fill.
    """
    patterns: list[BinPattern] = []
    while True:
        previous_count = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, remaining)
            ):
                lengths, counts_per_bin = np.unique(dominant_set, return_counts=True)
                num_bins = int((remaining[lengths] // counts_per_bin).min())
                remaining[lengths] -= num_bins * counts_per_bin
                patterns.append(BinPattern(dominant_set, num_bins))
        if len(patterns) == previous_count:
            return patterns


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that can hold it. Identical bins are filled in bulk."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        num_items = int(counts[length])
        while num_items:
            best_idx = bisect_left(open_bins, (length,))
            free_space, (contents, num_bins) = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (capacity, BinPattern((), num_items))
            )
            # A bin remains the best fit after receiving an item, so keep filling it while items fit.
            items_per_bin = min(free_space // length, num_items)
            num_filled = min(num_bins, num_items // items_per_bin)
            num_items -= num_filled * items_per_bin
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    BinPattern(contents + (length,) * items_per_bin, num_filled),
                ),
            )
            if contents and num_filled < num_bins:
                insort(
                    open_bins, (free_space, BinPattern(contents, num_bins - num_filled))
                )
    return [pattern for _, pattern in open_bins]


def _find_dominant_set(length: int, remaining: np.ndarray) -> tuple[int, ...] | None:
    """Return a set of up to three items that dominates all others containing an item of this length, or None."""
    free_space = len(remaining) - 1 - length
    available = remaining[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if largest == free_space:
        return length, largest
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    second_candidates = candidates[:-1][candidates[:-1] <= free_space - largest]
    second = int(second_candidates.max(initial=0))
    # A pair is not dominated if its smaller item exceeds `second` and its sum exceeds `largest`.
    partner_idx = np.searchsorted(candidates, free_space - candidates, "right") - 1
    is_undominated = (
        (candidates > second)
        & (partner_idx > np.arange(len(candidates)))
        & (candidates + candidates[partner_idx] > largest)
    )
    if is_undominated.any():
        return None
    return (length, largest, second) if second else (length, largest)
