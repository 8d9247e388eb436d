"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a list of patterns, each with a bin
count. Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class Pattern(NamedTuple):
    """A group of `bins` identical bins, each with `runs` of (length, count) and `room` left."""

    room: int
    runs: tuple[tuple[int, int], ...]
    bins: int

    def adding(self, length: int, num_items: int, num_bins: int) -> "Pattern":
        """Return the pattern for `num_bins` of these bins with `num_items` items added to each."""
        return Pattern(
            self.room - length * num_items, (*self.runs, (length, num_items)), num_bins
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed, remainder = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return dominant bins of up to three items and a histogram of the remaining items.

    Bin A dominates bin B if B's items can be grouped so that each group is no longer than a
    distinct item of A. A bin that dominates all bins containing one of its items is part of an
    optimal packing (Martello and Toth, 1990). Removing items only eliminates competing bins, so a
    dominant bin is repeated until its items run out.
    """
    remaining, fixed = _RemainingItems(histogram), []
    while True:
        previous_count = len(fixed)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                items := _find_dominant_bin(remaining, length, capacity)
            ):
                runs = Counter(items)
                num_bins = min(
                    remaining.counts[size] // count for size, count in runs.items()
                )
                for size, count in runs.items():
                    remaining.add(size, -count * num_bins)
                fixed.append(
                    Pattern(capacity - sum(items), tuple(runs.items()), num_bins)
                )
        if len(fixed) == previous_count:
            return fixed, dict(+remaining.counts)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each item, longest first, to the fullest bin that has room for it.

    A bin that receives an item remains the best fit for that length until no more fit, so groups
    of identical bins are filled in one step. Each length adds at most two patterns.
    """
    patterns = [Pattern(capacity, (), sum(histogram.values()))]
    for length, num_unpacked in sorted(histogram.items(), reverse=True):
        while num_unpacked:
            best = patterns.pop(
                bisect_left(patterns, length, key=lambda pattern: pattern.room)
            )
            items_per_bin = min(best.room // length, num_unpacked)
            num_bins = min(best.bins, num_unpacked // items_per_bin)
            insort(patterns, best.adding(length, items_per_bin, num_bins))
            if num_bins < best.bins:
                insort(patterns, best._replace(bins=best.bins - num_bins))
            num_unpacked -= items_per_bin * num_bins
    return [pattern for pattern in patterns if pattern.runs]


class _RemainingItems:
    """A multiset of unpacked items, with their distinct lengths in ascending order."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def rising(self, above: int = 0) -> Iterator[int]:
        for index in range(bisect_right(self.lengths, above), len(self.lengths)):
            yield from repeat(self.lengths[index], self.counts[self.lengths[index]])

    def fit(self, count: int, free_space: int, above: int = 0) -> bool:
        """Return whether some `count` items longer than `above` fit into `free_space` together."""
        shortest = list(islice(self.rising(above), count))
        return len(shortest) == count and sum(shortest) <= free_space

    def longest(self, free_space: int, beside: int = 0) -> int:
        """Return the longest length that fits with another item of length `beside`, or 0."""
        index = bisect_right(self.lengths, free_space - beside)
        if index and self.lengths[index - 1] == beside and self.counts[beside] == 1:
            index -= 1
        return self.lengths[index - 1] if index else 0


def _find_dominant_bin(
    remaining: _RemainingItems, length: int, capacity: int
) -> tuple[int, ...]:
    """Return the lengths in the dominant bin for an item of `length`, or () if none is proven."""
    remaining.add(length, -1)
    completion = _find_dominant_completion(remaining, capacity - length)
    remaining.add(length, 1)
    return () if completion is None else (length, *completion)


def _find_dominant_completion(
    remaining: _RemainingItems, free_space: int
) -> tuple[int, ...] | None:
    first = remaining.longest(free_space)
    if first in (0, free_space):
        return (first,) if first else ()
    if remaining.fit(3, free_space):
        return None
    if second := remaining.longest(free_space, beside=first):
        return None if remaining.fit(2, free_space, above=second) else (first, second)
    short_lengths = remaining.lengths[
        : bisect_right(remaining.lengths, free_space // 2)
    ]
    has_longer_pair = any(
        size + remaining.longest(free_space, beside=size) > first
        for size in short_lengths
    )
    return None if has_longer_pair else (first,)
