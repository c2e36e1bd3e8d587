"""Bin packing on a length histogram: pair large items, then apply best-fit decreasing to the rest.

Items of the same length are interchangeable, as are bins with the same contents. The plan therefore
processes runs of identical bins together, and its size depends on the capacity, not the item count.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``items`` items of one ``length``, from ``first_item`` on, to consecutive bins.

    Each bin from ``first_bin`` on holds ``per_bin`` of them, starting at ``first_offset``.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinRun(NamedTuple):
    gap: int
    first: int
    bins: int


class BinPlan:
    """Packing plan for ``counts[length]`` items of each length.

    ``placements`` assigns the items to bins, and ``bins`` is the number of bins used.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        if any(not 0 < length <= capacity for length in counts):
            raise ValueError(f"Lengths must lie between 1 and {capacity}")
        self.capacity = capacity
        self.bins = 0
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._runs: list[_BinRun] = []
        lengths = sorted(length for length, count in counts.items() if count)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in reversed(lengths):
            self._fit_best(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair the largest remaining item with the largest one that fits alongside it.

        Pairs are sufficient because no bin can hold three large items.
        """
        while large_lengths:
            length = large_lengths[-1]
            feasible = large_lengths[
                : bisect_right(large_lengths, self.capacity - length)
            ]
            matches = [
                other
                for other in feasible[-2:]
                if self._left[other] > (other == length)
            ]
            bin_items = [length, *matches[-1:]]
            run = self._open(
                min(self._left[item] // bin_items.count(item) for item in bin_items)
            )
            for item in bin_items:
                run = self._place(run, item, 1)
                if not self._left[item]:
                    large_lengths.remove(item)
            insort(self._runs, run)

    def _fit_best(self, length: int) -> None:
        """Place each item of this length in the fullest bin that fits it, or open a new bin."""
        while remaining := self._left[length]:
            best_idx = bisect_left(self._runs, (length,))
            free_space = (
                self._runs[best_idx].gap
                if best_idx < len(self._runs)
                else self.capacity
            )
            per_bin = min(free_space // length, remaining)
            num_bins = remaining // per_bin
            run = (
                self._runs.pop(best_idx)
                if best_idx < len(self._runs)
                else self._open(num_bins)
            )
            if num_bins < run.bins:
                insort(
                    self._runs,
                    _BinRun(free_space, run.first + num_bins, run.bins - num_bins),
                )
                run = run._replace(bins=num_bins)
            insort(self._runs, self._place(run, length, per_bin))

    def _open(self, num_bins: int) -> _BinRun:
        self.bins += num_bins
        return _BinRun(self.capacity, self.bins - num_bins, num_bins)

    def _place(self, run: _BinRun, length: int, per_bin: int) -> _BinRun:
        first_item = self._counts[length] - self._left[length]
        num_items = run.bins * per_bin
        self.placements.append(
            Placement(
                length,
                first_item,
                num_items,
                run.first,
                per_bin,
                self.capacity - run.gap,
            )
        )
        self._left[length] -= num_items
        return run._replace(gap=run.gap - length * per_bin)
