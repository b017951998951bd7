"""Bin packing for a single pool of items: best-fit decreasing, improved by local search.

The search moves one item between two underfull bins, or swaps items one-for-one or two-for-one. A change
is accepted only if it increases the sum of squared bin loads. This concentrates the free space in fewer
bins until they become empty, and guarantees termination.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

_MAX_SWAP_ITEMS = 3


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin it fits in. Return the item indexes in each bin."""
    bins, bins_by_free_space = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        index = bisect_left(bins_by_free_space, (lengths[item], 0))
        if index == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = bins_by_free_space.pop(index)
        bins[bin_id].append(item)
        insort(bins_by_free_space, (free_space - lengths[item], bin_id))
    return bins


class _SwapCandidateIndex:
    """Swap candidates (subsets of up to two items from an underfull bin), indexed by total length."""

    def __init__(self, bins: list[list[int]], lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self.bins: dict[int, list[int]] = {}
        self.fills: dict[int, int] = {}
        self._bundles: dict[int, dict[int, tuple[int, ...]]] = {}
        self._offers: dict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        for bin_id, items in enumerate(bins):
            self._stock(bin_id, items)

    def _stock(self, bin_id: int, items: list[int]) -> None:
        for total_length in self._bundles.pop(bin_id, ()):
            del self._offers[total_length][bin_id]
        self.bins[bin_id], self.fills[bin_id] = items, sum(
            self._lengths[item] for item in items
        )
        if not items:
            del self.bins[bin_id]
        elif self.fills[bin_id] < self._capacity:
            by_length = defaultdict(list)
            for item in items:
                by_length[self._lengths[item]].append(item)
            subsets = {
                a + b: (by_length[a][0], by_length[b][0])
                for a, b in combinations(by_length, 2)
            }
            subsets |= {
                2 * length: tuple(group[:2])
                for length, group in by_length.items()
                if len(group) > 1
            }
            self._bundles[bin_id] = (
                subsets
                | {length: (group[0],) for length, group in by_length.items()}
                | {0: ()}
            )
            for total_length, subset in self._bundles[bin_id].items():
                self._offers[total_length][bin_id] = subset

    def underfull(self) -> list[int]:
        """Return the IDs of bins with free space, fullest first."""
        return sorted(self._bundles, key=lambda bin_id: -self.fills[bin_id])

    def top_up(self, target: int) -> bool:
        """Apply the swap that adds load to ``target`` and most increases the squared loads. Return False if none does."""
        load = self.fills[target]
        best_gain = 0
        best_swap = None
        for total_length, outgoing in self._bundles.get(target, {}).items():
            for delta in range(1, self._capacity - load + 1):
                for source, incoming in self._offers[total_length + delta].items():
                    gain = delta * (load + delta - self.fills[source])
                    if (
                        gain > best_gain
                        and source != target
                        and len(outgoing) + len(incoming) <= _MAX_SWAP_ITEMS
                    ):
                        best_gain = gain
                        best_swap = (source, outgoing, incoming)
        if best_swap:
            source, outgoing, incoming = best_swap
            self._stock(
                target,
                [item for item in self.bins[target] if item not in outgoing]
                + list(incoming),
            )
            self._stock(
                source,
                [item for item in self.bins[source] if item not in incoming]
                + list(outgoing),
            )
        return best_swap is not None


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items until no swap improves the packing or the bin count reaches its lower bound."""
    min_bins = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    swap_index = _SwapCandidateIndex(bins, lengths, capacity)
    improved = True
    while improved and len(swap_index.bins) > min_bins:
        improved = sum(map(swap_index.top_up, swap_index.underfull()))
    return list(swap_index.bins.values())
