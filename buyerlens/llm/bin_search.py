"""Bin packing for a single shard: best-fit decreasing followed by a swap-based local search.

A bin is a list of item sizes. Items of equal size are interchangeable, so ids are not tracked.
"""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain, combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin that fits it."""
    return _best_fit(sorted(sizes, reverse=True), capacity)


def improve_packing(bins: list[Bin], capacity: int, max_failures: int = 3) -> list[Bin]:
    """Reduce the bin count with iterated local search.

    Swaps run until convergence. To escape the local optimum, the underfull bins and an equal
    number of full bins are then repacked in random order and searched again. The result is
    accepted if it uses fewer bins. The search stops at the lower bound or after ``max_failures``
    consecutive attempts without improvement. The output is deterministic.
    """
    lower_bound = -(-sum(map(sum, bins)) // capacity)
    rng = random.Random(0)
    n_failures = 0
    bins = swap_until_converged(bins, capacity)
    while len(bins) > lower_bound and n_failures < max_failures:
        bins.sort(key=lambda items: (sum(items) == capacity, rng.random()))
        n_repack = 2 * sum(sum(items) < capacity for items in bins)
        sizes = list(chain.from_iterable(bins[:n_repack]))
        rng.shuffle(sizes)
        candidate = (
            swap_until_converged(_best_fit(sizes, capacity), capacity) + bins[n_repack:]
        )
        bins, n_failures = (
            (candidate, 0) if len(candidate) < len(bins) else (bins, n_failures + 1)
        )
    return bins


def swap_until_converged(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move load from emptier to fuller bins until the sum of squared loads stops increasing."""
    while _run_swap_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    bins: list[Bin] = []
    bins_by_slack: dict[int, list[Bin]] = defaultdict(list)
    slack_bits = 0
    for size in sizes:
        if feasible_bits := slack_bits >> size:
            slack = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target = bins_by_slack[slack].pop()
            if not bins_by_slack[slack]:
                slack_bits ^= 1 << slack
        else:
            slack, target = capacity, []
            bins.append(target)
        target.append(size)
        bins_by_slack[slack - size].append(target)
        slack_bits |= 1 << slack - size
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> int:
    """Fill each bin from the remaining bins, fullest first, and return the number of swaps."""
    index = _SwapCandidateIndex(bins)
    n_swaps = 0
    while (target := index.withdraw_fullest()) is not None:
        while index.top_up(target, capacity - sum(target)):
            n_swaps += 1
    return n_swaps


def _candidate_item_groups(items: Bin) -> list[ItemGroup]:
    """Return the distinct groups of one or two items in a bin."""
    counts = Counter(items)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*((size,) for size in counts), *equal_pairs, *combinations(counts, 2)]


class _SwapCandidateIndex:
    """Swap candidates keyed by item count and total size, ordered by ascending bin load.

    An indexed bin's load only decreases, so a candidate is stale once its bin's load has changed.
    """

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._fills: dict[int, int] = {}
        self._fullest: list[tuple[int, int]] = []
        self._offers: dict[tuple[int, int], list[tuple[int, int, ItemGroup]]] = (
            defaultdict(list)
        )
        self._size_bits = {1: 0, 2: 0}
        for bin_idx in range(len(bins)):
            self._advertise(bin_idx)

    def withdraw_fullest(self) -> Bin | None:
        """Remove and return the fullest non-empty bin in the index, or None if there is none."""
        while self._fullest:
            neg_load, bin_idx = heapq.heappop(self._fullest)
            if neg_load and self._fills.get(bin_idx) == -neg_load:
                del self._fills[bin_idx]
                return self._bins[bin_idx]
        return None

    def top_up(self, target: Bin, slack: int) -> bool:
        """Apply the move, one-for-one swap or two-for-one swap that most reduces a bin's slack."""
        groups = _candidate_item_groups(target) if slack else []
        swaps = [
            ((), 1),
            *((out, 1) for out in groups),
            *((out, 2) for out in groups if len(out) == 1),
        ]
        while True:
            gains = [
                (
                    self._size_bits[n_items] >> sum(outgoing) + 1 & (1 << slack) - 1
                ).bit_length()
                for outgoing, n_items in swaps
            ]
            if not (gain := max(gains)):
                return False
            outgoing, n_items = swaps[gains.index(gain)]
            if candidate := self._emptiest_offer(n_items, sum(outgoing) + gain):
                bin_idx, incoming = candidate
                _move_items(incoming, self._bins[bin_idx], target)
                _move_items(outgoing, target, self._bins[bin_idx])
                self._advertise(bin_idx)
                return True

    def _advertise(self, bin_idx: int) -> None:
        load = self._fills[bin_idx] = sum(self._bins[bin_idx])
        heapq.heappush(self._fullest, (-load, bin_idx))
        for group in _candidate_item_groups(self._bins[bin_idx]):
            heapq.heappush(self._offers[len(group), sum(group)], (load, bin_idx, group))
            self._size_bits[len(group)] |= 1 << sum(group)

    def _emptiest_offer(self, n_items: int, size: int) -> tuple[int, ItemGroup] | None:
        candidates = self._offers[n_items, size]
        while candidates:
            load, bin_idx, group = heapq.heappop(candidates)
            if self._fills.get(bin_idx) == load:
                return bin_idx, group
        self._size_bits[n_items] ^= 1 << size
        return None


def _move_items(group: ItemGroup, source: Bin, target: Bin) -> None:
    for size in group:
        source.remove(size)
        target.append(size)
