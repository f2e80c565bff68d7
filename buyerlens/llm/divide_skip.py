"""T-occurrence search over one cell's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A query's posting lists are divided into long and short ones. The short lists are merged with a
heap, skipping sets that cannot reach the threshold, and each remaining candidate is looked up in
the long lists by binary search. A list of weight ``w`` counts as ``w`` occurrences.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from buyerlens.llm.batches import run_boundary_mask, row_indices

# Cost of a binary search relative to a heap operation. Determines how many lists count as long.
_MU = 0.0085


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles, represented by its posting ``lists`` and their ``weights``."""

    size: int
    lists: np.ndarray
    weights: np.ndarray


class IndexCell:
    """An inverted index over a bounded number of sets, numbered from 0."""

    def __init__(self, sets: Sequence[ShingleSet], min_percent: int) -> None:
        self._min_percent = min_percent
        self._sizes = np.array([s.size for s in sets])
        self._shared = np.array([s.weights.sum() for s in sets])
        list_ids = np.concatenate([s.lists for s in sets])
        order = np.argsort(list_ids, kind="stable")
        self._bounds = np.flatnonzero(run_boundary_mask(list_ids[order]))
        self._lists = list_ids[order[self._bounds[:-1]]]
        self._postings = np.repeat(np.arange(len(sets)), [len(s.lists) for s in sets])[
            order
        ]
        # Keys are sorted across all lists, so one searchsorted call can probe many lists.
        self._keys = row_indices(self._bounds) * len(sets) + self._postings

    def search(
        self, query: ShingleSet, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index and overlap of each eligible set that meets the similarity threshold.

        Results are in ascending index order. The caller may clear entries of the ``eligible``
        mask between results to skip those sets.
        """
        min_overlap = -(
            -self._min_percent * (query.size + self._sizes) // (100 + self._min_percent)
        )
        list_idx = np.minimum(
            np.searchsorted(self._lists, query.lists), len(self._lists) - 1
        )
        present = self._lists[list_idx] == query.lists
        list_idx = list_idx[present]
        weights = query.weights[present]
        eligible &= min_overlap <= np.minimum(self._shared, weights.sum())
        if not eligible.any():
            return

        threshold = int(min_overlap[eligible].min())
        lengths = self._bounds[list_idx + 1] - self._bounds[list_idx]
        longest_first = np.argsort(-lengths, kind="stable")
        list_idx = list_idx[longest_first]
        weights = weights[longest_first]
        max_long_weight = min(
            threshold - 1, threshold / (_MU * math.log2(lengths.max()) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        long_keys = list_idx[:n_long] * len(self._sizes)
        long_weights = weights[:n_long]
        long_total = int(long_weights.sum())

        merged = self._merge_skip(
            list_idx[n_long:], weights[n_long:], threshold - long_total, eligible
        )
        for candidate, overlap in merged:
            if overlap + long_total >= min_overlap[candidate]:
                probes = long_keys + candidate
                found = (
                    self._keys.take(np.searchsorted(self._keys, probes), mode="clip")
                    == probes
                )
                overlap += int(long_weights[found].sum())
                if overlap >= min_overlap[candidate]:
                    yield candidate, overlap

    def _merge_skip(
        self,
        list_idx: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        eligible: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield each eligible set that reaches ``threshold`` in these lists, with its weight."""
        postings = self._postings.data
        starts = self._bounds[list_idx]
        stops = self._bounds[list_idx + 1]
        cursors = (self._postings[starts], weights, starts, stops)
        heap = list(zip(*(column.tolist() for column in cursors)))
        heapq.heapify(heap)
        while heap:
            top, popped, popped_weight = heap[0][0], [], 0
            skip_to = top + int(eligible[top:].argmax())
            if not eligible[skip_to]:
                return
            while heap and heap[0][0] <= max(top, skip_to - 1):
                popped.append(heapq.heappop(heap))
                popped_weight += popped[-1][1]
            if skip_to == top and popped_weight >= threshold:
                yield top, popped_weight
                skip_to += 1
            elif skip_to == top:
                # No set before the new heap top can reach the weight threshold.
                while heap and popped_weight + heap[0][1] < threshold:
                    popped.append(heapq.heappop(heap))
                    popped_weight += popped[-1][1]
                if not heap:
                    return
                skip_to = heap[0][0]
            for _, weight, pos, stop in popped:
                if (pos := bisect_left(postings, skip_to, pos, stop)) < stop:
                    heapq.heappush(heap, (postings[pos], weight, pos, stop))
