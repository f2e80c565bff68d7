"""Centre initialisation over the full dataset using k-means|| (Bahmani et al., 2012).

Each pass samples more candidates, with probability proportional to the squared distance from the
nearest existing one, so even a small, distant cluster gets a candidate. A final pass weights each
candidate by its nearest points. The centres are then chosen from this small weighted set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from buyerlens.models.blocks import PointBlocks, Statistics
from buyerlens.models.kmeans import cluster_sums, update_centres, squared_distances

_SAMPLING_PASSES = 4
_SAMPLES_PER_PASS = 48
_GREEDY_TRIALS = 4
_RESTARTS = 8
_KMEANS_STEPS = 10


class Sketch(NamedTuple):
    """A summary of a group's points: per-cell ``means`` and ``counts``, and within-cell scatter."""

    means: np.ndarray
    counts: np.ndarray
    scatter: float

    def variance(self, centres: np.ndarray) -> float:
        """Return the mean squared distance per axis from points to their cell's nearest centre."""
        between_scatter = self.counts @ squared_distances(self.means, centres).min(
            axis=1
        )
        return (self.scatter + between_scatter) / self.counts.sum() / centres.shape[1]

    def starts(self, k: int, seed: int) -> list[np.ndarray]:
        """Return two sets of ``k`` initial centres: the best k-means++ restart and farthest-first."""
        rng = np.random.default_rng([seed, k])
        restarts = [self._settled(self._drawn(k, rng)) for _ in range(_RESTARTS)]
        return [
            min(restarts, key=self.variance),
            self._settled(self._farthest_first(k)),
        ]

    def _drawn(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Sample ``k`` centres using greedy k-means++."""
        centres = rng.choice(self.means, 1, p=self.counts / self.counts.sum())
        while len(centres) < k:
            min_sq_distances = squared_distances(self.means, centres).min(axis=1)
            weights = self.counts * min_sq_distances
            probabilities = weights / weights.sum() if weights.any() else None
            trials = rng.choice(self.means, _GREEDY_TRIALS, p=probabilities)
            trial_costs = np.minimum(
                min_sq_distances[:, None], squared_distances(self.means, trials)
            )
            centres = np.vstack([centres, trials[(self.counts @ trial_costs).argmin()]])
        return centres

    def _farthest_first(self, k: int) -> np.ndarray:
        indices = [self.counts.argmax()]
        while len(indices) < k:
            indices.append(
                squared_distances(self.means, self.means[indices]).min(axis=1).argmax()
            )
        return self.means[indices]

    def _settled(self, centres: np.ndarray) -> np.ndarray:
        """Refine the centres with a few k-means steps and sort them, ignoring rounding error."""
        for _ in range(_KMEANS_STEPS):
            centres = update_centres(
                centres, cluster_sums(centres, self.means, self.counts)
            )
        return centres[np.lexsort(centres.astype(np.float32).T)]


def sketch_groups(
    blocks: PointBlocks, draws: Sequence[tuple[int, int]], dims: int
) -> list[Sketch]:
    """Build a sketch for each (group, seed) pair in ``draws``, sharing passes over the data.

    Sampling uses a hash of each point's values and the seed, so it does not depend on row order or
    partitioning. Non-finite points are excluded.
    """
    candidates = [np.zeros((0, dims))] * len(draws)
    for _ in range(_SAMPLING_PASSES):
        for index, samples in blocks.total(
            partial(_sample_candidates, draws, candidates), _merge_min_samples
        ).items():
            sampled_points = samples.reshape(_SAMPLES_PER_PASS, -1)[:, 1:]
            candidates[index] = np.unique(
                np.vstack([candidates[index], sampled_points]), axis=0
            )

    sketches = [Sketch(np.zeros((1, dims)), np.ones(1), 0.0)] * len(draws)
    for index, totals in blocks.total(
        partial(_candidate_statistics, draws, candidates)
    ).items():
        sums = totals[1:].reshape(-1, dims + 1)
        non_empty = sums[:, 0] > 0
        counts = sums[non_empty, 0]
        shifts = sums[non_empty, 1:] / sums[non_empty, :1]
        scatter = max(totals[0] - counts @ (shifts**2).sum(axis=1), 0.0)
        sketches[index] = Sketch(candidates[index][non_empty] + shifts, counts, scatter)
    return sketches


def _draws_for_group(
    draws: Sequence[tuple[int, int]], group: int, points: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the index and seed of each draw for a block's group, with the block's valid points."""
    valid_points = points[(np.abs(points) < np.finfo(np.float32).max).all(axis=1)]
    for index, (draw_group, seed) in enumerate(draws):
        if draw_group == group and len(valid_points):
            yield index, seed, valid_points


def _nearest(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    points = points - candidates[0]
    candidates = candidates - candidates[0]
    return ((candidates**2).sum(axis=1) - 2 * points @ candidates.T).argmin(axis=1)


def _sample_candidates(
    draws: Sequence[tuple[int, int]],
    candidates: list[np.ndarray],
    group: int,
    block: np.ndarray,
) -> Statistics:
    """Yield each draw's minimum exponential keys and their points, with squared distance as rate."""
    for index, seed, points in _draws_for_group(draws, group, block):
        centres = candidates[index]
        rates = np.ones(len(points))
        if len(centres):
            rates = ((points - centres[_nearest(points, centres)]) ** 2).sum(axis=1)
        uniforms = _hash_uniforms(points, np.random.default_rng([seed, len(centres)]))
        with np.errstate(divide="ignore"):
            keys = -np.log(uniforms) / rates[:, None]
        yield index, np.column_stack([keys.min(axis=0), points[keys.argmin(axis=0)]])


def _hash_uniforms(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Hash each point's rounded values to one uniform number between 0 and 1 per sample."""

    def random_odd_ints(n: int) -> np.ndarray:
        return rng.integers(1 << 64, size=n, dtype=np.uint64) | np.uint64(1)

    hashes = points.astype(np.float32).view(np.uint32).astype(
        np.uint64
    ) @ random_odd_ints(points.shape[1])
    mixed = (hashes ^ hashes >> np.uint64(32))[:, None] * random_odd_ints(
        _SAMPLES_PER_PASS
    ) + random_odd_ints(_SAMPLES_PER_PASS)
    return ((mixed >> np.uint64(12)) + 0.5) / 2.0**52


def _merge_min_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.reshape(_SAMPLES_PER_PASS, -1)
    right = right.reshape(_SAMPLES_PER_PASS, -1)
    return np.where(left[:, :1] <= right[:, :1], left, right)


def _candidate_statistics(
    draws: Sequence[tuple[int, int]],
    candidates: list[np.ndarray],
    group: int,
    block: np.ndarray,
) -> Statistics:
    """Yield total squared distance to the nearest candidates, then their counts and offset sums."""
    for index, _, points in _draws_for_group(draws, group, block):
        centres = candidates[index]
        nearest = _nearest(points, centres)
        offsets = points - centres[nearest]
        sums = np.zeros((len(centres), centres.shape[1] + 1))
        np.add.at(sums, nearest, np.column_stack([np.ones(len(points)), offsets]))
        yield index, np.append((offsets**2).sum(), sums)
