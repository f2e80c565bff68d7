"""Nearest-neighbour search within one cell of bounded size, using a task-local k-d tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Relative tolerance added to distance bounds so that rounding error cannot exclude a neighbour.
TOLERANCE = 1e-12

_POINTS_PER_BOX = 256
_QUERY_BATCH_SIZE = 256

# The point indices of a leaf node, and a batch of query indices to compare against it.
_CandidateBatch = tuple[np.ndarray, np.ndarray]


class KDTreeNode:
    """A k-d tree node over ``rows`` of ``points``, split recursively on its max-variance axis."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None) -> None:
        self.points = points
        self._rows = np.arange(len(points)) if rows is None else rows
        node_points = points[self._rows]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._halves: list[KDTreeNode] = []
        if len(node_points) > _POINTS_PER_BOX:
            self._axis = node_points.var(axis=0).argmax()
            sorted_rows = self._rows[np.argsort(node_points[:, self._axis])]
            self._halves = [
                KDTreeNode(points, half) for half in np.array_split(sorted_rows, 2)
            ]

    def shortlist(
        self, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate neighbours as parallel arrays of query indices and point indices.

        The candidates include each query's ``k`` nearest points within its radius. Each leaf with
        more than ``k`` points in range tightens that radius, starting with the query's own leaf.
        """
        all_query_ids = np.arange(len(queries))
        bounds = radii**2 * (1 + TOLERANCE)

        def search_leaf(rows: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
            sq_dists, error = _squared_distances(self.points[rows], queries[query_ids])
            in_range = sq_dists <= (bounds[query_ids] + error)[:, None]
            if (exceeds_k := np.count_nonzero(in_range, axis=1) > k).any():
                sq_dists = sq_dists[exceeds_k]
                error = error[exceeds_k]
                query_ids = query_ids[exceeds_k]
                kth_sq_dist = np.partition(sq_dists, k - 1, axis=1)[:, k - 1]
                bounds[query_ids] = np.minimum(bounds[query_ids], kth_sq_dist + error)
                in_range[exceeds_k] = sq_dists <= (bounds[query_ids] + error)[:, None]
            return in_range

        for batch in self._homes(queries, all_query_ids):
            search_leaf(*batch)
        candidates = [np.zeros((2, 0), np.intp)]
        for rows, query_ids in self._within(queries, bounds, all_query_ids):
            in_range = np.flatnonzero(search_leaf(rows, query_ids))
            candidates.append(
                (query_ids[in_range // len(rows)], rows[in_range % len(rows)])
            )
        return tuple(map(np.concatenate, zip(*candidates)))

    def _homes(
        self, queries: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[_CandidateBatch]:
        if self._halves and len(query_ids):
            left, right = self._halves
            is_left = queries[query_ids, self._axis] <= left._high[self._axis]
            yield from left._homes(queries, query_ids[is_left])
            yield from right._homes(queries, query_ids[~is_left])
        else:
            yield from self._meetings(query_ids)

    def _within(
        self, queries: np.ndarray, bounds: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[_CandidateBatch]:
        query_points = queries[query_ids]
        deltas = query_points - query_points.clip(self._low, self._high)
        query_ids = query_ids[
            np.einsum("ij,ij->i", deltas, deltas) <= bounds[query_ids]
        ]
        if self._halves and len(query_ids):
            for child in self._halves:
                yield from child._within(queries, bounds, query_ids)
        else:
            yield from self._meetings(query_ids)

    def _meetings(self, query_ids: np.ndarray) -> Iterator[_CandidateBatch]:
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            yield self._rows, query_ids[start : start + _QUERY_BATCH_SIZE]


def _squared_distances(
    points: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances and a rounding error bound per query, using one matrix product."""
    points, queries = points - points[0], queries - points[0]
    point_sq_norms, query_sq_norms = (
        np.einsum("ij,ij->i", x, x) for x in (points, queries)
    )
    left = np.column_stack([queries, query_sq_norms, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, np.ones(len(points)), point_sq_norms])
    return left @ right, TOLERANCE * (query_sq_norms + point_sq_norms.max())
