"""k-means with explicit initial centres, which MLlib's DataFrame API does not support."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, lit, sqrt

from buyerlens.functions.vectors import array_argmin, squared_distance
from buyerlens.models.blocks import Statistics, point_blocks


def fit_kmeans(
    points: DataFrame,
    centres: np.ndarray,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> tuple[np.ndarray, int]:
    """Iterate until no centre moves more than ``tolerance``; return centres and iteration count."""
    n_iterations, max_shift = 0, np.inf
    with point_blocks(points.withColumn("group", lit(0))) as blocks:
        while max_shift > tolerance and n_iterations < max_iterations:
            totals = blocks.total(partial(_summarise_block, centres))
            means = update_centres(centres, totals[0]) if totals else centres
            max_shift = np.linalg.norm(means - centres, axis=1).max()
            centres, n_iterations = means, n_iterations + 1
    return centres, n_iterations


def with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre as ``prediction`` and its ``distance``. Ties use the lowest index."""
    return points.withColumn("squares", array(*map(squared_distance, centres))).select(
        *points.columns,
        array_argmin("squares").alias("prediction"),
        sqrt(array_min("squares")).alias("distance"),
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def cluster_sums(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the total weight, followed by the weighted sum, of the points nearest each centre."""
    membership = np.eye(len(centres))[squared_distances(points, centres).argmin(axis=1)]
    return (membership.T * weights) @ np.column_stack([np.ones(len(points)), points])


def update_centres(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute cluster means from ``cluster_sums``. An empty cluster keeps its centre."""
    counts, sums = np.split(totals.reshape(len(centres), -1), [1], axis=1)
    return np.where(counts > 0, sums / np.maximum(counts, 1), centres)


def _summarise_block(centres: np.ndarray, group: int, points: np.ndarray) -> Statistics:
    yield group, cluster_sums(centres, points)
