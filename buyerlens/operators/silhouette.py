"""Compute silhouette scores without pairwise row comparisons.

Input rows have a ``vector`` of ``dims`` values and a ``prediction``. ``run_col`` identifies each
row's clustering, so several clusterings can be scored together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    log1p,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from buyerlens.functions.vectors import (
    centroid,
    bin_index,
    is_finite,
    rfm_vector,
    spread,
)
from buyerlens.operators.arrow import to_matrix
from buyerlens.operators.columns import total_within
from buyerlens.operators.joins import lookup_join
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.workspace import collect_at_most

MAX_CLUSTERS = 50_000

# Per-axis bin edges for the Euclidean estimate. Quantiles are closer together in the sparse tails.
_GRID_QUANTILES = (0.01, 0.05, 0.14, 0.27, 0.42, 0.58, 0.73, 0.86, 0.95, 0.99)
_ROUNDING_TOLERANCE = 1e-12


def export_points(exports: DataFrame) -> DataFrame:
    """Add the RFM ``vector`` to export rows, dropping rows where it is not finite."""
    all_finite = is_finite(sum(log1p(measure) for measure in RFM_MEASURES))
    return exports.where(all_finite).withColumn("vector", rfm_vector())


def row_scores(points: DataFrame, run_col: str, dims: int) -> DataFrame:
    """Add each row's exact silhouette ``score`` under squared Euclidean distance.

    The mean squared distance to a cluster's rows is the squared distance to its centroid plus its
    spread, so one summary per cluster replaces all pairs and the rows are never shuffled. Also adds
    ``own_distance``, and the nearest other cluster as ``nearer_cluster`` and ``nearer_distance``.
    The score is 0 for a singleton cluster and null if there is no other cluster.
    """
    summaries = points.groupBy(run_col, "prediction").agg(*_cluster_aggregates(dims))
    clusters_by_run = defaultdict(list)
    for cluster in sorted(collect_at_most(summaries, MAX_CLUSTERS, "clusters")):
        clusters_by_run[cluster[run_col]].append(cluster)

    @arrow_udf("own double, nearer double, cluster int")
    def distances(runs: pa.Array, predictions: pa.Array, vectors: pa.Array) -> pa.Array:
        keys = runs.dictionary_encode()
        labels = predictions.to_numpy()
        matrix = to_matrix(vectors)
        result = np.empty((3, len(matrix)))
        for index, key in enumerate(keys.dictionary.to_pylist()):
            mask = keys.indices.to_numpy() == index
            result[:, mask] = _mean_distances(
                matrix[mask], labels[mask], clusters_by_run[key]
            )
        intra, nearest, cluster = (
            pa.array(values, mask=~np.isfinite(values)) for values in result
        )
        return pa.StructArray.from_arrays(
            [intra, nearest, cluster.cast(pa.int32())], ["own", "nearer", "cluster"]
        )

    a = col("distances.own")
    b = col("distances.nearer")
    return points.withColumn(
        "distances", distances(run_col, "prediction", "vector")
    ).select(
        *points.columns,
        a.alias("own_distance"),
        col("distances.cluster").alias("nearer_cluster"),
        b.alias("nearer_distance"),
        when(b.isNotNull(), zeroifnull(try_divide(b - a, greatest(a, b)))).alias(
            "score"
        ),
    )


def run_silhouettes(
    points: DataFrame, run_col: str, dims: int, *aggregates: Column
) -> DataFrame:
    """Return each run's row count, non-empty cluster count, mean score and extra ``aggregates``."""
    return (
        row_scores(points, run_col, dims)
        .groupBy(run_col)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("prediction").cast("int").alias("n_occupied"),
            avg("score").alias("silhouette"),
            *aggregates,
        )
    )


def cluster_silhouettes(points: DataFrame, run_col: str, dims: int) -> DataFrame:
    """Return each cluster's row count and mean score, along with the mean score of its run."""
    return (
        row_scores(points, run_col, dims)
        .groupBy(run_col, "prediction")
        .agg(count("*").alias("n_rows"), F.sum("score").alias("total"))
        .withColumn("silhouette", col("total") / col("n_rows"))
        .withColumn(
            "run_silhouette",
            total_within("total", [run_col]) / total_within("n_rows", [run_col]),
        )
        .drop("total")
    )


def find_misassigned_rows(points: DataFrame, run_col: str, dims: int) -> DataFrame:
    """Return rows closer to another cluster than to their own, beyond the rounding tolerance."""
    return row_scores(points, run_col, dims).where(col("score") < -_ROUNDING_TOLERANCE)


def estimate_euclidean(points: DataFrame, run_col: str, dims: int) -> DataFrame:
    """Estimate each cluster's silhouette under Euclidean distance, for low-dimensional data.

    Mean Euclidean distance has no closed form, so each cluster is binned into its own quantile
    grid. Every row contributes to its cell's size, centroid and spread, with no sampling. Only
    cells are compared, and their number does not depend on the row count.
    """
    cluster_keys = [run_col, "prediction"]
    axes = [col("vector")[dim] for dim in range(dims)]
    grids = points.groupBy(*cluster_keys).agg(
        array(*[percentile_approx(axis, _GRID_QUANTILES, 1000) for axis in axes]).alias(
            "cuts"
        )
    )
    bins = [
        bin_index(axis, col("cuts")[i]).alias(f"bin_{i}") for i, axis in enumerate(axes)
    ]
    cells = (
        lookup_join(points.select(*cluster_keys, "vector"), grids, cluster_keys)
        .groupBy(*cluster_keys, *bins)
        .agg(*_cluster_aggregates(dims))
    )

    def score_run(grid: pd.DataFrame) -> pd.DataFrame:
        totals = grid.assign(total=grid["n_rows"] * _cell_scores(grid))
        totals = totals.groupby(cluster_keys, as_index=False)[["n_rows", "total"]].sum(
            min_count=1
        )
        return totals.assign(silhouette=totals["total"] / totals["n_rows"]).drop(
            columns="total"
        )

    schema = cells.select(
        *cluster_keys, "n_rows", col("spread").alias("silhouette")
    ).schema
    return cells.groupBy(run_col).applyInPandas(score_run, schema)


def _cluster_aggregates(dims: int) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        centroid(dims).alias("centre"),
        spread(dims).alias("spread"),
    ]


def _mean_distances(
    points: np.ndarray, labels: np.ndarray, clusters: Sequence[Row]
) -> np.ndarray:
    """Return each point's intra-cluster distance and its nearest other cluster's distance and ID.

    Distances are mean squared distances. Each of the three values is infinite where undefined.
    """
    intra, nearest, nearest_cluster = result = np.full((3, len(points)), np.inf)
    for cluster in clusters:
        distance = ((points - cluster.centre) ** 2).sum(axis=1) + cluster.spread
        is_member = labels == cluster.prediction
        if cluster.n_rows > 1:
            intra[is_member] = (
                distance[is_member] * cluster.n_rows / (cluster.n_rows - 1)
            )
        is_nearer = ~is_member & (distance < nearest)
        nearest[is_nearer], nearest_cluster[is_nearer] = (
            distance[is_nearer],
            cluster.prediction,
        )
    return result


def _cell_scores(cells: pd.DataFrame) -> np.ndarray:
    """Estimate the silhouette score of a representative row in each grid cell of one run."""
    clusters = list(cells.groupby("prediction").indices.values())
    if len(clusters) < 2:
        return np.full(len(cells), np.nan)
    sizes = cells["n_rows"].to_numpy(float)
    spreads = cells["spread"].to_numpy()
    axes = np.stack(cells["centre"].to_numpy()).T

    def sum_distances(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        # Deviations along the line between two cells cancel out. Only orthogonal variance (all
        # dimensions but one) increases the mean distance between their rows.
        squared = np.add.outer(spreads[source], spreads[target]) * (1 - 1 / len(axes))
        for axis in axes:
            squared += np.subtract.outer(axis[source], axis[target]) ** 2
        return np.sqrt(squared) @ sizes[target]

    scores = np.zeros(len(cells))
    for cluster in clusters:
        n_other_members = sizes[cluster].sum() - 1
        if n_other_members:
            others = [other for other in clusters if other is not cluster]
            a = sum_distances(cluster, cluster) / n_other_members
            b = np.min(
                [
                    sum_distances(cluster, other) / sizes[other].sum()
                    for other in others
                ],
                0,
            )
            scores[cluster] = (b - a) / np.maximum(
                np.maximum(a, b), np.finfo(float).tiny
            )
    return scores
