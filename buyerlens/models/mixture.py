"""Parameters, persistence and scoring for full-covariance Gaussian mixtures."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    exp,
    expr,
    get,
    lit,
    log,
    sqrt,
    when,
)

from buyerlens.functions.vectors import array_argmax, squared_distance
from buyerlens.operators.arrow import to_lists, to_matrix
from buyerlens.schemas import MIXTURES
from buyerlens.sources.files import overwrite
from buyerlens.sources.workspace import collect_at_most, create_local_dataframe

MAX_COMPONENTS = 10_000


class Mixture(NamedTuple):
    """Weights of shape (k), centres (k, dims) and covariances (k, dims, dims)."""

    weights: np.ndarray
    centres: np.ndarray
    covariances: np.ndarray

    @property
    def k(self) -> int:
        """The number of components."""
        return len(self.weights)

    def whitenings(self) -> np.ndarray:
        """Return each component's whitening matrix, the inverse Cholesky factor of its covariance."""
        return np.tril(np.linalg.inv(np.linalg.cholesky(self.covariances)))

    def log_peaks(self) -> np.ndarray:
        """Return the log of each component's weighted density at its own centre."""
        weights = np.maximum(self.weights, np.finfo(float).tiny)
        return np.log(weights) - np.linalg.slogdet(2 * np.pi * self.covariances)[1] / 2

    def is_regular(self) -> bool:
        """Return whether every covariance is positive definite, as scoring requires."""
        try:
            return bool(np.isfinite(self.whitenings()).all())
        except np.linalg.LinAlgError:
            return False


def mixtures_from_table(table: DataFrame) -> dict[int, Mixture]:
    """Collect a table with one row per component into mixtures keyed by component count."""
    rows = sorted(
        collect_at_most(table.select(*MIXTURES.names), MAX_COMPONENTS, "components")
    )
    mixtures = {}
    for k, components in groupby(rows, key=lambda row: row.k):
        _, component_ids, weights, centres, covariances = map(
            np.array, zip(*components)
        )
        if list(component_ids) != list(range(k)):
            raise ValueError(
                f"the mixture with k = {k} must have components 0 to {k - 1}"
            )
        mixtures[k] = Mixture(
            weights, centres, covariances.reshape(k, centres.shape[1], -1)
        )
    return mixtures


def save_mixture(spark: SparkSession, mixture: Mixture, path: str) -> None:
    """Write a Parquet table with one row per component and covariances in row-major order."""
    rows = [
        (
            mixture.k,
            component,
            float(weight),
            centre.tolist(),
            covariance.ravel().tolist(),
        )
        for component, (weight, centre, covariance) in enumerate(zip(*mixture))
    ]
    overwrite(create_local_dataframe(spark, rows, MIXTURES)).parquet(path)


def load_mixture(spark: SparkSession, path: str, k: int | None = None) -> Mixture:
    """Load the mixture with ``k`` components. ``k`` is optional if only one mixture is stored."""
    mixtures = mixtures_from_table(spark.read.schema(MIXTURES).parquet(path))
    matches = [mixture for mixture in mixtures.values() if k in (None, mixture.k)]
    if len(matches) != 1:
        raise ValueError(
            f"{path} holds mixtures with k in {sorted(mixtures)}; name one of them"
        )
    return matches[0]


def with_scores(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Score short vectors with native Spark expressions; for long ones see ``probabilities``.

    Adds ``prediction``, ``runner_up``, ``confidence``, ``effective_segments`` (exp of the entropy),
    ``log_density`` and the ``mahalanobis`` distance to the predicted centre. Scores are compared
    in log space, so they remain correct even when all of a point's densities underflow.
    """
    components = range(mixture.k)
    log_peaks = mixture.log_peaks().tolist()
    sq_distances = map(squared_distance, mixture.centres, mixture.whitenings())
    log_scores = [log_peaks[c] - col("squares")[c] / 2 for c in components]
    prediction = col("prediction")
    max_log_score = array_max("log_scores")
    other_scores = array(*[when(prediction != c, col("behind")[c]) for c in components])
    total_odds = expr(" + ".join(f"exp(behind[{c}])" for c in components))
    weighted_gap_sum = expr(
        " + ".join(f"-behind[{c}] * exp(behind[{c}])" for c in components)
    )
    return (
        points.withColumn("squares", array(*sq_distances))
        .withColumn("log_scores", array(*log_scores))
        .withColumn("prediction", array_argmax("log_scores"))
        .withColumn(
            "behind", array(*[col("log_scores")[c] - max_log_score for c in components])
        )
        .select(
            *points.columns,
            prediction,
            array_argmax(other_scores).alias("runner_up"),
            (1 / total_odds).alias("confidence"),
            (total_odds * exp(weighted_gap_sum / total_odds)).alias(
                "effective_segments"
            ),
            (max_log_score + log(total_odds)).alias("log_density"),
            sqrt(get("squares", prediction)).alias("mahalanobis"),
        )
    )


def probabilities(mixture: Mixture) -> Column:
    """Return the array of posterior probabilities of ``vector``, computed on Arrow batches."""
    return probabilities_by_group({0: mixture}, lit(0))


def probabilities_by_group(mixtures: Mapping[int, Mixture], group: Column) -> Column:
    """Return posterior probabilities using one mixture per ``group``; all need the same ``k``."""
    params_by_group = {
        key: list(zip(mixture.log_peaks(), mixture.centres, mixture.whitenings()))
        for key, mixture in mixtures.items()
    }
    k = max(map(len, params_by_group.values()), default=0)

    @arrow_udf("array<double>")
    def posterior(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        keys = groups.to_numpy()
        points = to_matrix(vectors)
        log_scores = np.empty((len(points), k))
        for key in np.unique(keys):
            mask = keys == key
            for component, (log_peak, centre, whitening) in enumerate(
                params_by_group[key]
            ):
                # Unlike BLAS, einsum gives the same result regardless of a row's batch position.
                whitened = np.einsum("ni,ji->nj", points[mask] - centre, whitening)
                log_scores[mask, component] = log_peak - (whitened**2).sum(axis=1) / 2
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        return to_lists(
            (odds / odds.sum(axis=1, keepdims=True)).ravel(), np.full(len(points), k)
        )

    return posterior(group, "vector")


def with_assignment(points: DataFrame, posterior: Column) -> DataFrame:
    """Add ``probabilities``, the most probable component as ``prediction``, and ``confidence``."""
    return points.withColumn("probabilities", posterior).withColumns(
        {
            "prediction": array_argmax("probabilities"),
            "confidence": array_max("probabilities"),
        }
    )
