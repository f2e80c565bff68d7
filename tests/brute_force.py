"""Slow but easily verified reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd

from buyerlens.models.mixture import Mixture


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix."""
    points = np.asarray(points)
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, power: int = 2
) -> np.ndarray:
    """Return each point's silhouette score, using distances raised to ``power``."""
    labels, scores = np.asarray(labels), []
    for label, distances in zip(labels, pairwise_distances(points) ** power):
        in_cluster = labels == label
        a = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (b - a) / max(a, b) if in_cluster.sum() > 1 and max(a, b) else 0.0
        )
    return np.array(scores)


def explained_variance_lift(points: pd.DataFrame, labels: pd.Series) -> float:
    """Return the ratio of variance explained by the labels to that expected from shuffled labels."""
    centred = points - points.mean()
    explained = (centred.groupby(labels).transform("mean") ** 2).sum().sum()
    baseline = (centred**2).sum().sum() * (labels.nunique() - 1) / (len(labels) - 1)
    return explained / baseline


def mixture_posterior(
    points: np.ndarray, mixture: Mixture
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's posterior component probabilities and its log density."""
    log_scores = []
    for weight, centre, covariance in zip(*mixture):
        residuals = np.asarray(points) - centre
        mahalanobis_sq = (residuals * np.linalg.solve(covariance, residuals.T).T).sum(
            axis=1
        )
        log_det = np.linalg.slogdet(2 * np.pi * covariance)[1]
        log_scores.append(np.log(max(weight, 1e-300)) - (mahalanobis_sq + log_det) / 2)
    log_density = np.logaddexp.reduce(log_scores)
    return np.exp(log_scores - log_density).T, log_density


def fit_mixture_em(
    points: np.ndarray, mixture: Mixture, ridge: float
) -> tuple[Mixture, int]:
    """Run expectation-maximisation until the mean log density improves by less than 0.001."""
    for n_iterations in range(1, 101):
        probabilities, prev_log_density = mixture_posterior(points, mixture)
        centres = mixture.centres.copy()
        covariances = mixture.covariances.copy()
        for component, weights in enumerate(probabilities.T):
            if weights.sum() >= 1e-9:
                centres[component] = np.average(points, axis=0, weights=weights)
                residuals = points - centres[component]
                covariance = (residuals.T * weights) @ residuals / weights.sum()
                covariances[component] = covariance + ridge * np.eye(points.shape[1])
        mixture = Mixture(probabilities.mean(axis=0), centres, covariances)
        if (
            mixture_posterior(points, mixture)[1].mean() - prev_log_density.mean()
            < 0.001
        ):
            break
    return mixture, n_iterations


def kmeans(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm until no centre moves by more than 0.01.

    Return the final point-to-centre distances and the number of iterations.
    """

    def compute_distances() -> np.ndarray:
        return np.linalg.norm(points[:, None] - centres, axis=2)

    for n_iterations in range(1, 101):
        labels = compute_distances().argmin(axis=1)
        prev_centres = centres
        centres = prev_centres.copy()
        for cluster in set(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
        if np.linalg.norm(centres - prev_centres, axis=1).max() <= 0.01:
            break
    return compute_distances(), n_iterations


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def mixture_from_rows(rows: pd.DataFrame) -> Mixture:
    """Reconstruct a mixture from its stored component rows."""
    rows = rows.sort_values("component")
    centres = np.stack(rows.centre)
    covariances = np.stack(rows.covariance).reshape(*centres.shape, -1)
    return Mixture(rows.weight.to_numpy(), centres, covariances)
