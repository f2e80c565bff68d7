"""The E-step and M-step of expectation-maximisation, using statistics additive across blocks.

A point's *terms* are 1, its coordinates and their pairwise products. A component's log score is a
linear function of the terms, and their weighted sums are the sufficient statistics for its next
weight, centre and covariance. Each step is therefore a single matrix product per block.

Points are expressed relative to a ``pivot`` near the centre of the data, to avoid catastrophic
cancellation when the sums are centred.
"""

from __future__ import annotations

import numpy as np

from buyerlens.models.mixture import Mixture

# A component with less total responsibility than this is treated as empty.
_MIN_MASS = 1e-9
# Smaller odds do not affect the sums, but would cause slow arithmetic on subnormal numbers.
_MIN_LOG_ODDS = -100


def quadratic_terms(offsets: np.ndarray) -> np.ndarray:
    """Return one column per point: the upper triangle of the outer product of (1, point)."""
    augmented = np.vstack([np.ones(len(offsets)), np.ascontiguousarray(offsets.T)])
    return np.vstack(
        [augmented[row] * augmented[row:] for row in range(len(augmented))]
    )


def score_coefficients(mixture: Mixture, pivot: np.ndarray) -> np.ndarray:
    """Return one row per component, whose dot product with a point's terms is its log score."""
    whitenings = mixture.whitenings()
    shifts = -whitenings @ (mixture.centres - pivot)[:, :, None]
    affine = np.concatenate([shifts, whitenings], axis=2)
    quadratic_forms = -affine.transpose(0, 2, 1) @ affine / 2
    quadratic_forms[:, 0, 0] += mixture.log_peaks()
    rows, columns = np.triu_indices(len(pivot) + 1)
    return quadratic_forms[:, rows, columns] * np.where(rows == columns, 1, 2)


def e_step(coefficients: np.ndarray, terms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return a block's log-likelihood and each component's responsibility-weighted term sums."""
    log_scores = coefficients @ terms
    max_log_score = log_scores.max(axis=0)
    odds = np.exp(np.maximum(log_scores - max_log_score, _MIN_LOG_ODDS))
    total_odds = odds.sum(axis=0)
    return (max_log_score + np.log(total_odds)).sum(), (odds / total_odds) @ terms.T


def m_step(
    mixture: Mixture, sums: np.ndarray, pivot: np.ndarray, ridge: float
) -> Mixture:
    """Return the updated mixture. An empty component keeps its centre and covariance."""
    dims, mass = len(pivot), sums[:, 0]
    mean_terms = sums / np.maximum(mass, _MIN_MASS)[:, None]
    rows, columns = np.triu_indices(dims + 1)
    moments = np.empty((mixture.k, dims + 1, dims + 1))
    moments[:, rows, columns] = moments[:, columns, rows] = mean_terms

    offsets = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - offsets[:, :, None] * offsets[:, None, :]
    is_empty = mass < _MIN_MASS
    return Mixture(
        mass / mass.sum(),
        np.where(is_empty[:, None], mixture.centres, pivot + offsets),
        np.where(
            is_empty[:, None, None],
            mixture.covariances,
            covariances + ridge * np.eye(dims),
        ),
    )
