"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log odds are a sum of table lookups, with one table per feature and per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree fitted over its bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_TREE_DEPTH = 2
_RIDGE = 1.0
_FEATURE_BINS, _PAIR_BINS = 128, 16

# Pseudo-counts for each label, so that a model with no training data favours label 1.
_PRIOR_ONES, _PRIOR_ZEROS = 3, 1


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log odds over the bins of one or two ``features``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus additive terms that can be inspected or plotted independently."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        cycles: int = 60,
        learning_rate: float = 0.08,
    ) -> AdditiveModel:
        """Fit main effects, then the ``n_pairs`` interactions that best explain the residuals."""
        intercept = np.log(
            (labels.sum() + _PRIOR_ONES) / ((1 - labels).sum() + _PRIOR_ZEROS)
        )
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        main_effects = _init_terms(values, 1, _FEATURE_BINS)
        _boost(main_effects, values, labels, log_odds, cycles, learning_rate)

        def pair_gain(pair: Term) -> float:
            return _grow_tree(
                *_build_histograms(pair, pair.cells(values), labels, log_odds)
            )[1]

        pairs = sorted(_init_terms(values, 2, _PAIR_BINS), key=pair_gain, reverse=True)[
            :n_pairs
        ]
        _boost(pairs, values, labels, log_odds, cycles, learning_rate)
        return cls(intercept, (*main_effects, *pairs))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(values: np.ndarray, n_features: int, n_bins: int) -> list[Term]:
    """Create a zero-initialised term for each combination of ``n_features`` features."""
    edges = [_compute_bin_edges(column, n_bins) for column in values.T]
    return [
        Term(
            subset,
            tuple(edges[i] for i in subset),
            np.zeros([len(edges[i]) + 1 for i in subset]),
        )
        for subset in combinations(range(len(edges)), n_features)
    ]


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints between distinct values.

    Half of the candidates are quantiles. The rest are evenly spaced, to capture gaps in the data.
    """
    distinct = np.unique(column)
    levels = np.linspace(0, 1, n_bins // 2)
    targets = np.concatenate(
        [np.quantile(column, levels), distinct[0] + levels * np.ptp(distinct)]
    )
    upper_idx = np.unique(np.searchsorted(distinct, targets, "right"))
    upper_idx = upper_idx[upper_idx < len(distinct)]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    binned_terms = [(term.table, term, term.cells(values)) for term in terms]
    for table, term, cells in binned_terms * cycles:
        step = (
            learning_rate
            * _grow_tree(*_build_histograms(term, cells, labels, log_odds))[0]
        )
        table += step
        log_odds += step.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-loss residuals and Hessians for each cell of a term."""
    probs = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _grow_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int = _TREE_DEPTH
) -> tuple[np.ndarray, float]:
    """Fit a greedy tree to the histograms and return per-cell Newton steps and the total gain."""
    total, weight = residual.sum(), hessian.sum()
    best_gain = total**2 / (weight + _RIDGE)
    split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left, left_weight = (
            hist.sum(other_axes).cumsum()[:-1] for hist in (residual, hessian)
        )
        gains = left**2 / (left_weight + _RIDGE)
        gains += (total - left) ** 2 / (weight - left_weight + _RIDGE)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            split = ([gains.argmax() + 1], axis)
    if split is None:
        return np.full(residual.shape, total / (weight + _RIDGE)), best_gain
    children = zip(np.split(residual, *split), np.split(hessian, *split))
    steps, gains = zip(*(_grow_tree(*child, depth - 1) for child in children))
    return np.concatenate(steps, split[1]), sum(gains)
