"""Distributed expectation-maximisation (EM) for Gaussian mixtures.

MLlib's GaussianMixture is unsuitable here. It has no covariance regularisation, so one-hot features
make its covariances singular and its fits run to the iteration limit. It cannot warm-start from a
saved model, and it fits one model per pass over the data. In this module one pass updates every
model of a sweep, every restart or every market at once: tasks sum weighted moments over their own
blocks of points, and the next parameters are computed from the totals.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from buyerlens.models.blocks import PointBlocks, Statistics, point_blocks
from buyerlens.models.mixture import Mixture
from buyerlens.models.moments import e_step, m_step, score_coefficients, quadratic_terms
from buyerlens.models.seeding import Sketch, sketch_groups

log = logging.getLogger(__name__)

DEFAULT_SEED = 42

# Iterations to run before keeping only the best initialisation of each mixture.
_TRIAL_ITERATIONS = 3


@dataclass(frozen=True)
class FitSettings:
    """Stopping criteria, and the ``ridge`` added to each covariance diagonal for regularisation.

    A fit stops once an iteration raises the mean log density by less than ``tolerance``.
    """

    max_iterations: int = 100
    tolerance: float = 1e-3
    ridge: float = 1e-3


DEFAULT_SETTINGS = FitSettings()


class FitRequest(NamedTuple):
    """A request to fit a mixture of ``k`` components to the points of one ``group``."""

    k: int
    seed: int = DEFAULT_SEED
    group: int = 0


@dataclass(frozen=True)
class FitResult:
    """A mixture and its fit status. After a numerical failure, holds the last valid mixture."""

    mixture: Mixture
    group: int = 0
    n_iterations: int = 0
    mean_log_density: float | None = None
    finished: bool = False
    failed: bool = False

    def checked(self) -> FitResult:
        """Return this result, or raise ``FitFailedError`` if the fit failed."""
        if self.failed:
            raise FitFailedError(
                "a mixture could not be fitted; check that all vectors are finite"
            )
        return self


class FitFailedError(ArithmeticError):
    """A mixture could not be fitted because of non-finite or extremely large vectors."""


def fit_mixtures(
    points: DataFrame,
    dims: int,
    requests: Sequence[FitRequest],
    settings: FitSettings = DEFAULT_SETTINGS,
) -> list[FitResult]:
    """Fit all requested mixtures to ``points``, which have a ``vector`` and an optional ``group``.

    Each mixture gets several initialisations, sampled from all points using its seed. They share
    the first passes over the data, after which only the one with the highest density continues.
    """
    draws = list(dict.fromkeys((group, seed) for _, seed, group in requests))
    with point_blocks(_select_grouped_points(points)) as blocks:
        sketches = dict(zip(draws, sketch_groups(blocks, draws, dims)))
        request_ids, initial_fits = [], []
        for request_id, (k, seed, group) in enumerate(requests):
            for centres in sketches[group, seed].starts(k, seed):
                request_ids.append(request_id)
                initial_fits.append(
                    FitResult(
                        _start(sketches[group, seed], centres, settings.ridge), group
                    )
                )
        trial_fits = defaultdict(list)
        for request_id, fit in zip(
            request_ids, _run_em(blocks, initial_fits, settings, _TRIAL_ITERATIONS)
        ):
            trial_fits[request_id].append(fit)
        return _run_em(
            blocks,
            [max(fits, key=_fit_score) for fits in trial_fits.values()],
            settings,
        )


def continue_fits(
    points: DataFrame, initial_fits: Sequence[FitResult], settings: FitSettings
) -> list[FitResult]:
    """Warm-start EM from the given mixtures and run to convergence, preserving component indices."""
    with point_blocks(_select_grouped_points(points)) as blocks:
        return _run_em(blocks, initial_fits, settings)


def _run_em(
    blocks: PointBlocks,
    initial_fits: Sequence[FitResult],
    settings: FitSettings,
    pause_at: int | None = None,
) -> list[FitResult]:
    fits = list(initial_fits)
    pivots = {fit.group: np.median(fit.mixture.centres, axis=0) for fit in initial_fits}
    while active_fits := {
        index: fit
        for index, fit in enumerate(fits)
        if not fit.finished and fit.n_iterations != pause_at
    }:
        models = defaultdict(dict)
        for index, fit in active_fits.items():
            models[fit.group][index] = score_coefficients(
                fit.mixture, pivots[fit.group]
            )
        totals = blocks.total(partial(_summarise_block, pivots, dict(models)))
        for index, fit in active_fits.items():
            fits[index] = _advance_fit(
                fit, totals.get(index), pivots[fit.group], settings
            )
    return fits


def _fit_score(fit: FitResult) -> float:
    return (
        -np.inf if fit.failed or fit.mean_log_density is None else fit.mean_log_density
    )


def _select_grouped_points(points: DataFrame) -> DataFrame:
    group = col("group") if "group" in points.columns else lit(0)
    return points.select(group.alias("group"), "vector")


def _start(sketch: Sketch, centres: np.ndarray, ridge: float) -> Mixture:
    """Initialise a mixture with equally weighted spherical components at ``centres``."""
    k, dims = centres.shape
    variance = sketch.variance(centres) + ridge
    return Mixture(
        np.full(k, 1 / k), centres, np.tile(variance * np.eye(dims), (k, 1, 1))
    )


def _summarise_block(
    pivots: Mapping[int, np.ndarray],
    models: Mapping[int, Mapping[int, np.ndarray]],
    group: int,
    points: np.ndarray,
) -> Statistics:
    """Yield the log-likelihood and sufficient statistics for each active model of the group."""
    if group in models:
        terms = quadratic_terms(points - pivots[group])
        for index, coefficients in models[group].items():
            yield index, np.append(*e_step(coefficients, terms))


def _advance_fit(
    fit: FitResult, totals: np.ndarray | None, pivot: np.ndarray, settings: FitSettings
) -> FitResult:
    """Check the stopping criteria against the E-step ``totals``, then finish or apply an M-step."""
    if totals is None:
        return replace(fit, finished=True)
    if not np.isfinite(totals).all():
        return _mark_failed(fit)

    sums = totals[1:].reshape(fit.mixture.k, -1)
    previous_score = fit.mean_log_density
    fit = replace(fit, mean_log_density=float(totals[0] / sums[:, 0].sum()))
    converged = (
        previous_score is not None
        and fit.mean_log_density - previous_score < settings.tolerance
    )
    if converged or fit.n_iterations >= settings.max_iterations:
        return replace(fit, finished=True)

    next_mixture = m_step(fit.mixture, sums, pivot, settings.ridge)
    if not next_mixture.is_regular():
        return _mark_failed(fit)
    return replace(fit, mixture=next_mixture, n_iterations=fit.n_iterations + 1)


def _mark_failed(fit: FitResult) -> FitResult:
    log.warning(
        "The fit with k = %d failed after %d iterations",
        fit.mixture.k,
        fit.n_iterations,
    )
    return replace(fit, finished=True, failed=True)
