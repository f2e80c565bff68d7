"""Model selection: choose the number of segments by silhouette score."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from buyerlens.functions.vectors import array_argmax
from buyerlens.models.fitting import (
    DEFAULT_SEED,
    DEFAULT_SETTINGS,
    FitResult,
    FitRequest,
    FitSettings,
    fit_mixtures,
)
from buyerlens.models.mixture import probabilities
from buyerlens.operators.silhouette import run_silhouettes
from buyerlens.sources.workspace import checkpoint, create_local_dataframe

log = logging.getLogger(__name__)

DEFAULT_KS = (3, 4, 5, 6, 7, 8)

_SCORES_SCHEMA = (
    "k int, n_rows bigint, n_occupied int, silhouette double, chosen boolean,"
    " n_iterations int, mean_log_density double"
)


@dataclass(frozen=True)
class Sweep:
    """Results of fitting mixtures with several values of k to the same points.

    ``labelled`` is the input plus ``labels``, a map from each k to the row's component. ``scores``
    has one row per k and provides the data for the score curve.
    """

    fits: Mapping[int, FitResult]
    labelled: DataFrame
    scores: DataFrame
    best_k: int

    @property
    def best(self) -> FitResult:
        """The fit for ``best_k``. Refitting is unnecessary, as it would give the same model."""
        return self.fits[self.best_k]

    def best_labels(self) -> DataFrame:
        """Return the input with a ``prediction`` column from the selected mixture."""
        return self.labelled.withColumn("prediction", col("labels")[self.best_k]).drop(
            "labels"
        )


def choose_k(silhouettes: Mapping[int, float | None]) -> int:
    """Return the k with the highest silhouette. None and NaN rank last; the smaller k wins ties."""

    def sort_key(k: int) -> float:
        score = silhouettes[k]
        return math.inf if score is None or math.isnan(score) else -score

    return min(sorted(silhouettes), key=sort_key)


def labels_per_k(labelled: DataFrame, *columns: str) -> DataFrame:
    """Explode ``Sweep.labelled`` to long format: ``columns`` plus ``k`` and ``prediction``."""
    return labelled.select(*columns, explode("labels").alias("k", "prediction"))


def sweep(
    points: DataFrame,
    dims: int,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> Sweep:
    """Fit a mixture for every k in shared passes, label all points with each, and score the fits.

    A failed fit produces no labels or score and does not affect the others.
    """
    fits = dict(
        zip(ks, fit_mixtures(points, dims, [FitRequest(k, seed) for k in ks], settings))
    )
    labelled = checkpoint(points.withColumn("labels", _labels(fits)))

    metrics = run_silhouettes(labels_per_k(labelled, "vector"), "k", dims).collect()
    n_rows = metrics[0].n_rows if metrics else labelled.count()
    occupied = dict.fromkeys(fits, 0) | {row.k: row.n_occupied for row in metrics}
    silhouettes = dict.fromkeys(fits) | {row.k: row.silhouette for row in metrics}
    best_k = choose_k(silhouettes)
    log.info("Silhouettes by k: %s; chose %d", silhouettes, best_k)

    scores = [
        (
            k,
            n_rows,
            occupied[k],
            silhouettes[k],
            k == best_k,
            fit.n_iterations,
            fit.mean_log_density,
        )
        for k, fit in fits.items()
    ]
    return Sweep(
        fits,
        labelled,
        create_local_dataframe(points.sparkSession, scores, _SCORES_SCHEMA),
        best_k,
    )


def _labels(fits: Mapping[int, FitResult]) -> Column:
    mixtures = {k: fit.mixture for k, fit in fits.items() if not fit.failed}
    predictions = array(
        *[array_argmax(probabilities(mixture)) for mixture in mixtures.values()]
    )
    return map_from_arrays(lit(list(mixtures)), predictions).cast("map<int,int>")
