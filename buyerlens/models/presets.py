"""Work with saved mixtures over (ln(1+recency), ln(1+frequency), ln(1+monetary)), unscaled.

``rfm`` is any table with a ``customer_id`` and those three measures.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode_outer

from buyerlens.functions.vectors import rfm_vector
from buyerlens.models.fitting import FitResult, FitSettings, continue_fits
from buyerlens.models.kmeans import fit_kmeans, with_nearest_centre
from buyerlens.models.mixture import (
    Mixture,
    probabilities,
    with_assignment,
    with_scores,
)
from buyerlens.models.selection import choose_k
from buyerlens.operators.ranking import with_rank
from buyerlens.operators.silhouette import run_silhouettes
from buyerlens.operators.value import customer_id_order
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.workspace import checkpoint, create_local_dataframe

REFINEMENT_SETTINGS = FitSettings(ridge=0.01)

_DIMS = len(RFM_MEASURES)
# A weight, a centre and one triangle of the symmetric covariance matrix.
_PARAMETERS_PER_COMPONENT = 1 + _DIMS + _DIMS * (_DIMS + 1) // 2
_COMPARISON_SCHEMA = "k int, n_occupied int, log_likelihood double, bic double, silhouette double, chosen boolean"


def score_customers(rfm: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each customer's segment and the other columns from ``with_scores``."""
    return with_scores(_with_rfm_vector(rfm), mixture)


def compare_mixtures(rfm: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Compute each mixture's log-likelihood, BIC and silhouette on ``rfm``, and flag the best."""
    columns = ("vector", "prediction", "log_density")
    scored = [
        score_customers(rfm, mixture).select(lit(k).alias("k"), *columns)
        for k, mixture in mixtures.items()
    ]
    labelled = checkpoint(reduce(DataFrame.unionByName, scored))
    metrics = run_silhouettes(labelled, "k", _DIMS, F.sum("log_density")).collect()
    silhouettes = {row.k: row.silhouette for row in metrics}
    rows = []
    for k, n_rows, n_occupied, silhouette, log_likelihood in metrics:
        bic = (_PARAMETERS_PER_COMPONENT * k - 1) * math.log(
            n_rows
        ) - 2 * log_likelihood
        rows.append(
            (k, n_occupied, log_likelihood, bic, silhouette, k == choose_k(silhouettes))
        )
    return create_local_dataframe(rfm.sparkSession, rows, _COMPARISON_SCHEMA)


def overlap(rfm: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the mean posterior probability of every component within each segment.

    A high probability for another segment's component means that the two are poorly separated.
    """
    return (
        with_assignment(_with_rfm_vector(rfm), probabilities(mixture))
        .select(
            "prediction",
            posexplode_outer("probabilities").alias("component", "probability"),
        )
        .groupBy("prediction", "component")
        .agg(
            count("*").alias("n_members"), avg("probability").alias("mean_probability")
        )
    )


def refine_mixture(
    rfm: DataFrame, mixture: Mixture, settings: FitSettings = REFINEMENT_SETTINGS
) -> FitResult:
    """Refit a mixture on current customers with a warm start, preserving segment indices."""
    [fit] = continue_fits(_with_rfm_vector(rfm), [FitResult(mixture)], settings)
    return fit.checked()


def describe_fit(rfm: DataFrame, fit: FitResult) -> DataFrame:
    """Return each component's weight, centre, variances and size; no rows if ``rfm`` is empty."""
    sizes = dict(
        score_customers(rfm, fit.mixture).groupBy("prediction").count().collect()
    )
    rows = [
        (
            component,
            weight,
            *centre,
            *covariance.diagonal(),
            sizes.get(component, 0),
            fit.n_iterations,
        )
        for component, (weight, centre, covariance) in enumerate(zip(*fit.mixture))
    ]
    fields = [
        f"{stat}_{name} double"
        for stat in ("centre", "variance")
        for name in RFM_MEASURES
    ]
    return create_local_dataframe(
        rfm.sparkSession,
        rows if sizes else [],
        f"component int, weight double, {', '.join(fields)}, n_customers bigint, n_rounds int",
    )


def kmeans_segments(rfm: DataFrame, mixture: Mixture) -> DataFrame:
    """Assign hard segments by k-means initialised at the mixture's centres, as a baseline."""
    points = _with_rfm_vector(rfm)
    centres, n_iterations = fit_kmeans(points, mixture.centres)
    return with_nearest_centre(points, centres).select(
        "customer_id", "prediction", "distance", lit(n_iterations).alias("n_rounds")
    )


def find_outliers(rfm: DataFrame, mixture: Mixture, percent: int = 1) -> DataFrame:
    """Return the given percentage of customers, rounded up, with the lowest log density."""
    scored = score_customers(rfm, mixture).select(
        "customer_id", "prediction", "log_density", "mahalanobis", *RFM_MEASURES
    )
    return (
        with_rank(scored, ["log_density", *customer_id_order()], "outlier_rank")
        .filter((col("outlier_rank") - 1) * 100 < col("outlier_rank_total") * percent)
        .select("customer_id", "outlier_rank", *scored.columns[1:])
    )


def _with_rfm_vector(rfm: DataFrame) -> DataFrame:
    return rfm.withColumn("vector", rfm_vector())
