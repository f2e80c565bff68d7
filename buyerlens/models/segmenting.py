"""Segmentation strategies for the feature table, beyond a single sweep over all customers."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
)

from buyerlens.functions.vectors import array_argmax, sample_deviation
from buyerlens.models.encoding import MAX_SLOTS, Encoding
from buyerlens.models.fitting import DEFAULT_SEED, FitRequest, fit_mixtures
from buyerlens.models.mixture import (
    Mixture,
    probabilities,
    probabilities_by_group,
    with_assignment,
)
from buyerlens.models.selection import DEFAULT_KS, sweep
from buyerlens.operators.columns import share_within
from buyerlens.operators.features import FEATURE_KEY, NUMERIC_FEATURES
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import (
    checkpoint,
    collect_at_most,
    create_local_dataframe,
)

_HASH_RANGE = 1 << 30


def fit_segments(
    features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> tuple[Encoding, Mixture]:
    """Fit the feature encoding and a mixture model with ``k`` components."""
    encoding = Encoding.fit(features)
    [fit] = fit_mixtures(
        encoding.encode(features), encoding.dims, [FitRequest(k, seed)]
    )
    return encoding, fit.checked().mixture


def membership(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per feature row and component, with its probability and assignment flag."""
    components = posexplode_outer("probabilities").alias("component", "probability")
    return (
        with_assignment(points, probabilities(mixture))
        .select(*FEATURE_KEY, "prediction", components)
        .withColumn("is_assigned", col("component") == col("prediction"))
        .drop("prediction")
    )


def segment_from_sample(
    features: DataFrame,
    fraction: float = 0.2,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select and fit a mixture on a sample of customers, then label all customers in one pass.

    Customers are sampled by a hash of their ID, so the sample does not depend on row order.
    Falls back to the full dataset if the sample has fewer distinct vectors than the largest k.
    """
    encoding = Encoding.fit(features)
    bucket = pmod(xxhash64(lit(seed), "customer_id"), lit(_HASH_RANGE))
    points = encoding.encode(features).withColumn(
        "in_sample", bucket < fraction * _HASH_RANGE
    )
    training = points.filter("in_sample").select("vector")
    if training.distinct().count() < max(ks):
        training = points.select("vector")
    mixture = sweep(training, encoding.dims, ks, seed).best.checked().mixture
    return with_assignment(points, probabilities(mixture)).select(
        *FEATURE_KEY, "in_sample", lit(mixture.k).alias("k"), "prediction"
    )


def segment_each_market(
    features: DataFrame, k: int = 3, min_rows: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit one mixture per country group with at least ``min_rows`` rows, scaling each separately.

    All markets are fitted in the same passes and spread across all tasks, so the home market gets
    the same parallelism as if it were fitted alone.
    """
    markets = _eligible_markets(features, min_rows)
    scales = create_local_dataframe(
        features.sparkSession,
        markets,
        "group int, country_group string, deviations array<double>",
    )
    all_rows = features.join(broadcast(scales), "country_group", "left").withColumn(
        "fitted", isnotnull("group")
    )
    scaled_features = [
        expr(f"coalesce(try_divide({name}, deviations[{index}]), 0D)")
        for index, name in enumerate(NUMERIC_FEATURES)
    ]
    points = all_rows.filter("fitted").withColumn("vector", array(*scaled_features))
    requests = [FitRequest(k, seed, group) for group in range(len(markets))]
    fits = fit_mixtures(points, len(scaled_features), requests)
    mixtures = {fit.group: fit.checked().mixture for fit in fits}
    return (
        with_assignment(points, probabilities_by_group(mixtures, col("group")))
        .unionByName(all_rows.filter(~col("fitted")), allowMissingColumns=True)
        .select(*FEATURE_KEY, "country_group", "fitted", "prediction", "confidence")
    )


def segment_stability(
    features: DataFrame, k: int = 5, seeds: Sequence[int] = (42, 43, 44)
) -> DataFrame:
    """Label every row once per random seed, as ``prediction_a``, ``prediction_b`` and so on.

    ``stability`` is the fraction of the row's cluster in the first fit that shares its cluster in
    every fit.
    """
    encoding = Encoding.fit(features)
    points = encoding.encode(features)
    fits = fit_mixtures(points, encoding.dims, [FitRequest(k, seed) for seed in seeds])
    labels = {
        f"prediction_{suffix}": array_argmax(probabilities(fit.checked().mixture))
        for suffix, fit in zip(ascii_lowercase, fits)
    }
    labelled = checkpoint(points.withColumns(labels).select(*FEATURE_KEY, *labels))
    counts = labelled.groupBy(*labels).agg(count("*").alias("n_rows"))
    stability = counts.select(
        *labels, share_within("n_rows", ["prediction_a"]).alias("stability")
    )
    return lookup_join(labelled, stability, list(labels)).select(
        *labelled.columns, "stability"
    )


def _eligible_markets(
    features: DataFrame, min_rows: int
) -> list[tuple[int, str, list[float]]]:
    """Return (index, name, standard deviations) per country group of at least ``min_rows`` rows."""
    stddevs = array(*map(sample_deviation, NUMERIC_FEATURES))
    eligible = (
        features.groupBy("country_group")
        .agg(stddevs.alias("deviations"), count("*").alias("n_rows"))
        .filter(col("n_rows") >= min_rows)
    )
    rows = sorted(collect_at_most(eligible, MAX_SLOTS, "markets"))
    return [
        (group, row.country_group, row.deviations) for group, row in enumerate(rows)
    ]
