"""Test Gaussian mixture fitting, persistence and scoring on synthetic data with known clusters."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from buyerlens.models.blocks import point_blocks
from buyerlens.models.fitting import (
    FitFailedError,
    FitRequest,
    FitSettings,
    fit_mixtures,
)
from buyerlens.models.mixture import Mixture, load_mixture, save_mixture, with_scores
from buyerlens.models.seeding import sketch_groups
from buyerlens.models.selection import choose_k, sweep
from buyerlens.sources.workspace import create_local_dataframe
from tests import brute_force

CENTRES = np.array([[0.0, 0.0], [10.0, 20.0], [20.0, 0.0]])
CLUSTER_SIZES = (600, 300, 100)


def create_points_df(spark, vectors):
    return create_local_dataframe(
        spark, [(list(vector),) for vector in vectors], "vector array<double>"
    )


@pytest.fixture(scope="module")
def planted():
    noise = np.random.default_rng(0).normal(size=(sum(CLUSTER_SIZES), 2)) @ [
        [1, 0.5],
        [0, 1],
    ]
    return np.repeat(CENTRES, CLUSTER_SIZES, axis=0) + noise


@pytest.fixture(scope="module")
def swept(spark, planted):
    return sweep(create_points_df(spark, planted), dims=2, ks=(2, 3, 4))


def test_sweep_recovers_true_clusters(swept):
    mixture = swept.best.mixture
    order = mixture.centres[:, 0].argsort()
    assert swept.best_k == 3
    np.testing.assert_allclose(
        mixture.weights[order], np.divide(CLUSTER_SIZES, sum(CLUSTER_SIZES)), atol=1e-6
    )
    np.testing.assert_allclose(mixture.centres[order], CENTRES, atol=0.3)
    np.testing.assert_allclose(
        mixture.covariances[order[0]], [[1, 0.5], [0.5, 1.25]], atol=0.15
    )


def test_sweep_silhouette_matches_mllib(swept):
    labelled = swept.best_labels().withColumn(
        "features", array_to_vector(col("vector"))
    )
    actual = swept.scores.filter("chosen").first().silhouette
    assert actual == pytest.approx(ClusteringEvaluator().evaluate(labelled))


def test_fit_is_invariant_to_order_and_partitioning_and_respects_max_iterations(
    spark, planted
):
    settings = FitSettings(max_iterations=3, tolerance=0)
    first, second = (
        fit_mixtures(
            create_points_df(spark, rows).repartition(n), 2, [FitRequest(5)], settings
        )[0]
        for rows, n in ((planted, 1), (planted[::-1], 7))
    )
    assert first.n_iterations == second.n_iterations == 3
    np.testing.assert_allclose(first.mixture.centres, second.mixture.centres, atol=1e-9)


def test_fit_recovers_small_distant_clusters_across_seeds(spark):
    sizes = [60, 60, 50_000, 50_000]
    centres = [[25, 25], [-20, 20], [0, 0], [12, 0]]
    noise = np.random.default_rng(1).normal(size=(sum(sizes), 2))
    points = create_points_df(spark, np.repeat(centres, sizes, axis=0) + noise)
    for fit in fit_mixtures(points, 2, [FitRequest(4, seed) for seed in (42, 43, 44)]):
        assert sorted(fit.mixture.weights * sum(sizes)) == pytest.approx(sizes, abs=0.5)


def test_sketches_cover_all_points_and_differ_by_seed(spark, planted):
    with point_blocks(
        create_points_df(spark, planted).withColumn("group", lit(0))
    ) as blocks:
        first, second = sketch_groups(blocks, [(0, 42), (0, 43)], dims=2)
    assert len(set(first.means[:, 0]) & set(second.means[:, 0])) < len(first.means) / 2
    assert first.counts.sum() == second.counts.sum() == len(planted)
    assert first.variance(planted.mean(axis=0)[None]) == pytest.approx(
        planted.var(axis=0).mean()
    )


def test_fit_handles_constant_and_collinear_features(spark, planted):
    vectors = np.column_stack(
        [planted, planted.sum(axis=1), np.full(len(planted), 1e6)]
    )
    [fit] = fit_mixtures(create_points_df(spark, vectors), 4, [FitRequest(3)])
    assert sorted(fit.checked().mixture.weights) == pytest.approx([0.1, 0.3, 0.6])


def test_fit_failures_are_isolated_per_group(spark, planted):
    valid_df = create_points_df(spark, planted).withColumn("group", lit(0))
    invalid_df = create_points_df(spark, [[1.0, 2.0], [np.nan, 0.0]]).withColumn(
        "group", lit(1)
    )
    requests = [FitRequest(3, group=0), FitRequest(3, group=1)]
    fitted, failed = fit_mixtures(valid_df.union(invalid_df), 2, requests)
    assert fitted.checked().n_iterations > 0
    with pytest.raises(FitFailedError):
        failed.checked()


def test_failed_fits_have_null_silhouette(spark):
    scores = sweep(create_points_df(spark, [[1.0], [np.inf]]), dims=1, ks=(3, 4)).scores
    actual = scores.select("k", "n_rows", "silhouette", "chosen").collect()
    assert sorted(map(tuple, actual)) == [(3, 2, None, True), (4, 2, None, False)]


@pytest.mark.parametrize(
    ("silhouettes", "best"),
    [
        ({3: 0.2, 4: 0.5, 5: 0.1}, 4),
        ({5: 0.5, 4: 0.5}, 4),
        ({3: float("nan"), 4: None, 5: -0.9}, 5),
        ({4: None, 3: None}, 3),
    ],
)
def test_choose_k_prefers_highest_silhouette_then_smallest_k(silhouettes, best):
    assert choose_k(silhouettes) == best


def test_two_level_aggregation_sums_across_many_tasks(spark, planted):
    points = create_points_df(spark, planted).withColumn("group", lit(4))
    with point_blocks(points, n_tasks=36) as blocks:
        totals = blocks.total(lambda group, block: [(group, block.sum(axis=0))])
    np.testing.assert_allclose(totals[4], planted.sum(axis=0))
    assert not blocks.blocks.is_cached


def test_blocks_are_recomputed_after_cache_is_cleared(spark, planted):
    def sum_points(group, block):
        return [(group, block.sum(axis=0))]

    with point_blocks(
        create_points_df(spark, planted).withColumn("group", lit(0)), 3
    ) as blocks:
        before = blocks.total(sum_points)
        spark.catalog.clearCache()
        np.testing.assert_allclose(blocks.total(sum_points)[0], before[0])


def test_mixture_save_load_round_trip(spark, swept, tmp_path):
    save_mixture(spark, swept.best.mixture, str(tmp_path))
    for saved, loaded in zip(swept.best.mixture, load_mixture(spark, str(tmp_path))):
        np.testing.assert_array_equal(saved, loaded)
    with pytest.raises(ValueError, match="name one of them"):
        load_mixture(spark, str(tmp_path), k=7)


def test_scoring_handles_outliers_and_ties(spark):
    mixture = Mixture(np.full(3, 1 / 3), CENTRES, np.tile(np.eye(2), (3, 1, 1)))
    vectors = [[10.0, 1e4], [10.0, 0.0]]
    outlier, tied = with_scores(create_points_df(spark, vectors), mixture).collect()
    assert (outlier.prediction, outlier.runner_up, outlier.effective_segments) == (
        1,
        0,
        1,
    )
    assert outlier.log_density == pytest.approx(
        brute_force.mixture_posterior(vectors, mixture)[1][0]
    )
    assert (tied.prediction, tied.runner_up, tied.confidence) == (0, 2, 0.5)
