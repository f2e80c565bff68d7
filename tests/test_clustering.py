"""Test clustering. Fits may converge to different optima, but results must match saved outputs."""

import numpy as np
import pandas as pd
import pytest

from buyerlens.operators.features import FEATURE_KEY
from tests import brute_force
from tests.support import assert_same_rows, parametrize_results

KEY_COLUMNS = list(FEATURE_KEY)


def load_saved_mixture(result, subdir):
    return brute_force.mixture_from_rows(pd.read_parquet(result.output / subdir))


def load_preset_and_points(result):
    preset = brute_force.mixture_from_rows(
        result.sql("FROM saved_mixtures WHERE k = 5")
    )
    rfm = result.sql("FROM ${customer_rfm} ORDER BY customer_id")
    return preset, np.log1p(rfm[["recency", "frequency", "monetary"]].to_numpy(float))


def assert_clusters_better_than_random(vectors, labels):
    assert labels.index.equals(vectors.index)
    assert labels.groupby(vectors.apply(tuple, axis=1)).nunique().eq(1).all()
    assert brute_force.explained_variance_lift(vectors, labels) > 2


@parametrize_results("k_sweep", "small", "awkward")
def test_sweep_scores_match_saved_labels(result):
    vectors = result.vectors()
    scores = result.table("k")
    labels = (
        pd.read_parquet(result.output / "labels")
        .pivot(index=KEY_COLUMNS, columns="k")
        .prediction
    )
    assert list(scores.index) == list(labels.columns) == [3, 4, 5, 6, 7, 8]
    for k, row in scores.iterrows():
        assert (row.n_rows, row.n_occupied) == (len(vectors), labels[k].nunique())
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(vectors, labels[k]).mean()
        )

    best_k = scores.silhouette.idxmax()
    assert list(scores.index[scores.chosen]) == [best_k]
    probabilities, _ = brute_force.mixture_posterior(
        vectors, load_saved_mixture(result, "model/mixture")
    )
    assert list(probabilities.argmax(axis=1)) == list(labels[best_k])


@parametrize_results("k_sweep", "single", "empty")
def test_sweep_without_scores_selects_smallest_k(result):
    assert [row.silhouette for row in result.rows] == [None] * 6
    assert [row.k for row in result.rows if row.chosen] == [3]


@parametrize_results("mixture_membership", "small", "awkward")
def test_membership_matches_saved_mixture_posterior(result):
    vectors = result.vectors()
    actual = result.table(*KEY_COLUMNS, "component").unstack()
    expected, _ = brute_force.mixture_posterior(
        vectors, load_saved_mixture(result, "mixture")
    )
    np.testing.assert_allclose(actual.probability, expected, atol=1e-8)
    np.testing.assert_allclose(actual.probability.sum(axis=1), 1, atol=1e-12)
    np.testing.assert_array_equal(
        actual.is_assigned, np.eye(5)[expected.argmax(axis=1)]
    )
    assert_clusters_better_than_random(vectors, actual.probability.idxmax(axis=1))


@parametrize_results("sampled_fit_full_scoring", "medium", "awkward")
def test_sampled_fit_scores_all_customers(result):
    actual = result.table(*KEY_COLUMNS)
    per_customer = actual.in_sample.groupby("customer_id")
    assert per_customer.nunique().eq(1).all()
    assert abs(per_customer.all().mean() - 0.2) < 4 * np.sqrt(
        0.2 * 0.8 / per_customer.ngroups
    )
    assert actual.k.nunique() == 1 and actual.prediction.between(0, actual.k - 1).all()
    assert_clusters_better_than_random(
        result.vectors()[~actual.in_sample], actual.prediction[~actual.in_sample]
    )


@parametrize_results("segments_per_country_group", "medium", "awkward")
def test_only_large_country_groups_are_segmented(result):
    actual = result.table(*KEY_COLUMNS)
    numeric_features = result.vectors().iloc[:, :11]
    assert actual.index.equals(numeric_features.index) and actual.fitted.any()
    for _, group in actual.groupby("country_group"):
        assert group.fitted.eq(len(group) >= 100).all()
        if len(group) < 100:
            assert group[["prediction", "confidence"]].isna().all(axis=None)
        else:
            vectors = numeric_features.loc[group.index]
            assert group.confidence.between(1 / 3, 1).all()
            assert_clusters_better_than_random(
                (vectors / vectors.std()).fillna(0), group.prediction
            )


@parametrize_results("segment_stability", "small", "awkward")
def test_stability_is_fraction_co_clustered_in_all_fits(result):
    actual = result.table(*KEY_COLUMNS)
    prediction_cols = ["prediction_a", "prediction_b", "prediction_c"]
    overlap_size, first_cluster_size = (
        actual.groupby(keys).stability.transform("size")
        for keys in (prediction_cols, prediction_cols[:1])
    )
    np.testing.assert_allclose(actual.stability, overlap_size / first_cluster_size)
    for column in prediction_cols:
        assert_clusters_better_than_random(result.vectors(), actual[column])


@parametrize_results("segmentation_job", "small", "awkward")
def test_segmentation_job_writes_consistent_outputs(result):
    vectors = result.vectors()
    projection = (
        pd.read_parquet(result.output / "projection")
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    labelled = result.sql("FROM ${customer_features}").join(projection, on=KEY_COLUMNS)
    assert_clusters_better_than_random(vectors, projection.prediction)
    assert_same_rows(
        result.rows, labelled[result.table().columns].itertuples(index=False)
    )

    best_score = pd.read_parquet(result.output / "scores").silhouette.max()
    assert best_score == pytest.approx(
        brute_force.silhouette_scores(vectors, projection.prediction).mean()
    )

    metric_cols = ["recency", "frequency", "monetary", "tenure", "avg_order_value"]
    profile = pd.read_parquet(result.output / "profile").sort_values("prediction")
    means = labelled.groupby("prediction")[metric_cols].mean()
    np.testing.assert_allclose(profile.filter(like="avg_"), means)


@parametrize_results("fit_save_and_score_feed", "medium", "awkward")
def test_feed_customers_are_scored_with_saved_model(result):
    actual = result.table(*KEY_COLUMNS)
    vectors = result.vectors("scale_feed_customers")
    expected, _ = brute_force.mixture_posterior(
        vectors, load_saved_mixture(result, "model/mixture")
    )
    assert actual.index.equals(vectors.index)
    np.testing.assert_array_equal(actual.prediction, expected.argmax(axis=1))
    np.testing.assert_allclose(actual.confidence, expected.max(axis=1), atol=1e-8)

    existing_ids = set(result.sql("FROM ${customer_rfm}").customer_id)
    assert [row.is_new for row in result.rows] == [
        row[0] not in existing_ids for row in result.rows
    ]


@parametrize_results("refine_saved_mixture", "small", "awkward", "single")
def test_refinement_matches_reference_expectation_maximisation(result):
    preset, points = load_preset_and_points(result)
    expected, n_iterations = brute_force.fit_mixture_em(points, preset, ridge=0.01)
    actual = result.table("component")
    assert set(actual.n_rounds) == {n_iterations}
    np.testing.assert_allclose(actual.weight, expected.weights, atol=1e-9)
    np.testing.assert_allclose(
        actual.filter(like="centre_"), expected.centres, atol=1e-9
    )
    variances = expected.covariances.diagonal(axis1=1, axis2=2)
    np.testing.assert_allclose(actual.filter(like="variance_"), variances)

    labels = brute_force.mixture_posterior(points, expected)[0].argmax(axis=1)
    assert list(actual.n_customers) == list(np.bincount(labels, minlength=5))
    saved_mixture = load_saved_mixture(result, ".")
    np.testing.assert_allclose(
        saved_mixture.covariances, expected.covariances, atol=1e-9
    )


@parametrize_results("kmeans_baseline", "small", "awkward", "single")
def test_kmeans_matches_lloyds_algorithm(result):
    preset, points = load_preset_and_points(result)
    distances, n_iterations = brute_force.kmeans(points, preset.centres)
    actual = result.table("customer_id")
    assert set(actual.n_rounds) == {n_iterations}
    np.testing.assert_array_equal(actual.prediction, distances.argmin(axis=1))
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-12)
