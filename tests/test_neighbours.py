"""Test nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import ArrayType, DoubleType, StructType

from buyerlens.operators import cell_search, neighbours
from buyerlens.operators.features import LOG_FEATURES
from buyerlens.operators.neighbours import nearest_neighbours
from buyerlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import parametrize_results


def assert_true_neighbours(rows, points, n=5):
    distances = pd.DataFrame(
        brute_force.pairwise_distances(points), points.index, points.index
    )
    expected = np.sort(distances, axis=1)[:, 1 : n + 1]
    actual = pd.DataFrame(
        rows, columns=["customer_id", "rank", "neighbour_id", "distance"]
    )
    by_rank = actual.pivot(index="customer_id", columns="rank", values="distance")
    np.testing.assert_allclose(by_rank.loc[points.index], expected, atol=1e-9)
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
    for customer, _, neighbour, distance in rows:
        assert customer != neighbour
        assert distance == pytest.approx(distances.at[customer, neighbour], abs=1e-9)


def search(spark, vectors, **options):
    rows = [(i, list(vector)) for i, vector in enumerate(vectors)]
    schema = (
        StructType()
        .add("customer_id", "long")
        .add("vector", ArrayType(DoubleType(), False))
    )
    points = create_local_dataframe(spark, rows, schema)
    return nearest_neighbours(points, len(vectors[0]), **options).collect()


@parametrize_results("lookalike_customers", "small", "awkward")
def test_lookalikes_match_brute_force_neighbours(result):
    features = result.sql("FROM ${customer_features}").groupby("customer_id").first()
    log_features = features[list(LOG_FEATURES)]
    assert_true_neighbours(result.rows, log_features / log_features.std())


def test_multi_cell_search_handles_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(350, 3))
    grid_points = rng.integers(0, 3, (150, 3))
    vectors = np.vstack(
        [gaussian_points, grid_points, np.ones((250, 3)), [[90, 0, 0], [0, -70, 0]]]
    )
    assert_true_neighbours(search(spark, vectors, cell_size=24), pd.DataFrame(vectors))


def test_hot_cell_queries_are_load_balanced(spark, monkeypatch):
    captured_queries = []
    original_search = neighbours._search

    def search_spy(indexed_points, queries, *args):
        captured_queries.append(queries)
        return original_search(indexed_points, queries, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    monkeypatch.setattr(neighbours, "_VISITORS_PER_PLACE", 1)
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    assert_true_neighbours(search(spark, vectors, cell_size=40), pd.DataFrame(vectors))
    query_counts = [
        row["count"] for row in captured_queries[-1].groupBy("cell").count().collect()
    ]
    assert sum(query_counts) > 3000 and max(query_counts) < 2 * 40


@pytest.mark.parametrize("points_per_box", [2, 16])
def test_kd_tree_pruning_retains_all_true_neighbours(monkeypatch, points_per_box):
    monkeypatch.setattr(cell_search, "_POINTS_PER_BOX", points_per_box)
    rng = np.random.default_rng(0)
    points = 1e6 + np.vstack([rng.normal(size=(300, 3)), rng.integers(0, 3, (100, 3))])
    queries = np.vstack([points, 1e6 + rng.normal(0, 30, (50, 3))])
    radii = rng.choice([0, 0.4, 1, np.inf], len(queries))
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected_mask = distances <= np.minimum(np.sort(distances)[:, 5], radii)[:, None]

    actual = list(zip(*cell_search.KDTreeNode(points).shortlist(queries, radii, 6)))
    assert len(set(actual)) == len(actual) and set(
        zip(*np.nonzero(expected_mask))
    ) <= set(actual)


def test_search_handles_fewer_customers_than_requested_neighbours(spark):
    vectors = [[0.0], [1.0], [1.0]]
    assert_true_neighbours(search(spark, vectors), pd.DataFrame(vectors))
