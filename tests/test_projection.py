"""Test the PCA projection against an eigendecomposition, plus binning and sampling for charts."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import desc

from buyerlens.models.projection import density_grid, scatter_sample
from buyerlens.operators.features import FEATURE_KEY
from buyerlens.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, parametrize_results


def principal_axes(vectors):
    variances, axes = np.linalg.eigh(np.cov(vectors.T))
    leading_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[:-3:-1]
    ]
    return np.array(leading_axes), variances[:-3:-1] / variances.sum()


def load_customer_projection(result):
    vectors = result.vectors()
    projected = (vectors @ principal_axes(vectors)[0].T).set_axis(["x", "y"], axis=1)
    segments = result.sql("FROM ${current_segments}").set_index("customer_id").segment
    return projected.assign(
        segment=[segments.get(customer, -1) for customer, _ in projected.index]
    )


@parametrize_results("pca_loadings", "small", "awkward")
def test_loadings_match_leading_eigenvectors(result):
    axes, variance_ratios = principal_axes(result.vectors())
    actual = result.table("component", "slot").unstack()
    np.testing.assert_allclose(actual.loading, axes, atol=1e-9)
    np.testing.assert_allclose(actual.explained_share.mean(axis=1), variance_ratios)


@parametrize_results("pca_projection", "small", "awkward")
def test_projection_is_uncentred_and_includes_segment(result):
    np.testing.assert_allclose(
        result.table(*FEATURE_KEY), load_customer_projection(result), atol=1e-8
    )


@parametrize_results("projection_grid", "small", "awkward")
def test_density_grid_matches_2d_histogram(result):
    projected = load_customer_projection(result)
    actual = result.table("segment", "cell_x", "cell_y")
    extent = projected[["x", "y"]].agg(["min", "max"]).T.to_numpy()
    for segment, points in projected.groupby("segment"):
        counts, _, _ = np.histogram2d(points.x, points.y, bins=50, range=extent)
        assert list(actual.loc[segment].index) == list(zip(*counts.nonzero()))
        assert list(actual.loc[segment].n_points) == list(counts[counts > 0])
    np.testing.assert_allclose(actual.cell_share.groupby(["cell_x", "cell_y"]).sum(), 1)


@parametrize_results("projection_sample", "awkward")
def test_small_segments_are_not_downsampled(result):
    actual = result.table(*FEATURE_KEY)
    np.testing.assert_allclose(
        actual[["x", "y", "segment"]], load_customer_projection(result), atol=1e-8
    )
    assert set(actual.represents) == {1}


def test_density_grid_uses_single_bin_for_constant_x(spark):
    projected = create_local_dataframe(
        spark, [(0, 2.0, 0.0), (0, 2.0, 1.0)], "segment int, x double, y double"
    )
    cells = density_grid(projected, "segment").collect()
    assert_same_rows(cells, [(0, 0, 0, 1, 1.0), (0, 0, 49, 1, 1.0)])


def test_sample_is_uniform_and_invariant_to_row_order(spark):
    projected = spark.range(4000).selectExpr(
        "string(id) AS customer_id",
        "'X' AS country",
        "0 AS segment",
        "id / 4000 AS x",
        "0D AS y",
    )
    sample = scatter_sample(projected, "segment").collect()
    reordered = projected.orderBy(desc("x")).repartition(3)
    assert_same_rows(scatter_sample(reordered, "segment").collect(), sample)
    assert len(sample) == 500 and {row.represents for row in sample} == {8}
    x_values = pd.Series([row.x for row in sample])
    assert (x_values - x_values.rank(pct=True)).abs().max() < 0.08
