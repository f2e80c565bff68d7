"""Test that sketch- and grid-based approximations stay within error bounds of exact results."""

import numpy as np
import pandas as pd

from buyerlens.operators.silhouette import estimate_euclidean
from buyerlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import parametrize_results


def within_tolerance(estimates, exact, rel_tol, abs_tol):
    return (estimates - exact).abs() <= np.maximum(exact * rel_tol, abs_tol)


@parametrize_results("approx_customer_counts", "medium", "awkward")
def test_approx_distinct_counts(result):
    actual = result.table("customer_id")
    exact = result.sql("FROM ${customer_rfm}").set_index("customer_id").sort_index()
    sum_cols = ["monetary", "total_quantity"]
    pd.testing.assert_frame_equal(actual[sum_cols], exact[sum_cols], rtol=1e-12)
    for column in ("frequency", "product_diversity"):
        estimates = actual[f"approx_{column}"]
        assert estimates.min() >= 1
        assert within_tolerance(estimates, exact[column], 0.1, 1).mean() >= 0.95
        assert within_tolerance(estimates, exact[column], 0.35, 8).all()


@parametrize_results("approx_active_customers", "medium", "awkward")
def test_approx_rolling_active_customers(result):
    daily_activity = result.sql("""
        SELECT invoice_date::DATE AS day, coalesce(segment, -1) AS segment, customer_id,
               count(*) AS n_lines
        FROM ${clean_sales} LEFT JOIN ${current_segments} USING (customer_id)
        GROUP BY ALL
    """)
    line_counts = daily_activity.groupby(["day", "segment"]).n_lines.sum()
    actual = result.table("sale_day", "segment")
    assert list(actual.index) == [
        (day.date(), segment) for day, segment in line_counts.index
    ]
    assert list(actual.n_lines) == list(line_counts)

    customers_by_segment = dict(
        list(
            daily_activity.set_index("day").sort_index().groupby("segment").customer_id
        )
    )
    for days in (30, 90):
        lookback = pd.Timedelta(days=days - 1)
        exact = [
            customers_by_segment[segment][day - lookback : day].nunique()
            for day, segment in line_counts.index
        ]
        assert within_tolerance(
            actual[f"active_{days}"], np.array(exact), 0.05, 2
        ).all()


@parametrize_results("approx_feature_quantiles", "medium", "awkward")
def test_approx_percentiles_are_observed_values_within_rank_error(result):
    clusters = result.sql("FROM segment_exports").groupby(["run_date", "prediction"])
    assert (
        len(result.table("run_date", "prediction", "feature", "pct"))
        == clusters.ngroups * 18
    )
    for row in result.rows:
        cluster = clusters.get_group((pd.Timestamp(row.run_date), row.prediction))
        ranks = np.flatnonzero(np.sort(cluster[row.feature]) == row.estimate) + 1
        assert row.n_rows == len(cluster)
        assert np.abs(ranks - row.n_rows * row.pct / 100).min() <= 1 + row.n_rows / 200


@parametrize_results("approx_euclidean_silhouette", "medium", "awkward")
def test_approx_silhouettes_for_segment_exports(result):
    actual = result.table("run_date", "prediction")
    for run_date, run in result.sql("FROM segment_exports").groupby("run_date"):
        estimates = actual.loc[run_date.date()]
        assert dict(estimates.n_rows) == dict(run.prediction.value_counts())
        if len(estimates) == 1:
            assert estimates.silhouette.isna().all()
            continue
        points = np.log1p(run[["recency", "frequency", "monetary"]].to_numpy(float))
        exact = run.assign(
            score=brute_force.silhouette_scores(points, run.prediction, power=1)
        )
        means = exact.groupby("prediction").score.mean()
        np.testing.assert_allclose(estimates.silhouette, means, atol=0.03)


def test_approx_silhouettes_with_dense_cells_and_heavy_tails(spark):
    labels = np.repeat([0, 1, 2, 3], [3000, 500, 2, 1])
    points = (
        np.random.default_rng(0).standard_t(3, (len(labels), 2)) + labels[:, None] * 2
    )
    rows = [(0, int(label), list(point)) for label, point in zip(labels, points)]
    points_df = create_local_dataframe(
        spark, rows, "run int, prediction int, vector array<double>"
    )
    actual = [
        row.silhouette
        for row in sorted(estimate_euclidean(points_df, "run", 2).collect())
    ]
    exact = (
        pd.Series(brute_force.silhouette_scores(points, labels, power=1))
        .groupby(labels)
        .mean()
    )
    np.testing.assert_allclose(actual, exact, atol=0.03)
