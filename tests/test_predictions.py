"""Test supervised models on held-out customers, and test segment explanation rules."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from buyerlens.models import outlook
from buyerlens.models.classifier import classify, fit_classifier
from buyerlens.models.rules import explain_segments
from buyerlens.operators.segments import latest_run
from buyerlens.plans import inputs
from buyerlens.schemas import RFM_MEASURES, SEGMENT_EXPORTS
from buyerlens.sources.workspace import create_local_dataframe
from tests.brute_force import roc_auc
from tests.support import assert_same_rows, parametrize_results

BACKTEST_SQL = """
    SELECT customer_id,
           min(cutoff - day) FILTER (day <= cutoff) AS recency,
           max(day) <= cutoff AS churned,
           sum(total_amount) FILTER (day <= cutoff)::DOUBLE AS past_spend,
           coalesce(sum(total_amount) FILTER (day > cutoff), 0)::DOUBLE AS later_spend,
           customer_id::BIGINT % 5 = 0 AS held_out
    FROM (SELECT *, invoice_date::DATE AS day, max(day) OVER () - 90 AS cutoff FROM ${clean_sales})
    GROUP BY customer_id, cutoff
    HAVING min(day) <= cutoff
"""


@parametrize_results(["churn_risk", "spend_forecast"], "medium", "awkward")
def test_features_and_labels_are_split_at_cutoff(result):
    actual = result.table().iloc[:, :-1]
    expected = result.sql(BACKTEST_SQL)[actual.columns]
    assert_same_rows(actual.itertuples(index=False), expected.itertuples(index=False))


@parametrize_results("churn_risk", "medium")
def test_churn_model_beats_base_rate_and_reports_metrics(result):
    scored = result.table("customer_id")
    holdout = scored[scored.held_out]
    brier_score = ((holdout.risk - holdout.churned) ** 2).mean()
    auc = roc_auc(holdout.risk, holdout.churned)
    assert scored.risk.between(0, 1).all()
    assert (
        brier_score
        < ((scored.churned[~scored.held_out].mean() - holdout.churned) ** 2).mean()
    )
    assert auc >= roc_auc(holdout.recency, holdout.churned) - 0.03
    assert list(pd.read_parquet(result.output).iloc[0]) == pytest.approx(
        [len(holdout), brier_score, auc]
    )


@parametrize_results("spend_forecast", "medium")
def test_forecast_rank_correlation_is_comparable_to_past_spend_baseline(result):
    scored = result.table("customer_id")
    rank_corr = (
        scored[scored.held_out].drop(columns="held_out").rank().corr().later_spend
    )
    assert np.isfinite(scored.forecast).all() and scored.forecast.min() >= 0
    assert rank_corr.forecast >= rank_corr.past_spend - 0.03


def test_holdout_labels_do_not_leak_into_training(spark, data_dirs):
    backtest = outlook.build_backtest_table(inputs.sales(spark, data_dirs["awkward"]))
    perturbed = backtest.withColumns(
        {
            "churned": col("churned") != col("held_out"),
            "later_spend": when(col("held_out"), 1e9).otherwise(col("later_spend")),
        }
    )
    expected, actual = (
        outlook.with_spend_forecast(df).select("customer_id", "forecast").collect()
        for df in (backtest, perturbed)
    )
    assert_same_rows(actual, expected)


@parametrize_results("segment_classifier", "medium")
def test_classifier_accuracy_is_comparable_to_nearest_centroid_baseline(result):
    rows = result.sql("""
        SELECT DISTINCT * FROM segment_exports QUALIFY run_date = max(run_date) OVER ()
    """)
    points = np.log1p(rows[list(RFM_MEASURES)])
    held_out = rows.customer_id % 5 == 0
    centroids = points[~held_out].groupby(rows.prediction).mean()
    baseline = points[held_out].apply(
        lambda x: ((centroids - x) ** 2).sum(axis=1).idxmin(), axis=1
    )

    scored = result.table("customer_id", "country_group")
    accuracy = (scored.learned_prediction == scored.prediction).mean()
    assert accuracy >= (baseline == rows.prediction[held_out]).mean() - 0.05
    report = pd.read_parquet(result.output / "report").iloc[0]
    assert list(report) == pytest.approx([held_out.sum(), accuracy])


@parametrize_results("segment_classifier", "awkward")
def test_loaded_classifier_reproduces_predictions(spark, result):
    run = latest_run(inputs.exports(spark, result.data_dir)).distinct()
    model = PipelineModel.load(str(result.output / "model"))
    labelled = classify(model, run.where(outlook.is_held_out()))
    assert_same_rows(labelled.select(*result.table().columns).collect(), result.rows)


def test_single_cluster_is_predicted_with_full_confidence(spark):
    rows = [(i, i, 1, 2.5, "Northland", 4, date(2023, 1, 1)) for i in range(3)]
    run = create_local_dataframe(spark, rows, SEGMENT_EXPORTS)
    unseen_row = classify(
        fit_classifier(run), run.withColumn("country_group", lit(""))
    ).first()
    assert (unseen_row.learned_prediction, unseen_row.confidence) == (4, 1)


@parametrize_results("explain_segments", "small", "awkward")
def test_rules_are_valid_sql_with_exact_counts(spark, result):
    exports = inputs.exports(spark, result.data_dir)
    sizes = {
        row[:2]: row[2]
        for row in exports.groupBy("run_date", "prediction").count().collect()
    }
    assert {(row.run_date, row.prediction) for row in result.rows} == sizes.keys()

    def build_counts_expr(row):
        predicate = f"run_date = DATE'{row.run_date}' AND {row.rule}"
        return f"array(count_if({predicate}), count_if({predicate} AND prediction = {row.prediction}))"

    for row, expected in zip(
        result.rows, exports.selectExpr(*map(build_counts_expr, result.rows)).first()
    ):
        assert [row.n_matched, row.n_members] == expected
        assert row.precision == row.n_members / row.n_matched
        assert row.recall == row.n_members / sizes[row.run_date, row.prediction]


def test_rules_recover_true_segments(spark):
    def assign_segment(recency, group):
        return 2 if group == "it's" else int(recency > 30)

    rows = [
        (
            1,
            recency,
            frequency,
            5.0,
            group,
            assign_segment(recency, group),
            date(2023, 1, 1),
        )
        for recency in range(10, 101, 10)
        for frequency in range(1, 6)
        for group in ("Northland", "it's")
    ]
    rules = explain_segments(
        create_local_dataframe(spark, rows, SEGMENT_EXPORTS)
    ).orderBy("prediction")
    assert [
        tuple(row) for row in rules.select("rule", "precision", "recall").collect()
    ] == [
        ("recency <= 30 AND country_group = 'Northland'", 1, 1),
        ("recency > 30 AND country_group = 'Northland'", 1, 1),
        (r"country_group = 'it\'s'", 1, 1),
    ]


def test_rule_can_select_rarest_of_many_country_groups(spark):
    groups = [f"Land {i}" for i in range(11)] * 2 + ["Tiny"]
    rows = [
        (1, 5, 1, 5.0, group, int(group == "Tiny"), date(2023, 1, 1))
        for group in groups
    ]
    rules = explain_segments(create_local_dataframe(spark, rows, SEGMENT_EXPORTS))
    [rule] = rules.where("prediction = 1").collect()
    assert (rule.rule, rule.precision, rule.recall) == ("country_group = 'Tiny'", 1, 1)
