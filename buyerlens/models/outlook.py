"""Customer churn prediction and spend forecasting.

Both models are backtested. Features come from the invoice lines up to a cutoff, labels from the
lines after it, and a fifth of the customers is held out from training.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from buyerlens.functions.dates import day_of
from buyerlens.functions.money import sum_where
from buyerlens.operators.customers import with_latest_day
from buyerlens.operators.ranking import running_totals
from buyerlens.sources.workspace import checkpoint

HORIZON_DAYS = 90

_PREDICTORS = ("recency", "age", "n_orders", "n_recent_orders", "n_lines", "past_spend")
# The ridge penalty corresponds to a fixed prior: it stabilises small fits and shrinks as data grows.
_PRIOR_WEIGHT = 2.0


def is_held_out() -> Column:
    """Return whether the customer is in the holdout set, which is every id divisible by 5."""
    return col("customer_id").cast("bigint") % 5 == 0


def build_backtest_table(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build features and labels for existing customers as of ``horizon_days`` before the last day."""
    order_days, latest_day = with_latest_day(
        sales.groupBy(
            "customer_id", "invoice_no", day_of("invoice_date").alias("day")
        ).agg(count("*").alias("n_lines"), F.sum("total_amount").alias("spent")),
        "day",
    )
    days_before_cutoff = datediff(date_sub(latest_day, horizon_days), "day")
    is_past = days_before_cutoff >= 0
    return checkpoint(
        order_days.groupBy("customer_id")
        .agg(
            F.min(when(is_past, days_before_cutoff)).alias("recency"),
            F.max(days_before_cutoff).alias("age"),
            count_if(is_past).alias("n_orders"),
            count_if(is_past & (days_before_cutoff < horizon_days)).alias(
                "n_recent_orders"
            ),
            sum_where(is_past, "n_lines").alias("n_lines"),
            sum_where(is_past, "spent").cast("double").alias("past_spend"),
            sum_where(~is_past, "spent").cast("double").alias("later_spend"),
            bool_and(is_past).alias("churned"),
        )
        .filter(col("n_orders") > 0)
        .withColumn("held_out", is_held_out())
    )


def with_churn_risk(table: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of no further purchase, using logistic regression."""
    inputs = _with_predictors(table)
    training = inputs.filter(~col("held_out")).withColumn(
        "label", col("churned").cast("double")
    )
    n_rows, churn_rate = training.agg(count("*"), avg("label")).first()
    if churn_rate in (None, 0, 1):
        return table.withColumn("risk", lit(0.5 if churn_rate is None else churn_rate))
    model = LogisticRegression(regParam=_PRIOR_WEIGHT / n_rows, tol=1e-4).fit(training)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(inputs).select(*table.columns, risk.alias("risk"))


def churn_report(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared error and exact ROC AUC on the holdout set."""
    label = col("churned").cast("int")
    counts_by_risk = (
        scored.filter("held_out")
        .groupBy("risk")
        .agg(F.sum(label).alias("n_churned"), F.sum(1 - label).alias("n_stayed"))
    )
    churned = col("n_churned")
    retained = col("n_stayed")
    risk = col("risk")
    squared_errors = F.sum(churned * (1 - risk) ** 2 + retained * risk**2)
    # A churned/retained pair is concordant if the churner has the higher risk; ties count as half.
    concordant_pairs = F.sum(churned * (col("stayed_so_far") - retained / 2))
    total_pairs = F.sum(churned).cast("double") * F.sum(retained)
    return running_totals(counts_by_risk, ["risk"], {"stayed_so_far": retained}).agg(
        zeroifnull(F.sum(churned + retained)).alias("n_held_out"),
        (squared_errors / F.sum(churned + retained)).alias("mean_squared_error"),
        try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )


def with_spend_forecast(table: DataFrame) -> DataFrame:
    """Add ``forecast``: the repurchase probability times the expected spend given a repurchase.

    Spend is modelled on a log scale so that a single reseller cannot dominate the fit. Duan's
    smearing factor, the mean of the exponentiated residuals, converts it back to expected spend.
    """
    inputs = _with_predictors(with_churn_risk(table)).withColumn(
        "label", log("later_spend")
    )
    is_training = ~col("held_out") & isnotnull("label")
    training = inputs.filter(is_training)
    n_rows, min_label, max_label = training.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if not n_rows:
        return table.withColumn("forecast", lit(0.0))
    if min_label == max_label:
        predicted = inputs.withColumn("prediction", lit(min_label))
    else:
        model = LinearRegression(regParam=_PRIOR_WEIGHT / n_rows).fit(training)
        predicted = model.transform(inputs)
    smearing = (
        predicted.filter(is_training)
        .selectExpr("avg(exp(label - prediction))")
        .first()[0]
    )
    forecast = (1 - col("risk")) * exp("prediction") * smearing
    return predicted.select(*table.columns, forecast.alias("forecast"))


def _with_predictors(table: DataFrame) -> DataFrame:
    return table.withColumn(
        "features", array_to_vector(array(*map(log1p, _PREDICTORS)))
    )
