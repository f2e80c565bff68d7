"""Customer analyses: metrics, model features, value, purchase history and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.models import outlook
from buyerlens.models.encoding import Encoding
from buyerlens.operators import (
    correlations,
    countries,
    features,
    order_tables,
    sketches,
    timelines,
    value,
)
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.neighbours import nearest_neighbours
from buyerlens.plans import inputs
from buyerlens.sources.files import write_parquet
from buyerlens.sources.reports import publish
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import checkpoint, scratch_folder


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value, product diversity and units per customer."""
    return money_as_double(inputs.rfm(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table, with one row per customer and country."""
    return inputs.features(spark, data_dir)


def main_country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per customer, using the country with most of their sales."""
    return features.customer_features(
        inputs.sales(spark, data_dir), country_mode="main"
    )


def customer_main_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a single main country for each customer in the raw invoice lines."""
    return countries.main_countries(inputs.raw_lines(spark, data_dir))


def country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by customer count, combining all but the top ten into one group."""
    return countries.country_groups(inputs.sales_with_duplicates(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and scaled value of every feature vector element."""
    features_df = inputs.features(spark, data_dir)
    return Encoding.fit(features_df).slot_rows(features_df).drop("country_group")


def scale_feed_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an encoding on historical data, then reload it and apply it to feed customers."""
    output = output or scratch_folder(spark, "encoding")
    Encoding.fit(inputs.features(spark, data_dir)).save(spark, output)
    feed_features = features.features_for_feed_customers(
        inputs.raw_lines(spark, data_dir), inputs.feed(spark, data_dir)
    )
    return (
        Encoding.load(spark, output)
        .slot_rows(feed_features)
        .drop("feature", "raw_value")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations to identify redundant model features."""
    return correlations.feature_correlations(inputs.features(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days between orders and flag customers inactive beyond their longest gap."""
    return timelines.purchase_gaps(inputs.sales(spark, data_dir))


def rfm_month_end_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write month-end snapshots of customer metrics, partitioned by snapshot date."""
    snapshots = timelines.month_end_snapshots(inputs.sales(spark, data_dir))
    return write_parquet(
        snapshots, output or scratch_folder(spark, "snapshots"), folder_per=["as_of"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return timelines.cohort_retention(inputs.sales(spark, data_dir))


def order_tables_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics from normalised order, line item, customer and nation tables."""
    tables = ("lineitem", "orders", "customer", "nation")
    return order_tables.order_tables_rfm(
        *[read_table(spark, data_dir, name) for name in tables]
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer purchase totals with approximate distinct invoice and product counts."""
    return sketches.approx_customer_totals(inputs.sales(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return value.rfm_scores(inputs.rfm(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending spend, with cumulative revenue share and ABC tier."""
    return value.revenue_concentration(inputs.rfm(spark, data_dir))


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours by behavioural features."""
    customers = features.with_behaviour(inputs.rfm(spark, data_dir))
    encoding = Encoding.fit_numeric(customers, features.LOG_FEATURES)
    return nearest_neighbours(
        customers.withColumn("vector", encoding.vector()), encoding.dims
    )


def churn_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day churn risk and publish a holdout evaluation report."""
    backtest = outlook.build_backtest_table(inputs.sales(spark, data_dir))
    scored = checkpoint(outlook.with_churn_risk(backtest))
    publish(
        outlook.churn_report(scored), output or scratch_folder(spark, "churn-report")
    )
    return scored.select("customer_id", "recency", "churned", "held_out", "risk")


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast and actual 90-day spend."""
    forecast = outlook.with_spend_forecast(
        outlook.build_backtest_table(inputs.sales(spark, data_dir))
    )
    return forecast.select(
        "customer_id", "past_spend", "later_spend", "held_out", "forecast"
    )
