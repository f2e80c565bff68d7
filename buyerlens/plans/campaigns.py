"""Campaign targeting analyses that join the latest exported segments to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.operators import baskets, campaigns, offers, sketches
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.personas import customer_personas
from buyerlens.operators.segments import latest_run
from buyerlens.operators.value import lapsed_repeat_customers
from buyerlens.plans import inputs


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per segment."""
    return campaigns.monthly_revenue(*_sales_and_segments(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's revenue change by new, reactivated, lost and retained customers."""
    return campaigns.revenue_bridge(*_sales_and_segments(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most widely purchased products in each segment."""
    sales = inputs.sales_with_descriptions(spark, data_dir)
    return campaigns.top_products(sales, inputs.segments(spark, data_dir))


def segment_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three products in each customer's segment that they have not bought."""
    sales = inputs.sales_with_duplicates(spark, data_dir)
    return offers.product_offers(sales, inputs.segments(spark, data_dir))


def segment_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 product pairs most often ordered together in each segment."""
    sales = inputs.sales_with_duplicates(spark, data_dir)
    return baskets.product_pairs(sales, inputs.segments(spark, data_dir))


def segment_shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each segment's orders by weekday and hour."""
    return campaigns.shopping_hours(*_sales_and_segments(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 90-day active customer counts per day and segment."""
    return sketches.active_customers(*_sales_and_segments(spark, data_dir))


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed high-value repeat customers with their top product and latest persona."""
    personas = customer_personas(
        latest_run(inputs.exports(spark, data_dir)),
        inputs.persona_rules(spark, data_dir),
    ).select(col("customer_id").cast("string"), "persona")
    lapsed = lapsed_repeat_customers(inputs.sales(spark, data_dir))
    return money_as_double(lapsed).join(personas, "customer_id", "left")


def _sales_and_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.sales(spark, data_dir), inputs.segments(spark, data_dir)
