"""Exact, rule-based scoring and ranking of customer value."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    coalesce,
    concat_ws,
    count,
    desc,
    expr,
    grouping,
    lit,
    try_divide,
    when,
)

from buyerlens.functions.text import weighted_mode
from buyerlens.operators.customers import with_recency
from buyerlens.operators.ranking import running_totals, value_distribution

_SCORE_LEVELS = 5

# A customer gets the first tier whose cutoff exceeds the revenue share (%) of those ranked higher.
_TIERS = (("A", 80), ("B", 95))
_LAST_TIER = "C"


def customer_id_order() -> list[Column]:
    """Return the tie-breaking sort keys: customer ID as a number, then as a string."""
    return [F.col("customer_id").try_cast("bigint").asc(), asc("customer_id")]


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers with a strictly worse value.

    Scores are monotonic in the value, so each score's minimum value is its threshold. The
    thresholds (at most twelve) are collected to the driver to score customers without a join.
    """
    score_cols = ["r_score", "f_score", "m_score"]
    metrics = rfm.select(
        "customer_id", -F.col("recency"), "frequency", "monetary"
    ).toDF("customer_id", *score_cols)
    level = expr(f"{_SCORE_LEVELS} * (n_up_to - n_equal) DIV n_up_to_total + 1")
    thresholds = (
        value_distribution(metrics, score_cols)
        .groupBy("feature", level.alias("level"))
        .agg(F.min("value").alias("lowest"))
        .filter(F.col("level") > 1)
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        matched_levels = [
            when(F.col(name) >= lit(row.lowest), row.level)
            for row in thresholds
            if row.feature == name
        ]
        return array_max(array(lit(1), *matched_levels))

    scored = metrics.withColumns({name: build_score_expr(name) for name in score_cols})
    return scored.withColumn("rfm_cell", concat_ws("", *score_cols))


def revenue_concentration(rfm: DataFrame) -> DataFrame:
    """Rank customers by descending spend, with cumulative revenue share and ABC tier."""
    ranked = running_totals(
        rfm.select("customer_id", "monetary"),
        [desc("monetary"), *customer_id_order()],
        {"spend_rank": lit(1), "revenue": F.col("monetary")},
    )
    cumulative = F.col("revenue")
    total = F.col("revenue_total")
    preceding_revenue = cumulative - F.col("monetary")
    tiers = [
        when(preceding_revenue * 100 < total * percent, tier)
        for tier, percent in _TIERS
    ]
    return ranked.select(
        "customer_id",
        F.col("monetary").cast("double"),
        "spend_rank",
        try_divide(cumulative.cast("double"), total.cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*tiers, lit(_LAST_TIER)).alias("tier"),
    )


def lapsed_repeat_customers(sales: DataFrame, inactivity_days: int = 90) -> DataFrame:
    """Return repeat customers with at least median spend and recency above ``inactivity_days``.

    Each row includes the customer's top product by spend.
    """
    grouping_cols = ("invoice_no", "stock_code")
    invoiced_at = when(grouping("invoice_no") == 0, F.col("invoice_date"))
    invoice_total = when(F.col("invoice_no").isNotNull(), F.col("spent"))
    customers = with_recency(
        sales.groupingSets(
            [("customer_id", col) for col in grouping_cols],
            "customer_id",
            *grouping_cols,
        )
        .agg(
            F.sum("total_amount").alias("spent"),
            F.max(invoiced_at).alias("last_purchase"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count("invoice_no").alias("frequency"),
            F.sum(invoice_total).alias("monetary"),
            weighted_mode(F.col("stock_code"), F.col("spent")).alias("favourite_code"),
        )
    )
    return customers.filter(
        (F.col("frequency") > 1)
        & (F.col("recency") > inactivity_days)
        & (F.col("monetary") >= lit(_upper_median(customers, "monetary")))
    ).select("customer_id", "recency", "frequency", "monetary", "favourite_code")


def _upper_median(df: DataFrame, column: str) -> Decimal | None:
    """Return the smallest value in ``column`` that is at or above its exact median."""
    upper_half = value_distribution(df, [column]).filter("2 * n_up_to > n_up_to_total")
    return upper_half.agg(F.min("value")).first()[0]
