"""Purchase behaviour metrics per segment, for campaign targeting.

``segments`` has one ``segment`` per ``customer_id``. Unmatched buyers are assigned to segment -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    hour,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from buyerlens.functions.dates import day_of, month_of
from buyerlens.operators.columns import share_within, total_within
from buyerlens.operators.products import choose_descriptions
from buyerlens.operators.ranking import top_per_group
from buyerlens.operators.segments import with_segment, with_segment_balanced
from buyerlens.operators.timelines import orders
from buyerlens.sources.workspace import checkpoint_with_aggregates


def monthly_revenue(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate buyers, orders, revenue and the share of active members by month and segment."""
    per_customer = sales.groupBy("customer_id", "month_year").agg(
        count_distinct("invoice_no").alias("n_orders"),
        F.sum("total_amount").alias("revenue"),
    )
    segment_sizes = segments.groupBy("segment").agg(count("*").alias("n_members"))
    return (
        with_segment(per_customer, segments)
        .groupBy("month_year", "segment")
        .agg(
            count("*").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_share", share_within("revenue", ["month_year"]))
        .join(segment_sizes, "segment", "left")
        .select(
            "month_year",
            "segment",
            "n_buyers",
            "n_orders",
            col("revenue").cast("double"),
            "revenue_share",
            (col("n_buyers") / col("n_members")).alias("active_share"),
        )
    )


def shopping_hours(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by segment, day of week (1 is Sunday) and hour."""
    per_customer = (
        orders(sales)
        .groupBy(
            "customer_id",
            dayofweek("ordered_at").alias("day_of_week"),
            hour("ordered_at").alias("hour_of_day"),
        )
        .agg(count("*").alias("n_orders"), F.sum("order_value").alias("revenue"))
    )
    return (
        with_segment(per_customer, segments)
        .groupBy("segment", "day_of_week", "hour_of_day")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .withColumn("order_share", share_within("n_orders", ["segment"]))
    )


def revenue_bridge(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Break down each segment's month-over-month revenue change by customer movement.

    A customer is new, reactivated, lapsed, grown, shrunk or steady. Sales are pre-aggregated, so
    the window processes one row per customer and month regardless of purchase volume.
    """
    month, amount = col("month"), col("amount")
    monthly_spend, aggregates = checkpoint_with_aggregates(
        sales.groupBy(
            "customer_id", trunc(day_of("invoice_date"), "month").alias("month")
        ).agg(F.sum("total_amount").alias("amount")),
        last_month=F.max(month),
    )
    window = Window.partitionBy("customer_id").orderBy(month)
    prev_active_month = lag(month).over(window)
    next_month = add_months(month, 1)
    prev_amount = when(
        prev_active_month == add_months(month, -1), lag(amount).over(window)
    )
    movement = (
        when(prev_active_month.isNull(), "new")
        .when(prev_amount.isNull(), "reactivated")
        .when(amount > prev_amount, "grown")
        .when(amount < prev_amount, "shrunk")
        .otherwise("steady")
    )
    lapse = when(~lead(month).over(window).eqNullSafe(next_month), "lapsed")
    changes = [
        (month, movement, amount - zeroifnull(prev_amount)),
        (next_month, lapse, -amount),
    ]
    change_schema = "struct<month: date, movement: string, change: decimal(30,2)>"
    return (
        with_segment(monthly_spend, segments)
        .withColumn(
            "steps", array([struct(*change).cast(change_schema) for change in changes])
        )
        .select("segment", inline("steps"))
        .filter(isnotnull("movement") & (month <= lit(aggregates["last_month"])))
        .groupBy(month_of(month).alias("month_year"), "segment", "movement")
        .agg(
            count("*").alias("n_customers"),
            F.sum("change").cast("double").alias("revenue_change"),
        )
    )


def top_products(sales: DataFrame, segments: DataFrame, n: int = 20) -> DataFrame:
    """Return each segment's top ``n`` products by buyer count, with lift over all customers.

    Grouping sets compute the buyers, their purchases and the product descriptions in one pass.
    """
    grouped_sales, aggregates = checkpoint_with_aggregates(
        sales.groupingSets(
            [
                ("customer_id",),
                ("customer_id", "stock_code"),
                ("stock_code", "description"),
            ],
            "customer_id",
            "stock_code",
            "description",
        ).agg(count("*").alias("n_lines"), F.sum("total_amount").alias("revenue")),
        n_customers=count(when(isnull("stock_code"), 1)),
    )
    buyers = grouped_sales.filter(isnull("stock_code")).select("customer_id")
    purchases = grouped_sales.select("customer_id", "stock_code", "revenue").dropna()
    descriptions = choose_descriptions(grouped_sales.filter(isnull("customer_id")))

    segment_sizes = (
        with_segment(buyers, segments)
        .groupBy("segment")
        .agg(count("*").alias("n_members"))
    )
    popularity = (
        with_segment_balanced(purchases, segments, stored=True)
        .groupBy("segment", "stock_code")
        .agg(
            count("*").alias("n_buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .withColumn(
            "reach",
            total_within("n_buyers", ["stock_code"]) / aggregates["n_customers"],
        )
    )
    by_popularity = [desc("n_buyers"), "stock_code"]
    return (
        top_per_group(popularity, ["segment"], by_popularity, n, "product_rank")
        .join(segment_sizes, "segment")
        .join(descriptions, "stock_code")
        .select(
            "segment",
            "stock_code",
            "product_rank",
            "description",
            "n_buyers",
            "revenue",
            (col("n_buyers") / col("n_members") / col("reach")).alias("lift"),
        )
    )
