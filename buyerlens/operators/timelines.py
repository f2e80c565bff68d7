"""Time-based sales and customer aggregations.

Every window here runs over rows already aggregated to one per customer and day or month, so its
partition size is bounded by the date range rather than by the customer's purchase volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    floor,
    grouping,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    month,
    percentile,
    try_divide,
    when,
    year,
)

from buyerlens.functions.dates import day_of, month_of
from buyerlens.operators.customers import with_latest_day
from buyerlens.sources.workspace import checkpoint_with_aggregates


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line, invoice and customer counts, units and revenue by month and country."""
    return (
        sales.groupBy("month_year", "country")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("invoice_no").alias("n_invoices"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").cast("double").alias("revenue"),
        )
        .withColumn("avg_order_value", F.col("revenue") / F.col("n_invoices"))
    )


def orders(sales: DataFrame) -> DataFrame:
    """Return one row per customer and invoice, with its first and last timestamps and total."""
    return sales.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("ordered_at"),
        F.max("invoice_date").alias("completed_at"),
        F.sum("total_amount").alias("order_value"),
    )


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Summarise days between orders and flag customers inactive beyond their longest gap."""
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    order_days = (
        orders(sales)
        .groupBy("customer_id", day_of("ordered_at").alias("day"))
        .agg(count("*").alias("n_orders"), F.max("completed_at").alias("completed_at"))
        .withColumn("days_since", datediff("day", previous_day))
    )
    # A day's first order gets the gap since the previous order day; the rest get a gap of 0.
    gaps = order_days.selectExpr(
        "*", "stack(2, days_since, 1L, 0, n_orders - 1) AS (gap, times)"
    ).filter("times > 0")
    gap_stats, latest_day = with_latest_day(
        gaps.groupBy("customer_id").agg(
            F.sum("times").alias("n_orders"),
            try_divide(datediff(F.max("day"), F.min("day")), F.sum("times") - 1).alias(
                "mean_gap_days"
            ),
            percentile("gap", 0.5, F.col("times")).alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_order_day"),
            F.max("completed_at").alias("completed_at"),
        ),
        "completed_at",
    )
    return (
        gap_stats.withColumn("silent_days", datediff(latest_day, "last_order_day"))
        .withColumn("overdue", expr("coalesce(silent_days > max_gap_days, false)"))
        .drop("last_order_day", "completed_at")
    )


def month_end_snapshots(sales: DataFrame) -> DataFrame:
    """Snapshot each customer's metrics at the end of every month with sales, from first purchase.

    Each invoice or product is counted in the month it first appears, which turns the distinct
    counts into running sums and avoids rescanning the sales for each snapshot.
    """
    grouping_cols = ("month_year", "invoice_no", "stock_code")
    is_month_group = grouping("month_year") == 0
    monthly_increments, months = _with_months(
        sales.groupingSets(
            [("customer_id", col) for col in grouping_cols],
            "customer_id",
            *grouping_cols,
        )
        .agg(
            F.min("invoice_date").alias("first_at"),
            F.max(when(is_month_group, F.col("invoice_date"))).alias("last_at"),
            F.sum(when(is_month_group, F.col("total_amount"))).alias("spent"),
        )
        .groupBy("customer_id", _month_number("first_at").alias("month"))
        .agg(
            F.max("last_at").alias("last_purchase"),
            count("invoice_no").alias("frequency"),
            F.sum("spent").alias("monetary"),
            count("stock_code").alias("product_diversity"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    cumulative = monthly_increments.withColumns(
        {
            name: F.sum(name).over(window)
            for name in ("frequency", "monetary", "product_diversity")
        }
    ).withColumn(
        "next_month", coalesce(lead("month").over(window), array_max(months) + 1)
    )
    snapshot_months = F.filter(
        months, lambda m: (m >= F.col("month")) & (m < F.col("next_month"))
    )
    as_of = last_day(_first_day(F.col("snapshot_month")))
    return cumulative.withColumn("snapshot_month", explode(snapshot_months)).select(
        as_of.alias("as_of"),
        "customer_id",
        datediff(as_of, "last_purchase").alias("recency"),
        "frequency",
        F.col("monetary").cast("double"),
        "product_diversity",
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    activity, months = _with_months(
        sales.groupBy("customer_id", _month_number("invoice_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(
            count("*").alias("n_active"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    cohort_spine = activity.filter("month = first_month").select(
        "first_month",
        F.col("n_active").alias("cohort_size"),
        explode(F.filter(months, lambda m: m >= F.col("first_month"))).alias("month"),
    )
    return (
        cohort_spine.join(activity, ["first_month", "month"], "left")
        .fillna(0)
        .select(
            month_of(_first_day(F.col("first_month"))).alias("cohort"),
            month_of(_first_day(F.col("month"))).alias("month_year"),
            (F.col("month") - F.col("first_month")).alias("months_since"),
            "cohort_size",
            "n_active",
            (F.col("n_active") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def _month_number(timestamp_col: str) -> Column:
    return year(timestamp_col) * 12 + month(timestamp_col) - 1


def _first_day(month_number: Column) -> Column:
    return make_date(floor(month_number / 12), month_number % 12 + 1, lit(1))


def _with_months(df: DataFrame) -> tuple[DataFrame, Column]:
    """Checkpoint ``df`` and return it with its distinct month numbers as a sorted array literal."""
    checkpointed, aggregates = checkpoint_with_aggregates(
        df, months=collect_set("month")
    )
    return checkpointed, lit(sorted(aggregates["months"])).cast("array<int>")
