"""Analysis of returns (cancellations), which reduce spend but are dropped by standard cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    struct,
    try_divide,
)

from buyerlens.functions.dates import day_of
from buyerlens.functions.money import sum_where
from buyerlens.operators.cleaning import (
    clean_figures,
    is_complete,
    is_purchase,
    is_return,
)
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import checkpoint

_ITEM_KEY = ["customer_id", "stock_code"]
_AS_OF_KEY = [*_ITEM_KEY, "invoice_date"]


def net_spend(raw: DataFrame) -> DataFrame:
    """Compute gross, returned and net spend per customer in a single pass over the raw lines."""
    totals = (
        clean_figures(raw, keep=is_purchase() | is_return())
        .groupBy("customer_id")
        .agg(
            sum_where(is_purchase(), "total_amount").alias("gross"),
            (-sum_where(is_return(), "total_amount")).alias("returned"),
            F.sum("total_amount").alias("net"),
            count_if(is_return()).alias("n_returns"),
        )
    )
    return money_as_double(totals).withColumn(
        "return_rate", try_divide("returned", "gross")
    )


def match_returns(raw: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before it.

    ``raw`` must be a materialized table of raw lines.
    """
    returns = checkpoint(
        clean_figures(raw, keep=is_return())
        .groupBy(*_AS_OF_KEY, col("invoice_no").alias("return_no"))
        .agg((-F.sum("quantity")).alias("units_returned"))
    )
    latest = _latest_purchases(
        returns.select(*_AS_OF_KEY), _purchases_of_returned_items(raw, returns)
    )
    return lookup_join(returns, latest, _AS_OF_KEY, stored=True).select(
        *_ITEM_KEY,
        "return_no",
        col("invoice_date").alias("returned_at"),
        "units_returned",
        col("purchase.invoice_no").alias("purchase_no"),
        col("purchase.invoice_date").alias("purchased_at"),
        col("purchase.units").alias("units_bought"),
        datediff("invoice_date", "purchase.invoice_date").alias("days_later"),
    )


def _purchases_of_returned_items(raw: DataFrame, returns: DataFrame) -> DataFrame:
    """Select purchases of products the same customer has returned, cleaning only those lines."""
    items = returns.select(col("customer_id").cast("bigint"), "stock_code").distinct()
    purchases = raw.filter(is_complete() & is_purchase())
    return (
        clean_figures(
            lookup_join(purchases, items, _ITEM_KEY, "left_semi", stored=True)
        )
        .groupBy(*_AS_OF_KEY, "invoice_no")
        .agg(F.sum("quantity").alias("units"))
        .select(
            *_AS_OF_KEY, struct("invoice_date", "invoice_no", "units").alias("purchase")
        )
    )


def _latest_purchases(lookups: DataFrame, purchases: DataFrame) -> DataFrame:
    """As-of join: find the latest ``purchase`` at or before each item's timestamp in ``lookups``.

    The inputs are unioned to avoid joining each return to every purchase. One window runs within
    each day and another across days, so the calendar bounds their size even for hot keys, such as
    a product that a reseller buys very often.
    """
    events = checkpoint(
        purchases.unionByName(
            lookups.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_AS_OF_KEY)
        .agg(F.max("purchase").alias("purchase"), F.max("asked").alias("asked"))
        .withColumn("day", day_of("invoice_date"))
    )
    intraday_window = Window.partitionBy(*_ITEM_KEY, "day").orderBy("invoice_date")
    daily_window = Window.partitionBy(*_ITEM_KEY).orderBy("day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_purchases = (
        events.groupBy(*_ITEM_KEY, "day")
        .agg(F.max("purchase").alias("purchase"))
        .select(
            *_ITEM_KEY,
            "day",
            F.max("purchase").over(prior_days_window).alias("carried"),
        )
    )
    return (
        events.withColumn("purchase", F.max("purchase").over(intraday_window))
        .filter("asked")
        .join(prior_purchases, [*_ITEM_KEY, "day"])
        .select(*_AS_OF_KEY, coalesce("purchase", "carried").alias("purchase"))
    )
