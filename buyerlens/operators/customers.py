"""Aggregate sales per customer: recency, frequency, monetary value, product diversity and quantity.

``monetary`` stays an exact decimal here, so that later steps can compare it to the cent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    posexplode,
    unix_date,
    when,
)

from buyerlens.functions.dates import day_of
from buyerlens.sources.workspace import checkpoint_with_aggregates

RFM_COLUMNS = (
    "customer_id",
    "first_purchase",
    "last_purchase",
    "recency",
    "frequency",
    "monetary",
    "product_diversity",
    "total_quantity",
)

TOTALS_SCHEMA = (
    "customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz,"
    " frequency bigint, monetary decimal(28,2), product_diversity bigint, total_quantity bigint"
)

FACT_KEY = ("customer_id", "kind", "item")
_LINE, _INVOICE, _PRODUCT = range(3)


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate purchase totals per customer.

    Spark shuffles distinct counts by customer and value, so the lines of a high-volume customer are
    spread over all tasks and only the partial counts are merged.
    """
    return sales.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
        count_distinct("stock_code").alias("product_diversity"),
        F.sum("quantity").alias("total_quantity"),
    )


def with_latest_day(df: DataFrame, time_col: str) -> tuple[DataFrame, Column]:
    """Checkpoint ``df`` and return it with the latest date in ``time_col``, as a literal.

    Reading that date from the checkpointed aggregate avoids a second scan of the sales.
    """
    checkpointed, stats = checkpoint_with_aggregates(
        df, day=F.max(unix_date(day_of(time_col)))
    )
    return checkpointed, date_from_unix_date(lit(stats["day"]))


def with_recency(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``recency``, the calendar days from ``last_purchase`` to ``as_of``.

    ``as_of`` defaults to the latest purchase date across all customers. The result is backed by a
    checkpoint and is cheap to read repeatedly.
    """
    checkpointed, latest_day = with_latest_day(totals, "last_purchase")
    reference_date = latest_day if as_of is None else lit(as_of)
    return checkpointed.withColumn("recency", datediff(reference_date, "last_purchase"))


def sales_until(sales: DataFrame, as_of: date | None) -> DataFrame:
    """Return the sales on or before ``as_of``, or all sales if it is ``None``."""
    return (
        sales if as_of is None else sales.filter(day_of("invoice_date") <= lit(as_of))
    )


def customer_rfm(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute purchase totals and recency per customer, optionally as of a given date."""
    return with_recency(customer_totals(sales_until(sales, as_of)), as_of).select(
        *RFM_COLUMNS
    )


def purchase_facts(lines: DataFrame, products: bool = True) -> DataFrame:
    """Explode each line into three customer facts: one each for the line, invoice and product.

    Once facts are deduplicated on ``FACT_KEY``, every total is a plain count, sum, min or max, so
    totals can be updated incrementally from new facts alone. Pass ``products=False`` if
    ``product_diversity`` is not needed.
    """
    id_cols = (
        ("line_id", "invoice_no", "stock_code")
        if products
        else ("line_id", "invoice_no")
    )
    items = [col(name).cast("binary") for name in id_cols]
    measures = ("invoice_date", "total_amount", "quantity")
    return lines.select("*", posexplode(array(*items)).alias("kind", "item")).select(
        *FACT_KEY,
        *[when(col("kind") == _LINE, col(name)).alias(name) for name in measures],
    )


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Compute ``customer_totals`` from deduplicated ``purchase_facts``, in batch or streaming."""
    return facts.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count_if(col("kind") == _INVOICE).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
        count_if(col("kind") == _PRODUCT).alias("product_diversity"),
        F.sum("quantity").alias("total_quantity"),
    )
