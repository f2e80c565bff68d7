"""Compute customer measures from normalised order, line item, customer and nation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from buyerlens.functions.money import discounted_total
from buyerlens.functions.vectors import is_finite
from buyerlens.operators.countries import UNKNOWN
from buyerlens.operators.customers import customer_rfm
from buyerlens.operators.joins import lookup_join, salted_join

# Amounts at or above this limit overflow the decimal type used for monetary sums.
_PRICE_LIMIT = 1e16


def sales_from_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join valid order lines to their orders and rename the columns to match the sales table.

    Both sides grow with order volume, so this is a shuffle join, salted for very large orders.
    ``lines`` must come from files or a checkpoint.
    """
    quantity = col("l_quantity")
    price = col("l_extendedprice")
    discount = col("l_discount")
    valid_lines = lines.filter(
        is_finite(quantity)
        & (quantity > 0)
        & (price > 0)
        & (price < _PRICE_LIMIT)
        & discount.between(0, 1)
    ).select(
        col("l_orderkey").alias("invoice_no"), "l_partkey", quantity, price, discount
    )
    valid_orders = orders.select(
        col("o_orderkey").alias("invoice_no"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").alias("invoice_date"),
    ).dropna()
    return salted_join(valid_lines, valid_orders, ["invoice_no"]).select(
        *valid_orders.columns,
        col("l_partkey").alias("stock_code"),
        quantity.alias("quantity"),
        discounted_total(price, discount).alias("total_amount"),
    )


def order_tables_rfm(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Return RFM measures, product diversity and country for each customer with a valid line."""
    customer_nations = customers.selectExpr(
        "c_custkey AS customer_id", "c_nationkey AS n_nationkey"
    )
    rfm = customer_rfm(sales_from_orders(lines, orders)).join(
        customer_nations, "customer_id", "left"
    )
    nation_names = nations.select("n_nationkey", "n_name")
    return lookup_join(rfm, nation_names, ["n_nationkey"], "left").select(
        col("customer_id").cast("string"),
        "recency",
        "frequency",
        col("monetary").cast("double"),
        "product_diversity",
        coalesce("n_name", lit(UNKNOWN)).alias("country"),
    )
