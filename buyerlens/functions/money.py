"""Monetary expressions. Amounts are decimals, so sums are exact and independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

AMOUNT_TYPE = "decimal(18,2)"


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by the price at six decimals, rounding half up to cents; null on overflow."""
    exact_total = quantity.cast("decimal(10,0)") * unit_price.try_cast("decimal(23,6)")
    return exact_total.try_cast(AMOUNT_TYPE)


def discounted_total(price: Column, discount: Column) -> Column:
    """Apply a discount rate (0 to 1) to a price, rounding inputs and result to two decimals."""
    return (
        price.try_cast(AMOUNT_TYPE) * (1 - discount.try_cast("decimal(3,2)"))
    ).try_cast(AMOUNT_TYPE)


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(amount_col))), lit(0))
