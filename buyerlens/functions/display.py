"""Locale-independent number formatting for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit


def rounded_mean(total: Column, count: Column, decimals: int) -> Column:
    """Divide a non-negative total by a count, rounding the exact quotient half to even.

    ``total`` may have up to ``decimals`` decimal places. Rounding uses the integer remainder to
    avoid double rounding, since decimal division already rounds its result.
    """
    scale = 10**decimals
    scaled_total = (total * scale).cast("decimal(38,0)")
    remainder = scaled_total % count
    quotient = ((scaled_total - remainder) / count).cast("decimal(30,0)")
    round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (quotient % 2 == 1)
    )
    return ((quotient + round_up.cast("int")) / scale).cast(f"decimal(32,{decimals})")


def format_with_unit(number: Column, unit: str) -> Column:
    """Format a decimal with all its decimal places and a unit, e.g. ``41.0 days``."""
    return concat(number.cast("string"), lit(f" {unit}"))


def format_dollars(amount: Column) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def cluster_label(prediction: Column) -> Column:
    """Return a cluster's dashboard label, e.g. ``Cluster 3``."""
    return concat(lit("Cluster "), prediction.cast("string"))
