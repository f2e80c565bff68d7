"""Column helpers shared across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, try_divide
from pyspark.sql.types import DecimalType


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it,
    but does not inline generator output. A generator also gets its own method in the generated
    code, which keeps methods small enough for the JVM to compile.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return frame.select("*", inline(array(struct(*fields))))


def money_as_double(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to double. This loses precision, so apply it after all arithmetic."""
    decimal_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns(
        {name: col(name).cast("double") for name in decimal_columns}
    )


def total_within(column: str, partition_by: Sequence[str]) -> Column:
    """Sum ``column`` over the row's window partition, for aggregates with few rows per group."""
    return F.sum(column).over(Window.partitionBy(*partition_by))


def share_within(column: str, partition_by: Sequence[str]) -> Column:
    """Return the row's share of ``total_within``, or null if the total is 0."""
    return try_divide(
        col(column).cast("double"), total_within(column, partition_by).cast("double")
    )
