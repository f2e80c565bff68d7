"""Exact ranks and running totals that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import checkpoint

Ordering = Sequence[Column | str]

_RANGE_KEY = ("_group", "_range")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only
    its local top ``n`` before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def running_totals(
    df: DataFrame,
    order_by: Ordering,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` per amount.

    Rows are range-partitioned by the sort order. Each partition is summed independently, then
    offset by the subtotals of the preceding partitions. ``order_by`` must uniquely order the rows
    of a group, which also keeps the partitions balanced.
    """
    ranges = checkpoint(
        _with_range_key(df.repartitionByRange(*by, *order_by), by).withColumns(
            {**amounts}
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = _preceding_ranges_window()
    offsets = (
        ranges.groupBy(*_RANGE_KEY)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *_RANGE_KEY,
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )

    running_window = (
        Window.partitionBy(*_RANGE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(name).over(running_window) + zeroifnull(f"_before_{name}")
        for name in amounts
    }
    return (
        ranges.join(offsets, list(_RANGE_KEY))
        .withColumns(totals)
        .drop(*_RANGE_KEY, *[f"_before_{name}" for name in amounts])
    )


def with_rank(
    df: DataFrame, order_by: Ordering, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1 without gaps; ``<name>_total`` is the group's size.

    Rows are range-partitioned in a single shuffle and numbered within each partition. The numbers
    are then offset by the row counts of the preceding partitions.
    """
    ranges = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    ranges = checkpoint(
        _with_range_key(ranges, by).withColumn(name, monotonically_increasing_id())
    )
    n_preceding = zeroifnull(F.sum("size").over(_preceding_ranges_window()))
    offsets = (
        ranges.groupBy(*_RANGE_KEY)
        .agg(count("*").alias("size"), F.min(name).alias("first"))
        .select(
            *_RANGE_KEY,
            (n_preceding + 1 - col("first")).alias("_shift"),
            F.sum("size").over(Window.partitionBy("_group")).alias(f"{name}_total"),
        )
    )
    joined = lookup_join(ranges, offsets, _RANGE_KEY, stored=True)
    return joined.withColumn(name, col(name) + col("_shift")).drop(
        *_RANGE_KEY, "_shift"
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distribution of ``columns``, one row per ``feature`` and distinct ``value``.

    ``n_equal`` is the value's row count, ``n_up_to`` the cumulative count including that value and
    ``n_up_to_total`` the total row count. Equal values are aggregated before sorting.
    """
    counts = (
        df.unpivot([], list(columns), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("n_equal"))
    )
    return running_totals(
        counts, ["value"], {"n_up_to": col("n_equal")}, by=["feature"]
    )


def _with_range_key(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's group key, as a non-null struct, and its partition ID."""
    return ranges.withColumns(
        {"_group": struct(lit(0), *by), "_range": spark_partition_id()}
    )


def _preceding_ranges_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
