"""A space-partitioning tree for low-dimensional points, built and queried with joins.

Cells are split recursively at quartiles until none exceeds a fixed number of points.
A cell's ID is its parent's ID with one digit appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    get,
    least,
    length,
    lit,
    lpad,
    right,
    substring,
    transform,
    when,
)

from buyerlens.functions.vectors import bin_index, array_argmax
from buyerlens.operators.columns import with_columns_once
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates


def partition_into_cells(
    points: DataFrame, n_points: int, dims: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each row a ``cell`` based on its ``vector``, and compute cell statistics per level.

    ``points`` must be checkpointed, with no vector occurring more than ``cell_size`` times. Rows
    also get a ``radius``: the diagonal of the parent cell, which holds over ``cell_size`` points.
    Only the cell statistics are checkpointed at each level. Point assignments are recomputed from
    the root in each pass and checkpointed once at the end.
    """
    assigned = points.withColumns({"cell": lit(""), "radius": lit(float("inf"))})
    cells = _describe_cells(assigned, dims)
    largest_size = n_points
    levels = []
    child_index = bin_index(get("vector", "axis"), col("cuts")).cast("string")
    while largest_size > cell_size:
        oversized = cells.filter(col("size") > cell_size).select(
            "cell", "axis", "cuts", "diagonal"
        )
        assigned = lookup_join(assigned, oversized, ["cell"], "left").select(
            *points.columns,
            concat_ws("", "cell", child_index).alias("cell"),
            least("radius", "diagonal").alias("radius"),
        )
        reassigned = assigned.filter(length("cell") > len(levels))
        cells, aggregates = checkpoint_with_aggregates(
            _describe_cells(reassigned, dims), largest=F.max("size")
        )
        levels.append(cells)
        largest_size = aggregates["largest"]
    return checkpoint(assigned) if levels else assigned, levels


def find_cells_within_radius(
    queries: DataFrame, levels: Sequence[DataFrame], dims: int
) -> DataFrame:
    """Return one row per query and ``cell`` whose bounding box is within the query's ``radius``.

    The tree is traversed top down.
    """
    deltas = [
        f"greatest(lows[{i}] - vector[{i}], vector[{i}] - highs[{i}], 0D)"
        for i in range(dims)
    ]
    box_distance = expr(f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})")
    candidates = queries.withColumn("cell", lit(""))
    for depth, cells in enumerate(levels):
        parent = substring("cell", 1, depth)
        children = cells.select(
            parent.alias("cell"), col("cell").alias("child"), "lows", "highs"
        )
        candidates = (
            with_columns_once(
                lookup_join(candidates, children, ["cell"], "left"), to_box=box_distance
            )
            .filter("child IS NULL OR to_box <= radius")
            .select(*queries.columns, coalesce("child", "cell").alias("cell"))
        )
    return candidates


def cell_number(cell: Column) -> Column:
    """Convert the trailing digits of a cell ID to an integer, for round-robin task assignment."""
    return conv(lpad(right(cell, lit(12)), 12, "0"), 4, 10).cast("int")


def _describe_cells(points: DataFrame, dims: int) -> DataFrame:
    """Compute each cell's size, bounding box and quartiles along its highest-variance axis."""

    def aggregate_per_axis(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(x=f'vector[{i}]') for i in range(dims))})"
        )

    def adjust_split(split: Column) -> Column:
        # Splitting at the maximum would leave all points on one side, so use a lower value.
        low = expr("lows[axis]")
        high = expr("highs[axis]")
        midpoint = (low + high) / 2
        return when(split < high, split).when(midpoint < high, midpoint).otherwise(low)

    squared_diagonal = " + ".join(
        f"pow(highs[{i}] - lows[{i}], 2)" for i in range(dims)
    )
    return (
        points.groupBy("cell")
        .agg(
            count("*").alias("size"),
            aggregate_per_axis("min({x})").alias("lows"),
            aggregate_per_axis("max({x})").alias("highs"),
            aggregate_per_axis("if(min({x}) < max({x}), var_pop({x}), -1D)").alias(
                "variances"
            ),
            aggregate_per_axis(
                "percentile_approx({x}, array(0.25, 0.5, 0.75), 100)"
            ).alias("quartiles"),
        )
        .withColumn("axis", array_argmax("variances"))
        .withColumn("cuts", transform(expr("quartiles[axis]"), adjust_split))
        .withColumn("diagonal", expr(f"sqrt({squared_diagonal})"))
        .drop("variances", "quartiles")
    )
