"""Expressions on vectors, which are plain ``array<double>`` columns named ``vector``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    expr,
    log1p,
    sort_array,
)

from buyerlens.schemas import RFM_MEASURES


def rfm_vector() -> Column:
    """Build the feature vector (ln(1+recency), ln(1+frequency), ln(1+monetary))."""
    return array(*[log1p(measure) for measure in RFM_MEASURES])


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def array_argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def array_argmin(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of an array's minimum."""
    return (array_position(values, array_min(values)) - 1).cast("int")


def bin_index(value: Column, bin_edges: Column) -> Column:
    """Return a value's bin index: the number of elements in ``bin_edges`` strictly below it."""
    return array_position(sort_array(array_append(bin_edges, value)), value) - 1


def dot(weights: Iterable[float]) -> Column:
    """Return the dot product of ``vector`` with constant weights."""
    terms = [
        f"vector[{i}] * {_double_literal(weight)}" for i, weight in enumerate(weights)
    ]
    return expr(" + ".join(terms))


def squared_distance(
    centre: Iterable[float], whitening: Iterable[Sequence[float]] | None = None
) -> Column:
    """Return the squared distance from ``vector`` to a constant centre, unrolled for codegen.

    If a ``whitening`` matrix is given, it is applied to the difference first, giving the squared
    Mahalanobis distance.
    """
    diffs = [
        f"(vector[{i}] - {_double_literal(value)})" for i, value in enumerate(centre)
    ]
    if whitening is not None:
        diffs = [
            " + ".join(
                f"{diff} * {_double_literal(weight)}"
                for diff, weight in zip(diffs, row)
                if weight
            )
            for row in whitening
        ]
    return expr(" + ".join(f"pow({diff}, 2)" for diff in diffs))


def centroid(dims: int) -> Column:
    """Return a group's mean vector. Constant dimensions keep their value without rounding error."""
    elements = [f"vector[{i}]" for i in range(dims)]
    means = ", ".join(f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in elements)
    return expr(f"array({means})")


def spread(dims: int) -> Column:
    """Return a group's mean squared distance to its centroid, exactly 0 for identical vectors."""
    elements = [f"vector[{i}]" for i in range(dims)]
    return expr(
        " + ".join(f"if(min({x}) = max({x}), 0D, var_pop({x}))" for x in elements)
    )


def sample_deviation(name: str) -> Column:
    """Return a column's sample standard deviation in a group, exactly 0 if it is constant."""
    return expr(f"if(min({name}) < max({name}), stddev_samp({name}), 0D)").alias(name)


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
