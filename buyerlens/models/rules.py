"""Short, readable rules that describe exported segments.

A rule is a few conditions such as ``recency <= 30 AND monetary > 1200``, and is valid Spark SQL.
Spark aggregates each run into a histogram over rounded quantiles of the three measures and all of
its country groups. The histogram's size does not depend on the number of customers, and since rules
only split at bin edges, the counts reported for them are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    format_string,
    percentile_approx,
    sort_array,
    transform,
)

from buyerlens.functions.vectors import bin_index
from buyerlens.operators.joins import lookup_join
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.workspace import checkpoint, collect_at_most

MAX_GROUPS = 1000

_QUANTILES = [0.01, *(step / 20 for step in range(1, 20)), 0.99]
_AXES = (*RFM_MEASURES, "country_group")
_RULES_SCHEMA = (
    "run_date date, prediction int, rule_no int, rule string, n_matched bigint, n_members bigint,"
    " precision double, recall double"
)

# Minimum F1 gain that justifies the complexity of an extra condition or an extra rule.
_CONDITION_PENALTY = 0.005
_RULE_PENALTY = 0.02

# A rule as a range of bins on each axis of the histogram.
Box = tuple[slice, ...]


def explain_segments(exports: DataFrame, max_rules: int = 3) -> DataFrame:
    """Learn up to ``max_rules`` rules per run and cluster; rows matching any are likely members.

    ``n_matched`` counts the run's rows that match the rule and ``n_members`` the matches in the
    cluster. ``precision`` divides ``n_members`` by ``n_matched``, and ``recall`` by cluster size.
    """
    collect_at_most(
        exports.select("country_group").distinct(), MAX_GROUPS, "country groups"
    )
    grids = checkpoint(_build_split_grids(exports))
    bins = [
        bin_index(col(name).cast("double"), col(f"{name}_cuts")).alias(name)
        for name in RFM_MEASURES
    ]
    group_bin = array_position("groups", col("country_group")).alias("country_group")
    histograms = (
        lookup_join(exports, grids, ["run_date"])
        .groupBy("run_date", "prediction", *bins, group_bin)
        .agg(count("*").alias("n_rows"))
    )

    def explain_run(histogram: pd.DataFrame, grid: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_learn_run_rules(histogram, grid.iloc[0], max_rules))

    runs = histograms.groupBy("run_date").cogroup(grids.groupBy("run_date"))
    return runs.applyInPandas(explain_run, _RULES_SCHEMA)


def _build_split_grids(exports: DataFrame) -> DataFrame:
    """Compute each run's split points per measure (two significant digits) and country groups."""

    def rounded_splits(name: str) -> Column:
        quantiles = percentile_approx(col(name).cast("double"), _QUANTILES, 1000)
        rounded = transform(
            quantiles, lambda x: format_string("%.1e", x).cast("double")
        )
        return array_distinct(rounded).alias(f"{name}_cuts")

    groups = sort_array(collect_set("country_group")).alias("groups")
    return exports.groupBy("run_date").agg(*map(rounded_splits, RFM_MEASURES), groups)


def _learn_run_rules(
    histogram: pd.DataFrame, grid: pd.Series, max_rules: int
) -> Iterator[dict]:
    axis_values = [*(grid[f"{name}_cuts"] for name in RFM_MEASURES), grid["groups"]]

    def to_dense_counts(cells: pd.DataFrame) -> np.ndarray:
        counts = np.zeros([len(axis) + 1 for axis in axis_values], dtype=np.int64)
        np.add.at(counts, tuple(cells[axis] for axis in _AXES), cells["n_rows"])
        return counts

    total_counts = to_dense_counts(histogram)
    for prediction, cells in histogram.groupby("prediction"):
        member_counts = to_dense_counts(cells)
        for rule_no, box in enumerate(
            _greedy_cover(member_counts, total_counts, max_rules), start=1
        ):
            n_matched = total_counts[box].sum()
            n_members = member_counts[box].sum()
            yield {
                "run_date": grid["run_date"],
                "prediction": prediction,
                "rule_no": rule_no,
                "rule": _format_rule(box, axis_values),
                "n_matched": n_matched,
                "n_members": n_members,
                "precision": n_members / n_matched,
                "recall": n_members / member_counts.sum(),
            }


def _greedy_cover(
    member_counts: np.ndarray, total_counts: np.ndarray, max_rules: int
) -> list[Box]:
    """Greedily add boxes, each chosen to maximise the F1 score of their union."""
    boxes: list[Box] = []
    uncovered = np.ones(member_counts.shape, dtype=bool)
    best_f1 = 0.0
    while len(boxes) < max_rules:
        true_positives = member_counts[~uncovered].sum()
        denom = member_counts.sum() + total_counts[~uncovered].sum()
        box = _find_best_box(
            member_counts * uncovered, total_counts * uncovered, true_positives, denom
        )
        uncovered[box] = False
        f1 = (
            2
            * member_counts[~uncovered].sum()
            / (member_counts.sum() + total_counts[~uncovered].sum())
        )
        if boxes and f1 < best_f1 + _RULE_PENALTY:
            break
        boxes.append(box)
        best_f1 = f1
    return boxes


def _find_best_box(
    member_counts: np.ndarray, total_counts: np.ndarray, true_positives: int, denom: int
) -> Box:
    """Maximise ``2 (true_positives + members in box) / (denom + rows in box)`` by coordinate ascent."""
    box = [slice(0, length) for length in member_counts.shape]
    conditions = np.zeros(member_counts.ndim)
    best_score = -np.inf

    def range_sums(
        counts: np.ndarray, axis: int, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        sliced = np.moveaxis(
            counts[(*box[:axis], slice(None), *box[axis + 1 :])], axis, 0
        )
        prefix_sums = np.append(0, sliced.reshape(len(sliced), -1).sum(axis=1).cumsum())
        return prefix_sums[stops] - prefix_sums[starts]

    while True:
        candidates = []
        for axis, length in enumerate(member_counts.shape):
            starts, stops, cost = _candidate_ranges(
                length, categorical=axis == member_counts.ndim - 1
            )
            n_members, n_matched = (
                range_sums(counts, axis, starts, stops)
                for counts in (member_counts, total_counts)
            )
            n_conditions = conditions.sum() - conditions[axis] + cost
            score = (
                2
                * (true_positives + n_members)
                / (denom + n_matched)
                * (1 - _CONDITION_PENALTY) ** n_conditions
            )
            best = score.argmax()
            candidates.append(
                (score[best], axis, slice(starts[best], stops[best]), cost[best])
            )
        score, axis, bin_range, cost = max(
            candidates, key=lambda candidate: candidate[0]
        )
        if score <= best_score:
            return tuple(box)
        best_score, box[axis], conditions[axis] = score, bin_range, cost


def _candidate_ranges(
    length: int, categorical: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the valid bin ranges on one axis and the number of conditions each requires."""
    starts, stops = np.triu_indices(length + 1, 1)
    cost = (starts > 0).astype(int) + (stops < length)
    if not categorical:
        return starts, stops, cost
    allowed = (cost == 0) | ((starts > 0) & (stops == starts + 1))
    return starts[allowed], stops[allowed], np.minimum(cost[allowed], 1)


def _format_rule(box: Box, axis_values: Sequence[Sequence]) -> str:
    conditions = []
    for name, bins, splits in zip(RFM_MEASURES, box, axis_values):
        if bins.start > 0:
            conditions.append(f"{name} > {splits[bins.start - 1]:.15g}")
        if bins.stop <= len(splits):
            conditions.append(f"{name} <= {splits[bins.stop - 1]:.15g}")
    if box[-1].start > 0:
        group = (
            axis_values[-1][box[-1].start - 1].replace("\\", "\\\\").replace("'", "\\'")
        )
        conditions.append(f"country_group = '{group}'")
    return " AND ".join(conditions) or "true"
