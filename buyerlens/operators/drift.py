"""Measure customer feature drift between the first run (the baseline) and each later run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    log,
    size,
    sort_array,
    when,
    zip_with,
)

from buyerlens.operators.ranking import running_totals
from buyerlens.operators.segments import run_dates
from buyerlens.schemas import RFM_MEASURES

_SERIES_KEY = ["run_date", "feature"]


def feature_drift(exports: DataFrame, n_quantiles: int = 10) -> DataFrame:
    """Compute each run's population stability index (PSI) and KS statistic against the baseline.

    Both use the two runs' exact cumulative counts at every distinct value. The Kolmogorov-Smirnov
    (KS) statistic, ``max_gap``, follows directly. The PSI bin edges are the values where the
    baseline's count crosses a quantile.
    """

    def quantile_index(count_expr: str) -> Column:
        return expr(
            f"least(({count_expr}) * {n_quantiles} DIV old_total, {n_quantiles - 1})"
        )

    def collect_edge_counts(count_col: str) -> Column:
        is_edge = quantile_index("old") > quantile_index("old - n_old")
        return sort_array(collect_list(when(is_edge, col(count_col)))).alias(count_col)

    per_series = (
        _cumulative_counts(exports)
        .groupBy(*_SERIES_KEY, "old_total", "new_total")
        .agg(
            expr("max(abs(old / old_total - new / new_total))").alias("max_gap"),
            collect_edge_counts("old"),
            collect_edge_counts("new"),
        )
        .withColumn("n_bins", size("old") + 1)
    )
    terms = zip_with(
        _bin_shares("new"), _bin_shares("old"), lambda p, q: (p - q) * log(p / q)
    )
    psi = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return per_series.select(*_SERIES_KEY, "n_bins", psi.alias("psi"), "max_gap")


def _cumulative_counts(exports: DataFrame) -> DataFrame:
    """Compute cumulative ``old`` (baseline) and ``new`` counts per later run, feature and value."""
    runs = run_dates(exports)
    is_baseline = col("run_date").isin(runs[:1])
    later_runs = lit(runs[1:]).cast("array<date>")
    comparison_runs = when(is_baseline, later_runs).otherwise(array("run_date"))
    counts = (
        exports.unpivot("run_date", list(RFM_MEASURES), "feature", "value")
        .withColumn("is_old", is_baseline)
        .withColumn("run_date", explode(comparison_runs))
        .groupBy(*_SERIES_KEY, "value")
        .agg(count_if("is_old").alias("n_old"), count_if(~col("is_old")).alias("n_new"))
    )
    count_cols = {"old": col("n_old"), "new": col("n_new")}
    return running_totals(counts, ["value"], count_cols, by=_SERIES_KEY)


def _bin_shares(count_col: str) -> Column:
    """Return the proportion of rows in each bin, with add-one smoothing to avoid empty bins."""
    total = col(f"{count_col}_total")
    return zip_with(
        array_prepend(count_col, 0),
        array_append(count_col, total),
        lambda lower, upper: (upper - lower + 1) / (total + col("n_bins")),
    )
