"""Assign business personas to clusters and track each customer's persona history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    percent_rank,
    row_number,
    struct,
    try_avg,
    when,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.workspace import collect_at_most

UNASSIGNED = "Unassigned"
MAX_RULES = 1000


def cluster_personas(
    exports: DataFrame, rules: DataFrame, runs: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Score each cluster within its run and assign the persona of the first matching rule.

    A score is the fraction of the run's other clusters whose mean is strictly worse. ``runs``
    lists the columns that identify a run.
    """
    run_window = Window.partitionBy(*runs)
    worst_first = {"recency": desc, "frequency": asc, "monetary": asc}
    ordered_rules = sorted(
        collect_at_most(rules, MAX_RULES, "persona rules"),
        key=lambda rule: rule.rule_order,
    )
    matches = [when(_matches_rule(rule), rule.persona) for rule in ordered_rules]
    return (
        exports.groupBy(*runs, "prediction")
        .agg(count("*").alias("n_rows"), *map(_deterministic_mean, RFM_MEASURES))
        .select(
            *runs,
            "prediction",
            "n_rows",
            *[
                percent_rank()
                .over(run_window.orderBy(direction(name)))
                .alias(f"{name}_score")
                for name, direction in worst_first.items()
            ],
        )
        .withColumn("persona", coalesce(*matches, lit(UNASSIGNED)))
    )


def _deterministic_mean(name: str) -> Column:
    """Compute a mean that is independent of row order, so that equal means tie when ranked."""
    decimal_mean = try_avg(col(name).try_cast("decimal(28,8)")).cast("double")
    return when(F.max(name) < 1e19, decimal_mean).otherwise(avg(name)).alias(name)


def _matches_rule(rule: Row) -> Column:
    condition = lit(True)
    for name in RFM_MEASURES:
        low = rule[f"min_{name}_score"]
        high = rule[f"max_{name}_score"]
        if low is not None:
            condition &= col(f"{name}_score") >= low
        if high is not None:
            condition &= col(f"{name}_score") <= high
    return condition


def customer_personas(exports: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each customer's persona for every run that includes the customer."""
    join_keys = ["run_date", "prediction"]
    assignments = exports.groupBy("customer_id", "run_date").agg(
        F.min("prediction").alias("prediction")
    )
    lookup = cluster_personas(exports, rules).select(*join_keys, "persona")
    return lookup_join(assignments, lookup, join_keys).select(
        "customer_id", "run_date", "persona"
    )


def persona_intervals(personas: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Collapse ``customer_personas`` into intervals of consecutive ``runs`` with the same persona.

    ``last_run`` is the interval's last run. ``valid_to`` is the next run, or null if still open.
    """
    run_array = lit(list(runs)).cast("array<date>")
    # Gaps and islands: run number minus row number is constant within an interval.
    window = Window.partitionBy("customer_id", "persona").orderBy("run_date")
    interval_id = array_position(run_array, col("run_date")) - row_number().over(window)
    return (
        personas.withColumn("stretch", interval_id)
        .groupBy("customer_id", "persona", "stretch")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max("run_date").alias("last_run"),
            count("*").cast("int").alias("n_runs"),
        )
        .withColumn(
            "valid_to",
            get(run_array, array_position(run_array, col("last_run")).cast("int")),
        )
        .drop("stretch")
    )


def interval_changes(
    intervals: DataFrame, personas: DataFrame, run_date: date
) -> DataFrame:
    """Return the intervals extended, closed or opened by the next run's ``customer_personas``."""
    current_run = lit(run_date)
    null_date = lit(None).cast("date")
    joined = intervals.filter(isnull("valid_to")).join(
        personas.select("customer_id", col("persona").alias("new_persona")),
        "customer_id",
        "full",
    )

    def build_interval(*values: Column | str) -> Column:
        fields = (
            "persona string, valid_from date, last_run date, n_runs int, valid_to date"
        )
        return struct(*values).cast(f"struct<{fields}>")

    extended = build_interval(
        "persona", "valid_from", current_run, col("n_runs") + 1, null_date
    )
    closed = build_interval("persona", "valid_from", "last_run", "n_runs", current_run)
    opened = build_interval("new_persona", current_run, current_run, lit(1), null_date)
    changes = when(col("persona") == col("new_persona"), array(extended)).otherwise(
        array(closed, opened)
    )
    return joined.select("customer_id", inline(changes)).filter(isnotnull("persona"))
