"""Compare segmentation runs. Cluster IDs are not stable across runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from buyerlens.operators.columns import share_within, total_within
from buyerlens.operators.segments import UNLISTED, run_dates
from buyerlens.sources.workspace import collect_at_most, create_local_dataframe

MAX_OVERLAPS = 1_000_000

# A cluster is identified by its run date and its ID within that run.
Cluster = tuple[date, int]


def cluster_migration(exports: DataFrame) -> DataFrame:
    """Count customer transitions between clusters of consecutive runs; -1 means not in the run."""
    counts = _transition_counts(exports, run_dates(exports))
    return counts.withColumn(
        "share", share_within("n_customers", ["from_run", "from_cluster"])
    )


def with_previous_cluster(exports: DataFrame) -> DataFrame:
    """Add ``previous_prediction``, the customer's cluster in the previous run, or -1 if none."""
    previous_clusters = _transitions(exports, run_dates(exports)).selectExpr(
        "to_run AS run_date", "customer_id", "from_cluster AS previous_prediction"
    )
    joined = exports.join(previous_clusters, ["run_date", "customer_id"], "left")
    return joined.fillna({"previous_prediction": UNLISTED})


def agreement(exports: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index and purity of each pair of runs over shared customers."""
    expected = "double(in_first) * in_second / in_all"
    adjusted_rand = (
        when(col("n_shared") < 2, None)
        .when(expr("in_both = in_first AND in_both = in_second"), 1.0)
        .otherwise(
            expr(f"(in_both - {expected}) / ((in_first + in_second) / 2D - {expected})")
        )
    )
    return _count_coclustered_pairs(_overlaps(exports, run_dates(exports))).select(
        col("from_run").alias("run_a"),
        col("to_run").alias("run_b"),
        "n_shared",
        adjusted_rand.alias("adjusted_rand"),
        try_divide("n_pure", "n_shared").alias("purity"),
    )


def align_labels(exports: DataFrame) -> DataFrame:
    """Match each run's clusters to those of the previous run and trace them to their origin.

    Spark aggregates customers to one count per pair of clusters. Only those counts are collected
    to the driver for matching.
    """
    cluster_ids = exports.select("run_date", "prediction").distinct()
    clusters = sorted(
        map(tuple, collect_at_most(cluster_ids, MAX_OVERLAPS, "clusters"))
    )
    overlaps = _transition_counts(exports, sorted({run for run, _ in clusters})).filter(
        _in_both_runs()
    )
    matches = _match_greedily(
        collect_at_most(overlaps, MAX_OVERLAPS, "pairs of clusters")
    )

    origins, rows = {}, []
    for cluster in clusters:
        previous, n_shared = matches.get(cluster, (None, 0))
        origins[cluster] = origins[previous] if previous else cluster
        rows.append(
            (*cluster, previous[1] if previous else None, n_shared, *origins[cluster])
        )
    return create_local_dataframe(
        exports.sparkSession,
        rows,
        "run_date date, prediction int, previous_prediction int, n_shared bigint,"
        " origin_run date, origin_prediction int",
    )


def _match_greedily(overlaps: Iterable[Row]) -> dict[Cluster, tuple[Cluster, int]]:
    """Map clusters to their predecessor and overlap size, matching the largest overlaps first."""
    matches, matched_previous = {}, set()
    for row in sorted(
        overlaps, key=lambda r: (-r.n_customers, r.from_cluster, r.to_cluster)
    ):
        previous = (row.from_run, row.from_cluster)
        current = (row.to_run, row.to_cluster)
        if previous not in matched_previous and current not in matches:
            matched_previous.add(previous)
            matches[current] = (previous, row.n_customers)
    return matches


def _in_both_runs() -> Column:
    return (col("from_cluster") != UNLISTED) & (col("to_cluster") != UNLISTED)


def _transitions(exports: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Return one row per pair of consecutive ``runs`` and customer present in either run.

    Each export row starts one transition and ends another, so the cost per row is independent of
    the number of runs.
    """
    run_array = lit(list(runs)).cast("array<date>")
    step = col("step")
    run_index = (array_position(run_array, col("run_date")) - 1).cast("int")

    def endpoint_cluster(closing: int) -> Column:
        prediction = when(col("closing") == closing, col("prediction"))
        return coalesce(F.min(prediction), lit(UNLISTED))

    return (
        exports.select(
            "*", posexplode(array(run_index, run_index - 1)).alias("closing", "step")
        )
        .filter(step.between(0, len(runs) - 2))
        .groupBy("customer_id", "step")
        .agg(
            get(run_array, step).alias("from_run"),
            get(run_array, step + 1).alias("to_run"),
            endpoint_cluster(closing=0).alias("from_cluster"),
            endpoint_cluster(closing=1).alias("to_cluster"),
        )
    )


def _transition_counts(exports: DataFrame, runs: Sequence[date]) -> DataFrame:
    grouped = _transitions(exports, runs).groupBy(
        "from_run", "to_run", "from_cluster", "to_cluster"
    )
    return grouped.agg(count("*").alias("n_customers"))


def _overlaps(exports: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Build a contingency table of customers per cluster pair for each pair of ``runs``.

    A single shuffle builds each customer's path, the sequence of cluster assignments across runs.
    Customers are then counted per path, so only distinct paths are exploded.
    """
    run_array = lit(list(runs)).cast("array<date>")
    assignments = [
        coalesce(F.min(when(col("run_date") == run, col("prediction"))), lit(UNLISTED))
        for run in runs
    ]
    later_assignments = F.slice("path", col("step") + 2, len(runs))
    return (
        exports.groupBy("customer_id")
        .agg(array(*assignments).cast("array<int>").alias("path"))
        .groupBy("path")
        .agg(count("*").alias("n_customers"))
        .select("*", posexplode("path").alias("step", "from_cluster"))
        .select("*", posexplode(later_assignments).alias("skipped", "to_cluster"))
        .groupBy(
            run_array[col("step")].alias("from_run"),
            run_array[col("step") + col("skipped") + 1].alias("to_run"),
            "from_cluster",
            "to_cluster",
        )
        .agg(F.sum("n_customers").alias("n_customers"))
    )


def _count_coclustered_pairs(overlaps: DataFrame) -> DataFrame:
    """For each pair of runs, count shared-customer pairs co-clustered in each run and in both.

    Counts are derived from the overlap sizes without enumerating pairs. ``n_pure`` counts the
    customers in the largest overlap of each cluster of the later run.
    """

    def count_pairs(count_col: str, size_col: str) -> Column:
        return col(count_col).cast("decimal(19,0)") * (col(size_col) - 1).cast(
            "decimal(18,0)"
        )

    run_keys = ["from_run", "to_run"]
    return (
        overlaps.withColumn("n", when(_in_both_runs(), col("n_customers")).otherwise(0))
        .withColumn("n_from", total_within("n", [*run_keys, "from_cluster"]))
        .groupBy(*run_keys, "to_cluster")
        .agg(
            F.sum("n").alias("n_to"),
            F.max("n").alias("n_pure"),
            F.sum(count_pairs("n", size_col="n")).alias("in_both"),
            F.sum(count_pairs("n", size_col="n_from")).alias("in_first"),
        )
        .groupBy(*run_keys)
        .agg(
            F.sum("n_to").alias("n_shared"),
            *[F.sum(name).alias(name) for name in ("n_pure", "in_both", "in_first")],
            F.sum(count_pairs("n_to", size_col="n_to")).alias("in_second"),
        )
        .withColumn("in_all", count_pairs("n_shared", size_col="n_shared"))
    )
