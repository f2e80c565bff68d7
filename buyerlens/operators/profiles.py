"""Summary statistics and member lists for the clusters of a segmentation.

The input is any table with a ``prediction`` column: a run's export or newly labelled features.
``runs`` lists the columns that identify a run when the table contains several segmentations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    format_number,
    grouping,
    try_divide,
    when,
)

from buyerlens.functions.display import (
    cluster_label,
    format_dollars,
    rounded_mean,
    format_with_unit,
)
from buyerlens.functions.vectors import sample_deviation
from buyerlens.operators.columns import share_within, total_within
from buyerlens.operators.features import NUMERIC_FEATURES
from buyerlens.operators.ranking import top_per_group, with_rank
from buyerlens.operators.value import customer_id_order
from buyerlens.schemas import RFM_MEASURES

PROFILE_MEASURES = (*RFM_MEASURES, "tenure", "avg_order_value")


def cluster_summary(labelled: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's label, size, share and mean recency, frequency and spend."""
    means = _means(RFM_MEASURES)
    size = "number_of_customers"
    clusters = labelled.groupBy(*runs, "prediction").agg(
        count("*").alias(size), *means.values()
    )
    total = total_within(size, runs) if runs else labelled.select(count("*")).scalar()
    return clusters.select(
        *runs,
        "prediction",
        cluster_label(col("prediction")).alias("cluster_label"),
        size,
        (col(size) / total).alias("share"),
        *means,
    )


def cluster_profile(features: DataFrame, cluster_col: str = "prediction") -> DataFrame:
    """Return each cluster's row count, customer count and means of the five profile measures."""
    return features.groupBy(cluster_col).agg(
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        *_means(PROFILE_MEASURES).values(),
    )


def feature_contrast(features: DataFrame, cluster_col: str = "prediction") -> DataFrame:
    """Compare each cluster's mean with the overall mean for every model feature.

    ``contrast`` is the difference divided by the overall standard deviation, or null for a constant
    feature. Overall and per-cluster statistics are computed in a single pass.
    """
    long_df = features.unpivot(cluster_col, list(NUMERIC_FEATURES), "feature", "value")
    means = long_df.groupingSets(
        [("feature", cluster_col), ("feature",)], "feature", cluster_col
    ).agg(
        avg("value").alias("mean"),
        sample_deviation("value").alias("deviation"),
        (grouping(cluster_col) == 1).alias("is_total"),
    )

    def overall_stat(name: str) -> Column:
        return F.max(when(col("is_total"), col(name))).over(
            Window.partitionBy("feature")
        )

    contrast = try_divide(col("mean") - overall_stat("mean"), overall_stat("deviation"))
    return (
        means.withColumns({"overall_mean": overall_stat("mean"), "contrast": contrast})
        .filter(~col("is_total"))
        .select(cluster_col, "feature", "mean", "overall_mean", "contrast")
    )


def kpi_cards(labelled: DataFrame) -> DataFrame:
    """Return per-cluster KPIs for one run, formatted as dashboard display strings."""
    totals = labelled.groupBy("prediction").agg(
        count("*").alias("n_rows"),
        *[F.sum(col(name).cast("decimal(28,2)")).alias(name) for name in RFM_MEASURES],
    )

    def mean(name: str, decimals: int) -> Column:
        return rounded_mean(col(name), col("n_rows"), decimals)

    return totals.select(
        "prediction",
        cluster_label(col("prediction")).alias("cluster_label"),
        format_number("n_rows", 0).alias("customers_text"),
        format_with_unit(mean("recency", 1), "days").alias("recency_text"),
        format_with_unit(mean("frequency", 2), "purchases").alias("frequency_text"),
        format_dollars(mean("monetary", 2)).alias("monetary_text"),
    )


def cluster_members(labelled: DataFrame, cluster_id: int) -> DataFrame:
    """Filter to one cluster, for use with ``kpi_cards`` or ``cluster_sample``."""
    return labelled.filter(col("prediction") == cluster_id)


def cluster_sample(
    labelled: DataFrame, runs: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return a deterministic sample: the first ``n`` rows of each cluster by customer ID."""
    cluster_keys = [*runs, "prediction"]
    order_by = [*customer_id_order(), "country_group"]
    sample = top_per_group(labelled, cluster_keys, order_by, n, "sample_no")
    return sample.select(
        *cluster_keys, "sample_no", "customer_id", *RFM_MEASURES, "country_group"
    )


def member_lists(labelled: DataFrame) -> DataFrame:
    """Return each cluster's members for one run, deduplicated by customer and ranked by spend."""
    member_keys = ["prediction", "customer_id"]
    members = top_per_group(labelled, member_keys, ["country_group"], 1).select(
        *member_keys, "country_group", *RFM_MEASURES
    )
    spend_order = [desc("monetary"), "customer_id"]
    ranked = with_rank(members, spend_order, "spend_rank", by=["prediction"])
    return ranked.select(*members.columns, "spend_rank")


def country_mix(labelled: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's country group distribution; a lift of 1 matches the run-wide share."""
    group_keys = [*runs, "country_group"]
    share_of_cluster = share_within("n_rows", [*runs, "prediction"])
    share_of_run = total_within("n_rows", group_keys) / total_within("n_rows", runs)
    return (
        labelled.groupBy(*runs, "prediction", "country_group")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "share_of_cluster": share_of_cluster,
                "share_of_group": share_within("n_rows", group_keys),
                "lift": share_of_cluster / share_of_run,
            }
        )
    )


def _means(measures: Sequence[str]) -> dict[str, Column]:
    aliases = {measure: "avg_" + measure.removeprefix("avg_") for measure in measures}
    return {name: avg(measure).alias(name) for measure, name in aliases.items()}
