"""Jobs that aggregate segment exports into small tables for the dashboard."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from buyerlens.models.projection import density_grid, scatter_sample
from buyerlens.operators.features import FEATURE_KEY
from buyerlens.operators.personas import cluster_personas
from buyerlens.operators.profiles import cluster_sample, cluster_summary, kpi_cards
from buyerlens.schemas import MAP_POINTS, PERSONA_RULES, SCORE_CURVE
from buyerlens.sources.files import is_write_complete, write_parquet
from buyerlens.sources.segment_files import (
    current_version_path,
    read_runs,
    read_segments,
)
from buyerlens.sources.tables import read_validated
from buyerlens.sources.workspace import checkpoint, create_local_dataframe

log = logging.getLogger(__name__)

_OVERVIEW_SCHEMA = (
    "run_date date, prediction int, number_of_customers bigint, share double,"
    " customers_text string, recency_text string, frequency_text string, monetary_text string,"
    " persona string, sample_ids string, n_points bigint, n_cells bigint, peak_points bigint,"
    " best_k int"
)


def summarise_exports(
    spark: SparkSession,
    exports_root: str,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return a cluster summary for the given runs (all runs by default).

    If an export is missing, this raises ``MissingExport`` and leaves ``output`` unchanged.
    """
    return write_parquet(
        cluster_summary(read_runs(spark, exports_root, run_dates), ["run_date"]), output
    )


def build_dashboard(
    spark: SparkSession, segmentation: str, output: str, rules_path: str | None = None
) -> dict[str, DataFrame]:
    """Build one small table per dashboard panel from the segmentation job's output.

    ``segmentation`` is that job's output path, or the directory of a published run. If its export
    is missing, this raises ``MissingExport`` and writes nothing. A missing projection or score
    curve only logs a warning and produces an empty panel. Overwrites these tables under ``output``
    and returns them keyed by name:

    * ``summary``: size, share and means of each cluster
    * ``cards``: the same metrics formatted for display
    * ``sample``: the ten customers with the lowest IDs in each cluster
    * ``personas``: each cluster's persona, assigned by the rules table at ``rules_path``
    * ``map``: a density grid of the customer projection
    * ``scatter``: a sample of the projected points, if they include the feature key columns
    * ``curve``: the silhouette score for each k
    """
    run_path = current_version_path(spark, segmentation) or segmentation
    segments = checkpoint(read_segments(spark, f"{run_path}/segments"))
    rules = create_local_dataframe(spark, [], PERSONA_RULES)
    if rules_path:
        rules = read_validated(spark, rules_path, PERSONA_RULES)
    projected = _read_or_empty(
        spark, f"{run_path}/projection", MAP_POINTS, "customer map"
    )
    curve = _read_or_empty(spark, f"{run_path}/scores", SCORE_CURVE, "score curve")
    panels = {
        "summary": cluster_summary(segments),
        "cards": kpi_cards(segments),
        "sample": cluster_sample(segments),
        "personas": cluster_personas(segments, rules, runs=()),
        "map": density_grid(projected, "prediction"),
        "curve": curve.select(col("k").cast("int"), "silhouette"),
    }
    if set(FEATURE_KEY) <= set(projected.columns):
        panels["scatter"] = scatter_sample(projected, "prediction")
    return {
        name: write_parquet(panel, f"{output}/{name}") for name, panel in panels.items()
    }


def build_overview(
    spark: SparkSession, dashboards: Mapping[date, Mapping[str, DataFrame]]
) -> DataFrame:
    """Summarise the panels from ``build_dashboard`` as one row per run and cluster."""
    empty_df = create_local_dataframe(spark, [], _OVERVIEW_SCHEMA)
    cluster_key = ["run_date", "prediction"]
    if not dashboards:
        return empty_df

    def union_panels(name: str) -> DataFrame:
        dfs = [
            panels[name].withColumn("run_date", lit(run_date))
            for run_date, panels in dashboards.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    ordered_ids = sort_array(
        collect_list(struct("sample_no", "customer_id"))
    ).customer_id
    samples = (
        union_panels("sample")
        .groupBy(cluster_key)
        .agg(array_join(ordered_ids, ",").alias("sample_ids"))
    )
    density_aggs = {"n_points": F.sum, "n_cells": count, "peak_points": F.max}
    density = union_panels("map").groupBy(cluster_key)
    density = density.agg(
        *[agg_fn("n_points").alias(name) for name, agg_fn in density_aggs.items()]
    )
    scores_by_run = (
        union_panels("curve").filter(F.abs("silhouette") < math.inf).groupBy("run_date")
    )
    best_k = scores_by_run.agg(F.min(struct(-col("silhouette"), "k")).k.alias("best_k"))
    return (
        union_panels("summary")
        .join(union_panels("cards"), cluster_key)
        .join(union_panels("personas"), cluster_key)
        .join(samples, cluster_key)
        .join(density, cluster_key, "left")
        .join(best_k, "run_date", "left")
        .select(empty_df.columns)
        .fillna(0, list(density_aggs))
    )


def _read_or_empty(
    spark: SparkSession, path: str, schema: StructType, description: str
) -> DataFrame:
    if is_write_complete(spark, path):
        return spark.read.parquet(path)
    log.warning("There is no %s at %s, so its panel stays empty", description, path)
    return create_local_dataframe(spark, [], schema)
