"""Segmentation job that clusters the customers in the sales table and profiles each cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerlens.jobs.scoring import save_model
from buyerlens.models.encoding import Encoding
from buyerlens.models.fitting import DEFAULT_SEED
from buyerlens.models.projection import Projection
from buyerlens.models.selection import DEFAULT_KS, sweep
from buyerlens.operators.features import FEATURE_KEY, CountryMode, customer_features
from buyerlens.operators.profiles import PROFILE_MEASURES, cluster_profile
from buyerlens.sources.files import overwrite
from buyerlens.sources.reports import publish
from buyerlens.sources.sales_table import read_sales
from buyerlens.sources.segment_files import read_segments, write_segments


def segment_sales(
    spark: SparkSession,
    sales_path: str,
    output: str,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
    country_mode: CountryMode = "each",
) -> DataFrame:
    """Segment the customers in the sales table, selecting the best cluster count from ``ks``.

    Returns the written export, and overwrites these directories under ``output``:

    * ``scores``: the silhouette score for each k
    * ``model``: the encoding and the selected mixture model, for scoring new customers
    * ``profile``: the means of each cluster
    * ``projection``: each row's first two principal components, with its cluster
    * ``segments``: the CSV export, written last
    """
    features = customer_features(
        read_sales(spark, sales_path), country_mode=country_mode
    )
    return segment_features(features, output, ks, seed)


def segment_features(
    features: DataFrame,
    output: str,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment customers from precomputed features, with the same outputs as ``segment_sales``."""
    spark = features.sparkSession
    encoding = Encoding.fit(features)
    required_cols = (*FEATURE_KEY, "country_group", *PROFILE_MEASURES, "vector")
    result = sweep(
        encoding.encode(features).select(*required_cols), encoding.dims, ks, seed
    )
    publish(result.scores, f"{output}/scores")
    save_model(spark, encoding, result.best.checked().mixture, f"{output}/model")

    labelled = result.best_labels()
    publish(cluster_profile(labelled).orderBy("prediction"), f"{output}/profile")
    projected = Projection.fit(labelled, encoding).project(labelled)
    overwrite(projected.select(*FEATURE_KEY, "x", "y", "prediction")).parquet(
        f"{output}/projection"
    )
    write_segments(labelled, f"{output}/segments")
    return read_segments(spark, f"{output}/segments")
