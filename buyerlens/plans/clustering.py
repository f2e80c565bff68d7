"""Customer segmentation with newly fitted or saved mixture models, and PCA projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.jobs.scoring import save_model
from buyerlens.models import presets, projection, segmenting
from buyerlens.models.encoding import Encoding
from buyerlens.models.mixture import Mixture, mixtures_from_table, save_mixture
from buyerlens.models.selection import labels_per_k, sweep
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.features import FEATURE_KEY
from buyerlens.operators.segments import with_segment
from buyerlens.plans import inputs
from buyerlens.sources.files import write_parquet
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import scratch_folder


def k_sweep(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Evaluate mixtures of 3 to 8 components, saving all ``labels`` and the best ``model``."""
    output = output or scratch_folder(spark, "sweep")
    encoding, encoded = _encode_features(spark, data_dir)
    result = sweep(encoded.select(*FEATURE_KEY, "vector"), encoding.dims)
    write_parquet(labels_per_k(result.labelled, *FEATURE_KEY), f"{output}/labels")
    save_model(spark, encoding, result.best.mixture, f"{output}/model")
    return result.scores.select("k", "n_rows", "n_occupied", "silhouette", "chosen")


def mixture_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-component mixture, and return customer membership probabilities."""
    features = inputs.features(spark, data_dir)
    encoding, mixture = segmenting.fit_segments(features, inputs.N_SEGMENTS)
    save_model(spark, encoding, mixture, output or scratch_folder(spark, "model"))
    return segmenting.membership(encoding.encode(features), mixture)


def sampled_fit_full_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and fit a mixture on a 20% sample, then score all customers."""
    return segmenting.segment_from_sample(inputs.features(spark, data_dir))


def segments_per_country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country group separately so clusters reflect behaviour rather than country."""
    return segmenting.segment_each_market(inputs.features(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each customer's cluster stability across three random initialisations."""
    return segmenting.segment_stability(
        inputs.features(spark, data_dir), inputs.N_SEGMENTS
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the first two principal components."""
    encoding, encoded = _encode_features(spark, data_dir)
    return projection.Projection.fit(encoded, encoding).loadings(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 2D PCA coordinates and latest exported segment."""
    encoding, encoded = _encode_features(spark, data_dir)
    projected = projection.Projection.fit(encoded, encoding).project(encoded)
    return with_segment(
        projected.select(*FEATURE_KEY, "x", "y"), inputs.segments(spark, data_dir)
    )


def projection_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the PCA projection into a density grid per segment, for plotting at any data volume."""
    return projection.density_grid(pca_projection(spark, data_dir), "segment")


def projection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of each segment's PCA points for a scatter plot."""
    return projection.scatter_sample(pca_projection(spark, data_dir), "segment")


def score_saved_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with the saved mixture, including runner-up segment and uncertainty."""
    return presets.score_customers(*_customers_and_mixture(spark, data_dir)).select(
        "customer_id",
        "prediction",
        "runner_up",
        "confidence",
        "effective_segments",
        "log_density",
    )


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the probability mass shared between saved segments to detect poor separation."""
    return presets.overlap(*_customers_and_mixture(spark, data_dir))


def choose_saved_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved mixtures on current customers and select one by silhouette score."""
    mixtures = mixtures_from_table(read_table(spark, data_dir, "saved_mixtures"))
    return presets.compare_mixtures(inputs.rfm(spark, data_dir), mixtures)


def refine_saved_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the saved mixture on current customers, preserving component IDs, and save it."""
    rfm, mixture = _customers_and_mixture(spark, data_dir)
    fit = presets.refine_mixture(rfm, mixture)
    save_mixture(spark, fit.mixture, output or scratch_folder(spark, "refined-mixture"))
    return presets.describe_fit(rfm, fit)


def kmeans_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers with k-means, initialised from the saved mixture's means."""
    return presets.kmeans_segments(*_customers_and_mixture(spark, data_dir))


def unusual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of customers that are the strongest outliers under the saved mixture."""
    return money_as_double(
        presets.find_outliers(*_customers_and_mixture(spark, data_dir))
    )


def _customers_and_mixture(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Mixture]:
    return inputs.rfm(spark, data_dir), inputs.saved_mixture(spark, data_dir)


def _encode_features(spark: SparkSession, data_dir: str) -> tuple[Encoding, DataFrame]:
    features = inputs.features(spark, data_dir)
    encoding = Encoding.fit(features)
    return encoding, encoding.encode(features)
