"""Train a model once on historical data, then score new customers without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.models.encoding import Encoding
from buyerlens.models.mixture import (
    Mixture,
    load_mixture,
    probabilities,
    save_mixture,
    with_assignment,
)
from buyerlens.models.segmenting import fit_segments
from buyerlens.operators.cleaning import clean_figures
from buyerlens.operators.features import (
    FEATURE_KEY,
    customer_features,
    features_for_feed_customers,
)
from buyerlens.schemas import RAW_LINES
from buyerlens.sources.files import write_parquet
from buyerlens.sources.tables import read_validated


def save_model(
    spark: SparkSession, encoding: Encoding, mixture: Mixture, path: str
) -> None:
    """Save a feature encoding and the mixture model fitted on its vectors."""
    encoding.save(spark, f"{path}/encoding")
    save_mixture(spark, mixture, f"{path}/mixture")


def load_model(spark: SparkSession, path: str) -> tuple[Encoding, Mixture]:
    """Load the encoding and mixture model written by ``save_model``."""
    return Encoding.load(spark, f"{path}/encoding"), load_mixture(
        spark, f"{path}/mixture"
    )


def train(spark: SparkSession, history_path: str, model_path: str, k: int = 5) -> None:
    """Fit the encoding and a mixture of ``k`` components to a table of raw lines, and save both."""
    features = customer_features(
        clean_figures(read_validated(spark, history_path, RAW_LINES))
    )
    save_model(spark, *fit_segments(features, k), model_path)


def score_feed(
    spark: SparkSession, history_path: str, feed_path: str, model_path: str, output: str
) -> DataFrame:
    """Score the feed's customers with a saved model and write the predictions to ``output``."""
    encoding, mixture = load_model(spark, model_path)
    history = read_validated(spark, history_path, RAW_LINES)
    features = features_for_feed_customers(
        history, read_validated(spark, feed_path, RAW_LINES)
    )
    scored = with_assignment(encoding.encode(features), probabilities(mixture))
    predictions = scored.select(
        *FEATURE_KEY, "country_group", "is_new", "prediction", "confidence"
    )
    return write_parquet(predictions, output)
