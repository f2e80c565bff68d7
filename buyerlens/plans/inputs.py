"""Source and derived tables shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.models.mixture import Mixture, load_mixture
from buyerlens.operators.cleaning import clean_figures, clean_lines, valid_lines
from buyerlens.operators.customers import customer_rfm
from buyerlens.operators.features import customer_features
from buyerlens.operators.segments import current_segments
from buyerlens.sources.tables import read_table, table_path

# Default number of segments for analyses that do not select their own.
N_SEGMENTS = 5


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports of previous segmentation runs."""
    return read_table(spark, data_dir, "segment_exports")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed of raw invoice lines received after the historical data."""
    return read_table(spark, data_dir, "invoice_feed")


def persona_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ordered rules that assign personas to clusters."""
    return read_table(spark, data_dir, "persona_rules")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales history without descriptions, which few analyses need."""
    return clean_figures(raw_lines(spark, data_dir))


def sales_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales history with all columns."""
    return clean_lines(raw_lines(spark, data_dir))


def sales_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales without the deduplication shuffle, for distinct-value analyses only."""
    return valid_lines(raw_lines(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase totals and recency per customer."""
    return customer_rfm(sales(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, with one row per customer and country."""
    return customer_features(sales(spark, data_dir))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment from the latest export."""
    return current_segments(exports(spark, data_dir))


def saved_mixture(spark: SparkSession, data_dir: str) -> Mixture:
    """Load the saved mixture with the default number of segments."""
    return load_mixture(spark, table_path(data_dir, "saved_mixtures"), N_SEGMENTS)
