"""Invoice line ingestion, validation, cleaning and analysis of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.jobs.preprocess import clean_table
from buyerlens.operators import csv_records, products, quality, returns, timelines
from buyerlens.plans import inputs
from buyerlens.schemas import SALES_COLUMNS
from buyerlens.sources.files import write_parquet
from buyerlens.sources.invoice_csv import write_by_class
from buyerlens.sources.tables import read_table, table_path
from buyerlens.sources.workspace import scratch_folder


def clean_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw invoice lines and write them partitioned by month."""
    output = output or scratch_folder(spark, "sales")
    return clean_table(spark, table_path(data_dir, "invoice_lines"), output).select(
        *SALES_COLUMNS
    )


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest cleaned invoice lines as a preview."""
    return quality.preview(inputs.sales_with_descriptions(spark, data_dir))


def read_sales_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the archived CSV lines into typed records and quarantine invalid lines."""
    lineage_cols = ["file_id", "line_no"]
    classified = csv_records.classify_lines(read_table(spark, data_dir, "csv_lines"))
    lines = write_by_class(classified, scratch_folder(spark, "csv-lines"))
    write_parquet(
        csv_records.bad_lines(lines, lineage_cols),
        output or scratch_folder(spark, "quarantine"),
    )
    return csv_records.good_records(lines, lineage_cols)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and count its valid, blank, malformed and mistyped lines."""
    return csv_records.audit_files(read_table(spark, data_dir, "csv_lines"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to detect drift from the declared schema."""
    return csv_records.infer_types(read_table(spark, data_dir, "csv_lines"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's columns, types, row count and missing values."""
    return quality.missing_profile(inputs.raw_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and customers dropped by each cleaning rule."""
    return quality.cleaning_funnel(inputs.raw_lines(spark, data_dir))


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every raw line dropped during cleaning, with its rejection reason."""
    rejected = quality.rejected_lines(inputs.raw_lines(spark, data_dir))
    return write_parquet(rejected, output or scratch_folder(spark, "rejected"))


def recover_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice dates with all known formats to show what a single format fails to parse."""
    return quality.recover_dates(inputs.raw_lines(spark, data_dir))


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised description per product."""
    return products.product_descriptions(
        inputs.sales_with_descriptions(spark, data_dir)
    )


def rescue_undescribed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales missing only a description, imputed with the product's canonical description."""
    return products.fill_missing_descriptions(inputs.raw_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders, customers and units by month and country."""
    return timelines.monthly_sales(inputs.sales(spark, data_dir))


def monetary_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend, gross and net of cancellations."""
    return returns.net_spend(inputs.raw_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its most likely original purchase."""
    return returns.match_returns(inputs.raw_lines(spark, data_dir))
