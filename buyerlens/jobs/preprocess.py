"""Cleaning job that builds the sales table from invoice CSV files or a raw table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.dates import STANDARD_FORMAT
from buyerlens.operators import quality
from buyerlens.operators.cleaning import clean_lines
from buyerlens.schemas import RAW_LINES
from buyerlens.sources.files import overwrite, write_parquet
from buyerlens.sources.invoice_csv import CsvContents, read_by_header, read_invoice_csv
from buyerlens.sources.reports import publish
from buyerlens.sources.sales_table import read_sales, write_sales
from buyerlens.sources.tables import read_validated
from buyerlens.sources.workspace import create_local_dataframe

log = logging.getLogger(__name__)


def clean_table(
    spark: SparkSession,
    raw_path: str,
    sales_path: str,
    date_formats: Sequence[str] = (STANDARD_FORMAT,),
) -> DataFrame:
    """Clean a Parquet table of raw lines, and overwrite the sales table with the result."""
    raw_lines = read_validated(spark, raw_path, RAW_LINES)
    write_sales(
        clean_lines(raw_lines, date_formats=date_formats, by_month=True), sales_path
    )
    return read_sales(spark, sales_path)


def load_csv(
    spark: SparkSession, csv_path: str, output: str, by_header: bool
) -> CsvContents:
    """Read CSV files, and overwrite ``quarantine`` and ``report/headers`` in ``output``."""
    contents = (read_by_header if by_header else read_invoice_csv)(spark, csv_path)
    overwrite(contents.quarantine()).parquet(f"{output}/quarantine")
    headers = write_parquet(contents.headers, f"{output}/report/headers")
    if not by_header and (
        n_nonstandard := headers.filter("header_kind <> 'standard'").count()
    ):
        log.warning(
            "%d files lack the standard header but were read by position", n_nonstandard
        )
    return contents


def preprocess_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    date_formats: Sequence[str] = (STANDARD_FORMAT,),
    by_header: bool = False,
) -> DataFrame:
    """Clean a CSV file or directory into the sales table, with a quarantine and a quality report.

    Columns are matched by position, or by each file's header names if ``by_header`` is set.
    Returns the written sales table, and overwrites these directories under ``output``:

    * ``sales``: the cleaned lines, partitioned by month
    * ``quarantine``: lines that could not be parsed as records, with file, line number and reason
    * ``report/headers``: whether each file's header is standard, reordered or missing
    * ``report/columns``: a missing-value profile of each column
    * ``report/row_counts``: line counts per class, and record counts before and after cleaning
    * ``report/preview``: ten cleaned rows
    """
    contents = load_csv(spark, csv_path, output, by_header)
    records = contents.records.select(*RAW_LINES.names)
    write_sales(
        clean_lines(records, date_formats=date_formats, by_month=True),
        f"{output}/sales",
    )
    sales = read_sales(spark, f"{output}/sales")

    column_stats = publish(quality.missing_profile(records), f"{output}/report/columns")
    counts = dict.fromkeys(("header", "blank", "malformed", "mistyped"), 0)
    counts.update(contents.set_aside.groupBy("line_class").count().collect())
    counts.update(before_cleaning=column_stats[0].n_rows, after_cleaning=sales.count())
    row_counts = create_local_dataframe(
        spark, counts.items(), "stage string, n_rows bigint"
    )
    publish(row_counts, f"{output}/report/row_counts")
    publish(quality.preview(sales), f"{output}/report/preview")
    return sales
