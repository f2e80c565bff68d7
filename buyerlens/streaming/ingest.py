"""Streaming ingestion that appends incoming lines to a table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from buyerlens.jobs.deliveries import merge_into_sales
from buyerlens.schemas import RAW_LINES
from buyerlens.sources.files import exists, overwrite
from buyerlens.sources.invoice_csv import parse_text_lines, read_text_lines
from buyerlens.sources.workspace import create_local_dataframe, scratch_folder
from buyerlens.streaming.feed import start


def stream_sales(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean the feed and merge it into ``<output>/sales``, which other jobs may also write to.

    Each micro-batch is merged like a batch delivery. Lines are deduplicated against the table
    itself, regardless of source, so the query is stateless and replaying a batch is idempotent.
    """
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, _: merge_into_sales(batch_df, f"{output}/sales")
    )
    return start(feed.sparkSession, writer, output, interval)


def stream_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Ingest each CSV file that arrives under ``folder`` exactly once.

    Valid records go to ``<output>/landing``, typed but not cleaned, and malformed lines to
    ``<output>/quarantine``. Each micro-batch overwrites its own partition in both, so retrying
    after a failure creates no duplicates.
    """
    scratch_dir = scratch_folder(spark, "csv-lines")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        contents = parse_text_lines(lines, scratch_dir)
        overwrite(contents.quarantine()).parquet(
            f"{output}/quarantine/batch={batch_id}"
        )
        overwrite(contents.records).parquet(f"{output}/landing/batch={batch_id}")

    lines = read_text_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )
    return start(spark, lines.writeStream.foreachBatch(process_batch), output, interval)


def read_landing(spark: SparkSession, output: str) -> DataFrame:
    """Read the records ingested by ``stream_csv_folder``, with their source file and batch ID."""
    schema = f"source_file string, {RAW_LINES.toDDL()}, batch bigint"
    if not exists(spark, f"{output}/landing"):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{output}/landing")


def file_totals(
    landing: DataFrame, file_col: Column | str = "source_file"
) -> DataFrame:
    """Count records, distinct customers and net units per file, to reconcile with source totals."""
    return landing.groupBy(file_col).agg(
        count("*").alias("n_records"),
        count_distinct("customer_id").alias("n_customers"),
        zeroifnull(F.sum("quantity")).alias("net_units"),
    )
