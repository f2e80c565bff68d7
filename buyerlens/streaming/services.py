"""Entry points for running streams and opening live tables by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from buyerlens.plans import inputs
from buyerlens.streaming import ingest, live_tables
from buyerlens.streaming.feed import read_feed

_FEED_ONLY_TABLES = {
    "customers": live_tables.LiveCustomers,
    "daily-revenue": live_tables.DailyRevenue,
    "quality": live_tables.FeedQuality,
}

LIVE_TABLES = (*_FEED_ONLY_TABLES, "segment-revenue", "segments")
STREAMS = ("csv", "sales", *LIVE_TABLES)


def follow(
    spark: SparkSession,
    stream: str,
    folder: str,
    output: str,
    data_dir: str | None = None,
    interval: str | None = None,
) -> None:
    """Run the named stream, updating a table under ``output`` from files arriving in ``folder``.

    The ``csv`` stream reads invoice CSV files; all others read Parquet files of feed messages.
    ``segment-revenue`` and ``segments`` also require the input tables in ``data_dir``. With an
    ``interval`` the query runs indefinitely; otherwise it processes the available files and stops.
    """
    if stream == "csv":
        query = ingest.stream_csv_folder(spark, folder, output, interval)
    elif stream == "sales":
        query = ingest.stream_sales(read_feed(spark, folder), output, interval)
    else:
        table = open_live_table(spark, stream, output, data_dir)
        query = table.follow(read_feed(spark, folder), interval)
    query.awaitTermination()


def open_live_table(
    spark: SparkSession, name: str, output: str, data_dir: str | None = None
) -> live_tables.LiveTable:
    """Open one of ``LIVE_TABLES`` by name, for reading or for streaming updates."""
    if name not in LIVE_TABLES:
        raise ValueError(f"choose one of {list(LIVE_TABLES)}, not {name!r}")
    if name in _FEED_ONLY_TABLES:
        return _FEED_ONLY_TABLES[name](spark, output)
    if data_dir is None:
        raise ValueError(f"{name} needs the folder of input tables")
    if name == "segment-revenue":
        return live_tables.SegmentRevenue(
            spark, output, inputs.segments(spark, data_dir)
        )
    history = inputs.sales_with_duplicates(spark, data_dir)
    return live_tables.LiveSegments(
        spark, output, history, inputs.saved_mixture(spark, data_dir)
    )
