"""Incrementally merge batches of new invoice lines into the sales table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    trunc,
)

from buyerlens.functions.dates import day_of
from buyerlens.operators.cleaning import clean_lines
from buyerlens.operators.joins import unseen
from buyerlens.schemas import RAW_LINES
from buyerlens.sources.files import exists
from buyerlens.sources.sales_table import append_sales, read_sales
from buyerlens.sources.tables import read_validated
from buyerlens.sources.workspace import (
    checkpoint_with_aggregates,
    collect_at_most,
    create_local_dataframe,
)

# Upper bound on the number of distinct months with a four-digit year.
_MAX_MONTHS = 120_000


def split_monthly_batches(feed: DataFrame) -> list[DataFrame]:
    """Split the feed into one batch per calendar month of ``received_at``, oldest first."""
    month_starts = feed.select(trunc(day_of("received_at"), "month")).distinct()
    return [
        feed.filter(
            (col("received_at") >= lit(month_start).cast("timestamp_ntz"))
            & (
                col("received_at")
                < add_months(lit(month_start), 1).cast("timestamp_ntz")
            )
        )
        for (month_start,) in sorted(
            collect_at_most(month_starts, _MAX_MONTHS, "months of deliveries")
        )
    ]


def merge_into_sales(batch: DataFrame, sales_path: str) -> None:
    """Clean raw lines and append those that are not already in the sales table.

    A duplicate falls in the same month as its original, so only the batch's month partitions are
    scanned. Deduplicating against the table itself makes the merge idempotent: a replay or a retry
    after an interruption adds only the missing lines. The table is created if it does not exist.
    Concurrent merges into the same table are not supported.
    """
    sales = clean_lines(batch, by_month=True)
    if exists(batch.sparkSession, sales_path):
        sales, aggregates = checkpoint_with_aggregates(
            sales, months=collect_set("month_year")
        )
        existing_sales = read_sales(batch.sparkSession, sales_path)
        affected_partitions = existing_sales.filter(
            col("month_year").isin(aggregates["months"])
        )
        sales = unseen(sales, affected_partitions, ["line_id"], wide=True)
    append_sales(sales, sales_path)


def merge_delivery(spark: SparkSession, delivery_path: str, sales_path: str) -> None:
    """Merge a Parquet batch of raw lines into the sales table, skipping duplicates."""
    merge_into_sales(read_validated(spark, delivery_path, RAW_LINES), sales_path)


def merge_batches(
    spark: SparkSession, deliveries: Iterable[DataFrame], sales_path: str
) -> DataFrame:
    """Merge the batches in order and return monthly totals with the number of lines added."""

    def merge_all() -> None:
        for batch in deliveries:
            merge_into_sales(batch, sales_path)

    report = track_loads(spark, sales_path, [("n_added", merge_all)])
    return report.select("month_year", "n_lines", "n_added", "n_customers", "revenue")


def track_loads(
    spark: SparkSession,
    sales_path: str,
    loads: Sequence[tuple[str, Callable[[], object]]],
) -> DataFrame:
    """Run named loads in order and return monthly totals read back from the sales table.

    Each month has its line count, customer count and revenue, plus one column per load name with
    the number of lines added by the loads of that name.
    """

    def count_lines_by_month() -> Counter[str]:
        if not exists(spark, sales_path):
            return Counter()
        monthly_counts = read_sales(spark, sales_path).groupBy("month_year").count()
        return Counter(
            dict(collect_at_most(monthly_counts, _MAX_MONTHS, "months of sales"))
        )

    deltas, counts = {name: Counter() for name, _ in loads}, count_lines_by_month()
    for name, load in loads:
        deltas[name].subtract(counts)
        load()
        deltas[name].update(counts := count_lines_by_month())
    deltas_df = create_local_dataframe(
        spark,
        [(month, *(delta[month] for delta in deltas.values())) for month in counts],
        ", ".join(["month_year string", *(f"{name} bigint" for name in deltas)]),
    )
    return (
        read_sales(spark, sales_path)
        .groupBy("month_year")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("total_amount").cast("double").alias("revenue"),
        )
        .join(deltas_df, "month_year")
    )
