"""Deduplication of raw invoice lines, with partition size bounded regardless of table size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

# Session config key: the approximate maximum number of lines that one task deduplicates.
LINES_PER_TASK_CONF = "spark.buyerlens.clean.linesPerTask"

_DEFAULT_LINES_PER_TASK = 500_000
_SMALL_LINE_COUNT = 10_000
_SAMPLES_PER_TASK = 100

# Excludes the price: Spark normalises doubles in grouping keys, which would cause a second shuffle.
_SORT_KEY = ("customer_id", "invoice_no", "stock_code", "invoice_date", "quantity")


def deduplicate_with_counts(lines: DataFrame, *leading_keys: str) -> DataFrame:
    """Deduplicate rows on all columns and add each row's occurrence count as ``n_copies``.

    Nearly all lines are distinct, so map-side aggregation would hold a whole input split in memory
    for no benefit. Lines are instead range-partitioned into partitions of bounded size, by
    ``leading_keys`` and then by customer and invoice. The co-located rows compress well and combine
    in downstream aggregations, while a skewed customer or invoice can span as many tasks as needed.
    Only hot keys, which would overload a range partition, are aggregated map-side.

    ``lines`` is scanned several times, so it should come from files or a checkpoint.
    """
    spark, n_lines = lines.sparkSession, lines.count()
    lines_per_task = int(
        spark.conf.get(LINES_PER_TASK_CONF, str(_DEFAULT_LINES_PER_TASK))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_lines / _SMALL_LINE_COUNT)
    )
    n_partitions = max(2, parallelism, ceil(n_lines / lines_per_task))

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*lines.columns).agg(count("*").alias("n_copies"))

    def partition_by_range(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(n_partitions, *leading_keys, *_SORT_KEY)

    hot_keys = _find_hot_keys(lines, lines_per_task) if n_lines > lines_per_task else []
    if not hot_keys:
        return count_occurrences(partition_by_range(lines))
    is_hot = xxhash64(*_SORT_KEY).isin(hot_keys)
    return count_occurrences(partition_by_range(lines.filter(~is_hot))).unionByName(
        count_occurrences(lines.filter(is_hot))
    )


def deduplicate_lines(lines: DataFrame, *leading_keys: str) -> DataFrame:
    """Deduplicate rows like ``deduplicate_with_counts``, without the ``n_copies`` column."""
    return deduplicate_with_counts(lines, *leading_keys).drop("n_copies")


def _find_hot_keys(lines: DataFrame, lines_per_task: int) -> list[int]:
    """Return the hashes of sort keys whose estimated count exceeds half of ``lines_per_task``.

    There are at most about two such keys per task. Sampling only affects where lines are
    aggregated, never the deduplicated result.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / lines_per_task)
    sample = lines.select(*_SORT_KEY).sample(fraction, 0)
    counts = sample.groupBy(xxhash64(*_SORT_KEY).alias("key")).count()
    return [
        row.key
        for row in counts.filter(col("count") > fraction * lines_per_task / 2).collect()
    ]
