"""Look up customer segments from the segmentation run exports.

An export has one row per customer and country, possibly in different clusters. The customer's
lowest cluster ID is used, so joining segments never fans out sales rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import collect_at_most

UNLISTED = -1

# More than ten years of daily runs.
MAX_RUNS = 4000


def run_dates(exports: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    rows = collect_at_most(
        exports.select("run_date").distinct(), MAX_RUNS, "segmentation runs"
    )
    return sorted(row.run_date for row in rows)


def latest_run(exports: DataFrame) -> DataFrame:
    """Return the rows of the latest run."""
    return exports.filter(col("run_date") == exports.select(F.max("run_date")).scalar())


def current_segments(exports: DataFrame) -> DataFrame:
    """Return one ``segment`` per customer in the latest run, with string IDs to match sales."""
    return (
        latest_run(exports)
        .groupBy(col("customer_id").cast("string").alias("customer_id"))
        .agg(F.min("prediction").alias("segment"))
    )


def with_segment(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``segment``, or -1 if unmatched, to a table with few rows per customer."""
    return df.join(segments, "customer_id", "left").fillna({"segment": UNLISTED})


def with_segment_balanced(
    df: DataFrame, segments: DataFrame, stored: bool = False
) -> DataFrame:
    """Add ``segment``, or -1 if unmatched, using a skew-tolerant join; see ``lookup_join``."""
    joined = lookup_join(df, segments, ["customer_id"], "left", stored=stored)
    return joined.fillna({"segment": UNLISTED})
