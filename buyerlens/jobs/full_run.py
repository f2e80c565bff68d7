"""Resumable end-to-end pipeline: cleaning, features, segmentation and summary."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce
from posixpath import dirname

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from buyerlens.jobs.preprocess import clean_table
from buyerlens.jobs.segmentation import segment_features
from buyerlens.operators.features import customer_features
from buyerlens.operators.profiles import cluster_summary
from buyerlens.sources.files import exists, is_write_complete, write_parquet
from buyerlens.sources.sales_table import read_sales
from buyerlens.sources.segment_files import read_segments
from buyerlens.sources.workspace import collect_at_most, create_local_dataframe

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the last directory it writes.
STAGES = {
    "clean": "sales",
    "features": "features",
    "segments": "segmentation/segments",
    "summary": "summary",
}

_STARTED = "started"
_JOURNAL_SCHEMA = "attempt int, event string, source string"
_MAX_JOURNAL_ROWS = 100_000


def run_all(
    spark: SparkSession, raw_path: str, output: str, stop_after: str | None = None
) -> None:
    """Run the incomplete pipeline stages, each reading the previous stage's output.

    A stage is complete once it is recorded in the journal under ``output`` and its output is fully
    written. The journal entry is written last, so a stage with partial output is rerun, along with
    all downstream stages.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {list(STAGES)}")
    journal = _read_journal(spark, output)
    if any(entry.source != raw_path for entry in journal):
        raise ValueError(
            f"{output} belongs to a run on {journal[0].source}; choose another output"
        )
    attempt = max((entry.attempt for entry in journal), default=0) + 1
    completed = get_completed_stages(spark, output)

    def record_event(event: str) -> None:
        entry = create_local_dataframe(
            spark, [(attempt, event, raw_path)], _JOURNAL_SCHEMA
        )
        entry.write.mode("append").parquet(f"{output}/journal")

    sales_path, features_path, segments_path, summary_path = (
        f"{output}/{subdir}" for subdir in STAGES.values()
    )
    stage_runners: dict[str, Callable[[], DataFrame]] = {
        "clean": lambda: clean_table(spark, raw_path, sales_path),
        "features": lambda: write_parquet(
            customer_features(read_sales(spark, sales_path)), features_path
        ),
        "segments": lambda: segment_features(
            spark.read.parquet(features_path), dirname(segments_path)
        ),
        "summary": lambda: write_parquet(
            cluster_summary(read_segments(spark, segments_path)), summary_path
        ),
    }
    record_event(_STARTED)
    for stage in STAGES:
        if stage in completed:
            log.info("Skipping %s, which attempt %d finished", stage, completed[stage])
        else:
            stage_runners[stage]()
            record_event(stage)
        if stage == stop_after:
            return


def get_completed_stages(spark: SparkSession, output: str) -> dict[str, int]:
    """Map completed stages to their attempt, stopping at the first stale or incomplete stage."""
    attempts = {
        entry.event: entry.attempt for entry in sorted(_read_journal(spark, output))
    }
    completed: dict[str, int] = {}
    for stage, subdir in STAGES.items():
        is_current = attempts.get(stage, 0) >= max(completed.values(), default=1)
        if not (is_current and is_write_complete(spark, f"{output}/{subdir}")):
            break
        completed[stage] = attempts[stage]
    return completed


def reconcile(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count and total amount covered by each stage's output in a completed run."""
    attempts = get_completed_stages(spark, output)
    if len(attempts) < len(STAGES):
        raise ValueError(f"the run in {output} has finished only {list(attempts)}")
    sales_path, features_path, segments_path, summary_path = (
        f"{output}/{subdir}" for subdir in STAGES.values()
    )
    stage_outputs = [
        read_sales(spark, sales_path).selectExpr("1L AS n", "total_amount AS amount"),
        spark.read.parquet(features_path).selectExpr("1L AS n", "monetary AS amount"),
        read_segments(spark, segments_path).selectExpr("1L AS n", "monetary AS amount"),
        spark.read.parquet(summary_path).selectExpr(
            "number_of_customers AS n", "number_of_customers * avg_monetary AS amount"
        ),
    ]
    totals = [
        df.agg(
            lit(stage).alias("stage"),
            zeroifnull(F.sum("n")).alias("n_covered"),
            zeroifnull(F.sum("amount")).cast("double").alias("amount"),
            lit(attempt).alias("attempt"),
        )
        for (stage, attempt), df in zip(attempts.items(), stage_outputs)
    ]
    return reduce(DataFrame.unionByName, totals)


def _read_journal(spark: SparkSession, output: str) -> list[Row]:
    if not exists(spark, f"{output}/journal"):
        return []
    entries = spark.read.schema(_JOURNAL_SCHEMA).parquet(f"{output}/journal")
    return collect_at_most(entries, _MAX_JOURNAL_ROWS, "journal entries")
