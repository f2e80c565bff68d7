"""Publish segmentation runs for the dashboard, partitioned by run date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.functions.dates import day_of
from buyerlens.jobs.segmentation import segment_sales
from buyerlens.models.fitting import DEFAULT_SEED
from buyerlens.models.selection import DEFAULT_KS
from buyerlens.operators.features import CountryMode
from buyerlens.operators.personas import cluster_personas
from buyerlens.operators.profiles import cluster_summary
from buyerlens.operators.runs import cluster_migration
from buyerlens.schemas import PERSONA_RULES
from buyerlens.sources.files import write_parquet
from buyerlens.sources.sales_table import read_sales
from buyerlens.sources.segment_files import next_version_path, read_runs
from buyerlens.sources.tables import read_validated, table_path

log = logging.getLogger(__name__)


def publish_run(
    spark: SparkSession,
    sales_path: str,
    exports_root: str,
    run_date: date | None = None,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
    country_mode: CountryMode = "each",
) -> date | None:
    """Segment the sales table and publish the run under a date (the latest sale date by default).

    The segmentation output is written to ``<exports_root>/run_date=<date>/edition-<n>``. Readers
    use the latest version with a complete export, so republishing a date replaces that run
    atomically, and an interrupted attempt does not affect readers. Returns the run date, or
    ``None`` without publishing if there are no sales.
    """
    [[latest_sale_date]] = (
        read_sales(spark, sales_path).agg(F.max(day_of("invoice_date"))).collect()
    )
    if latest_sale_date is None:
        log.warning("%s holds no sales, so no run is published", sales_path)
        return None
    run_date = run_date or latest_sale_date
    version_path = next_version_path(spark, exports_root, run_date)
    segment_sales(spark, sales_path, version_path, ks, seed, country_mode)
    return run_date


def report_runs(
    spark: SparkSession,
    exports_root: str,
    rules_path: str,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> dict[str, DataFrame]:
    """Compare the given published runs (all runs by default) using only their exports.

    Overwrites these tables under ``output`` and returns them keyed by name:

    * ``segment_exports.parquet``: all rows, in the schema that the named analyses expect
    * ``summary.parquet``: size, share and means of each cluster
    * ``personas.parquet``: each cluster's persona
    * ``migration.parquet``: customer migration between the clusters of consecutive runs
    """
    rules = read_validated(spark, rules_path, PERSONA_RULES)
    published_runs = read_runs(spark, exports_root, run_dates)
    exports = write_parquet(
        published_runs.withColumn("customer_id", col("customer_id").cast("bigint")),
        table_path(output, "segment_exports"),
    )
    reports = {
        "summary": cluster_summary(exports, ["run_date"]),
        "personas": cluster_personas(exports, rules),
        "migration": cluster_migration(exports),
    }
    saved_reports = {
        name: write_parquet(report, table_path(output, name))
        for name, report in reports.items()
    }
    return {"segment_exports": exports, **saved_reports}
