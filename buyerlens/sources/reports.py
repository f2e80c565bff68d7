"""Small human-readable reports, written alongside a job's output and logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from buyerlens.sources.files import overwrite
from buyerlens.sources.workspace import collect_at_most, create_local_dataframe

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 10_000


def publish(report: DataFrame, path: str) -> list[Row]:
    """Compute ``report`` once, overwrite ``path`` with it as Parquet, log and return its rows."""
    rows = collect_at_most(report, MAX_REPORT_ROWS, "rows in a report")
    overwrite(create_local_dataframe(report.sparkSession, rows, report.schema)).parquet(
        path
    )
    log.info("%s:%s", path, "".join(f"\n  {row.asDict()}" for row in rows))
    return rows
