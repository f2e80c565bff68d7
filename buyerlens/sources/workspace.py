"""Intermediate results: reliable checkpoints, scratch directories and small local DataFrames.

Results are stored under the shared directory set by ``spark.checkpoint.dir``, so data that
downstream steps depend on survives executor failures.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.session import is_local


class TooManyRows(ValueError):
    """Raised when a table that must be small, such as a model or rule set, exceeds its row limit."""


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="buyerlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit destination."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so it can be reused without recomputation."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_aggregates(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute global aggregates over the checkpointed rows.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session
    unserialisable, which breaks every MLlib model that is fitted afterwards.
    """
    checkpointed = checkpoint(frame)
    [values] = checkpointed.agg(*aggregates.values()).collect()
    return checkpointed, dict(zip(aggregates, values))


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRows`` above ``limit`` instead of truncating."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRows(f"expected at most {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
