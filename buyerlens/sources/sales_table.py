"""The cleaned sales table, stored as Parquet and partitioned by month.

Writes do not repartition, so each task emits one file per month. ``clean_lines`` with ``by_month``
yields few files and keeps each invoice in one file, so readers can pre-aggregate before a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from buyerlens.schemas import SALES, STORED_SALES
from buyerlens.sources.files import overwrite


def write_sales(sales: DataFrame, path: str) -> None:
    """Overwrite the table with ``sales``."""
    _save(overwrite(sales.select(*STORED_SALES.names)), path)


def append_sales(sales: DataFrame, path: str) -> None:
    """Append ``sales`` to its month partitions without modifying existing files."""
    _save(sales.select(*STORED_SALES.names).write.mode("append"), path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales table. Filtering on ``month_year`` enables partition pruning."""
    return spark.read.schema(STORED_SALES).parquet(path).select(*STORED_SALES.names)


def read_external_sales(
    spark: SparkSession, path: str, names: Mapping[str, str]
) -> DataFrame:
    """Read externally cleaned sales. ``names`` maps ``SALES`` columns to source column names."""
    return spark.read.parquet(path).select(
        *[
            col(names.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in SALES
        ]
    )


def _save(writer: DataFrameWriter, path: str) -> None:
    writer.partitionBy("month_year").parquet(path, compression="zstd")
