"""Input tables, stored as ``<name>.parquet`` in a data directory and schema-validated on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerlens import schemas

TABLE_SCHEMAS = {
    "invoice_lines": schemas.RAW_LINES,
    "invoice_feed": schemas.FEED,
    "csv_lines": schemas.CSV_LINES,
    "segment_exports": schemas.SEGMENT_EXPORTS,
    "run_map_points": schemas.RUN_MAP_POINTS,
    "run_scores": schemas.RUN_SCORES,
    "saved_mixtures": schemas.MIXTURES,
    "persona_rules": schemas.PERSONA_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_validated(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet table, failing fast if an expected column is missing or has the wrong type."""
    return schemas.require_schema(spark.read.parquet(path), expected_schema, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, validating it against its schema if one is declared."""
    return read_validated(
        spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name, StructType())
    )
