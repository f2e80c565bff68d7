"""Path and write helpers that use the same Hadoop file system as Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def overwrite(frame: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that emits ``_SUCCESS``, regardless of session config."""
    return frame.write.mode("overwrite").options(
        **{
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    )


def write_parquet(
    frame: DataFrame, path: str, folder_per: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as Parquet and return a DataFrame that reads it back."""
    overwrite(frame).partitionBy(*folder_per).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def list_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted immediate subdirectory names, or an empty list if ``directory`` is missing."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
