"""Segment exports as CSV directories with headers, in a dialect that round-trips any string."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from buyerlens.schemas import SEGMENTS
from buyerlens.sources.files import (
    exists,
    is_write_complete,
    overwrite,
    list_subfolders,
)
from buyerlens.sources.workspace import create_local_dataframe

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable: a single task reads each file, so cap the file size.
ROWS_PER_FILE = 2_000_000

_RUN_PREFIX = "run_date="
_VERSION_PREFIX = "edition-"


class MissingExport(FileNotFoundError):
    """Raised when a requested export has not been written."""


def write_csv(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files, partitioned by the ``folder_per`` columns."""
    writer = overwrite(df).options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*folder_per).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all CSV files under ``path``, failing on a missing path or a malformed row."""
    return _scan(spark, [path], schema).drop("file")


def write_segments(
    labelled_customers: DataFrame, path: str, file_format: str = "csv"
) -> None:
    """Export the ``SEGMENTS`` columns of the labelled customers as ``csv`` or ``parquet``."""
    segments = labelled_customers.select(*SEGMENTS.names)
    if file_format == "csv":
        write_csv(segments, path)
    else:
        overwrite(segments).format(file_format).save(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read all part files of a single run's CSV export."""
    return read_csv(spark, path, SEGMENTS)


def write_runs(exports: DataFrame, root: str) -> None:
    """Export multiple runs, each to its own ``run_date=<date>`` partition."""
    write_csv(
        exports.select(*SEGMENTS.names, "run_date"), root, folder_per=["run_date"]
    )


def run_folder(root: str, run_date: date) -> str:
    """Return the partition directory for ``run_date`` under ``root``."""
    return f"{root}/{_RUN_PREFIX}{run_date}"


def next_version_path(spark: SparkSession, root: str, run_date: date) -> str:
    """Return a run's next unused version path, which supersedes earlier versions once complete."""
    run_dir = run_folder(root, run_date)
    versions = [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in _list_versions(spark, run_dir)
    ]
    return f"{run_dir}/{_VERSION_PREFIX}{max(versions, default=0) + 1:06d}"


def current_version_path(spark: SparkSession, run_dir: str) -> str | None:
    """Return the latest version path whose segment export (written last) is complete, if any."""
    version_paths = [
        f"{run_dir}/{name}" for name in reversed(_list_versions(spark, run_dir))
    ]
    return next(
        (
            path
            for path in version_paths
            if is_write_complete(spark, f"{path}/segments")
        ),
        None,
    )


def read_runs(
    spark: SparkSession, root: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the given runs under ``root`` (all by default), adding a ``run_date`` column.

    A run directory holds CSV files or versions. Runs with only incomplete versions count as missing.
    """
    if run_dates is None:
        names = [
            name
            for name in list_subfolders(spark, root)
            if name.startswith(_RUN_PREFIX)
        ]
        paths = list(
            filter(None, (_find_export_path(spark, f"{root}/{name}") for name in names))
        )
        if not paths:
            raise MissingExport(
                f"no exports under {root}; run the segmentation job first"
            )
    else:
        run_dirs = [run_folder(root, run_date) for run_date in dict.fromkeys(run_dates)]
        paths = [
            _find_export_path(spark, run_dir) or f"{run_dir}/segments"
            for run_dir in run_dirs
        ]
    run_date = regexp_extract("file", f".*/{_RUN_PREFIX}([^/]+)/", 1).cast("date")
    return _scan(spark, paths, SEGMENTS).withColumn("run_date", run_date).drop("file")


def _list_versions(spark: SparkSession, run_dir: str) -> list[str]:
    return [
        name
        for name in list_subfolders(spark, run_dir)
        if name.startswith(_VERSION_PREFIX)
    ]


def _find_export_path(spark: SparkSession, run_dir: str) -> str | None:
    if not _list_versions(spark, run_dir):
        return run_dir
    version_path = current_version_path(spark, run_dir)
    return version_path and f"{version_path}/segments"


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read the CSV files under ``paths``, adding each row's source path as ``file``."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingExport(
            f"no export at {', '.join(missing)}; run the segmentation job first"
        )
    if not paths:
        return create_local_dataframe(spark, [], schema).withColumn(
            "file", lit(None).cast("string")
        )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").schema(
        schema
    )
    df = reader.csv(list(paths)).selectExpr(
        *schema.names, "_metadata.file_path AS file"
    )
    # Exports contain no nulls, so any string read as null was written as an empty string.
    return df.fillna("")
