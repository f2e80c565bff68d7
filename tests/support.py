"""Shared test helpers for running analyses, comparing against SQL and overriding Spark config."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from buyerlens.operators.features import FEATURE_KEY
from buyerlens.plans.catalog import ANALYSES, writes_output
from buyerlens.plans.sql_text import expand_includes
from buyerlens.schemas import RAW_LINES
from buyerlens.session import build_session
from buyerlens.sources.workspace import create_local_dataframe

ALL_DATASETS = ("small", "awkward", "single", "empty")

# Disable AQE coalescing so small tables span many partitions, as large ones do.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,2)": "decimal(18,2)",
}


class InjectedFailure(RuntimeError):
    """Raised by tests to simulate a failure in the middle of a job."""

    @classmethod
    def strike(cls, *_: object) -> None:
        """Raise this exception, ignoring any arguments."""
        raise cls("made-up outage")


def start_session() -> SparkSession:
    """Start a local session in a time zone with daylight saving, which must not affect results.

    Failed tasks are retried, as on a cluster.
    """
    fast_startup_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    return build_session(
        "buyerlens-tests",
        {
            "spark.master": "local[*,2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": fast_startup_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )


@dataclass(frozen=True)
class AnalysisResult:
    """The schema and collected rows of an analysis, with its input and output paths."""

    name: str
    data_dir: str
    output: Path
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    def table(self, *key: str) -> pd.DataFrame:
        """Return a pandas DataFrame, optionally indexed and sorted by a unique ``key``."""
        pdf = pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])
        return (
            pdf.set_index(list(key), verify_integrity=True).sort_index() if key else pdf
        )

    def sql(self, query: str) -> pd.DataFrame:
        """Run a query on the input dataset. ``${name}`` expands to a library SQL statement."""
        return run_sql(self.data_dir, expand_includes(query)).df()

    def vectors(self, source: str = "scaled_features") -> pd.DataFrame:
        """Compute the dataset's feature vectors by customer and country, without Spark."""
        features = self.sql(f"FROM ${{{source}}}")
        return features.pivot(
            index=list(FEATURE_KEY), columns="slot", values="scaled_value"
        )


def analyse(
    spark: SparkSession, name: str, data_dir: str, output: Path
) -> AnalysisResult:
    """Run the named analysis and collect its result."""
    output_kwargs = {"output": str(output)} if writes_output(name) else {}
    df = ANALYSES[name](spark, data_dir, **output_kwargs)
    return AnalysisResult(name, data_dir, output, df.dtypes, df.collect())


def parametrize_results(
    names: str | Iterable[str], *datasets: str
) -> pytest.MarkDecorator:
    """Parametrize the ``result`` fixture over each combination of analysis name and dataset."""
    cases = product([names] if isinstance(names, str) else names, datasets)
    return pytest.mark.parametrize("result", list(cases), indirect=True, ids="-".join)


def create_raw_lines_df(spark: SparkSession, lines: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of raw invoice lines."""
    return create_local_dataframe(spark, lines, RAW_LINES)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a query with in-process DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql)


def assert_matches_sql(
    found: DataFrame | AnalysisResult, data_dir: str, sql: str
) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    spark_types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert found.dtypes == expected_dtypes, (found.dtypes, expected_dtypes)
    rows = found.rows if isinstance(found, AnalysisResult) else found.collect()
    assert_same_rows(rows, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within tolerance, all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config inside a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
