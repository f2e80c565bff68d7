"""Shared fixtures for the Spark session, test datasets and analysis results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.support import AnalysisResult, analyse, start_session

_MAX_CONCURRENT_ANALYSES = 6


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    if not (sample_root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    sample_dirs = {"small": f"{sample_root}/sf0.001", "medium": f"{sample_root}/sf0.01"}
    return sample_dirs | shops.write_all_datasets(tmp_path_factory.mktemp("shops"))


@pytest.fixture(scope="session")
def results(
    request, spark, data_dirs, tmp_path_factory
) -> dict[tuple[str, str], Future]:
    """Run the analyses the selected tests need, concurrently because small jobs mostly wait."""
    tests = [test for test in request.session.items if "result" in test.fixturenames]
    required_runs = dict.fromkeys(test.callspec.params["result"] for test in tests)
    output_dir = tmp_path_factory.mktemp("outputs")
    with ThreadPoolExecutor(_MAX_CONCURRENT_ANALYSES) as pool:
        return {
            (name, dataset): pool.submit(
                analyse, spark, name, data_dirs[dataset], output_dir / dataset / name
            )
            for name, dataset in required_runs
        }


@pytest.fixture
def result(request, results) -> AnalysisResult:
    """Return the result for the analysis and dataset set by ``support.parametrize_results``."""
    return results[request.param].result()
