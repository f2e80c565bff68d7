"""Test that results are unchanged when tasks fail after partial output and are retried."""

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark import TaskContext

from buyerlens.llm import queries
from tests.support import assert_same_rows

PYTHON_MAP_QUERIES = (
    queries.lattice_likelihood,
    queries.warc_round_trip,
    queries.packed_sequences,
    queries.main_texts,
    queries.corpus_languages,
    queries.near_duplicate_groups,
)


def test_task_retries_do_not_change_results(spark, data_dirs, monkeypatch, tmp_path):
    def run_queries():
        with ThreadPoolExecutor(len(PYTHON_MAP_QUERIES)) as pool:
            dfs = pool.map(
                lambda query: query(spark, data_dirs["small"]), PYTHON_MAP_QUERIES
            )
            return list(pool.map(lambda df: df.collect(), dfs))

    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            if task_context.attemptNumber():
                yield from func(batches)
                return
            yield from islice(func(batches), 1)
            (tmp_path / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("made-up loss of a task")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    baseline_results = run_queries()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    for actual, expected in zip(run_queries(), baseline_results):
        assert_same_rows(actual, expected)
    assert len(list(tmp_path.iterdir())) >= len(PYTHON_MAP_QUERIES)
