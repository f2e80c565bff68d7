"""Cache vectors on the executors as matrix blocks for iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from buyerlens.operators.arrow import to_matrix

# (key, array) pairs that are reduced by key across blocks.
Statistics = Iterable[tuple[int, np.ndarray]]
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ROWS_PER_BLOCK = 1024
_MIN_ROWS_PER_TASK = 2048
_MAX_ROWS_PER_TASK = 500_000
_MAX_TASKS_FETCHED = 32
_BLOCKS_SCHEMA = "group int, dims int, points binary"
_TOTALS_SCHEMA = "key int, total binary"


@dataclass(frozen=True)
class PointBlocks:
    """Cached point matrices of bounded size, distributed evenly over ``n_tasks`` partitions."""

    blocks: DataFrame
    n_tasks: int

    def total(
        self,
        summarise: Callable[[int, np.ndarray], Statistics],
        combine: Combiner = np.add,
    ) -> dict[int, np.ndarray]:
        """Apply ``summarise(group, points)`` to each block and reduce the flattened arrays by key.

        Runs in a single pass, with each task aggregating its own blocks. With many tasks, a second
        aggregation stage means the driver collects only about ``sqrt(n_tasks)`` partial results.
        ``combine`` may be any associative and commutative operation.
        """

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                partial
                for row in _rows(batches)
                for partial in summarise(*_unpack_block(row))
            )
            yield _reduce_to_batch(partials, combine)

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _reduce_to_batch(_deserialise_statistics(_rows(batches)), combine)

        totals = self.blocks.mapInArrow(aggregate_blocks, _TOTALS_SCHEMA)
        if self.n_tasks > _MAX_TASKS_FETCHED:
            totals = totals.repartition(math.isqrt(self.n_tasks)).mapInArrow(
                merge_partials, _TOTALS_SCHEMA
            )
        return _reduce_by_key(_deserialise_statistics(totals.collect()), combine)


@contextmanager
def point_blocks(
    points: DataFrame, n_tasks: int | None = None
) -> Iterator[PointBlocks]:
    """Cache ``points`` (an integer ``group`` and a ``vector``) as blocks, and unpersist on exit.

    Rows are repartitioned round-robin rather than by group, so a dominant group causes no skew.
    Lost blocks are recomputed from ``points``.
    """
    n_tasks = n_tasks or _task_count(points)
    blocks = (
        points.select("group", "vector")
        .repartition(n_tasks)
        .mapInArrow(_pack_blocks, _BLOCKS_SCHEMA)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        yield PointBlocks(blocks, n_tasks)
    finally:
        blocks.unpersist()


def _task_count(points: DataFrame) -> int:
    """Choose a task count: one per core given enough rows, or more if tasks would be too large."""
    n_rows = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, n_rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"group": pa.int32(), "dims": pa.int32(), "points": pa.binary()})
    for batch in batches:
        groups = batch["group"].to_numpy()
        matrix = to_matrix(batch["vector"])
        for group in np.unique(groups):
            points = matrix[groups == group]
            rows = [
                {"group": group, "dims": block.shape[1], "points": block.tobytes()}
                for block in np.array_split(
                    points, math.ceil(len(points) / _ROWS_PER_BLOCK)
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _unpack_block(row: dict) -> tuple[int, np.ndarray]:
    return row["group"], np.frombuffer(row["points"]).reshape(-1, row["dims"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _deserialise_statistics(rows: Iterable) -> Statistics:
    return ((row["key"], np.frombuffer(row["total"])) for row in rows)


def _reduce_by_key(statistics: Statistics, combine: Combiner) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, partial in statistics:
        totals[key] = combine(totals[key], partial) if key in totals else partial
    return totals


def _reduce_to_batch(statistics: Statistics, combine: Combiner) -> pa.RecordBatch:
    totals = _reduce_by_key(statistics, combine)
    rows = [{"key": key, "total": total.tobytes()} for key, total in totals.items()]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"key": pa.int32(), "total": pa.binary()})
    )
