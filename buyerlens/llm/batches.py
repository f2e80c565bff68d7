"""Process text as NumPy arrays inside Spark tasks, in batches of a few megabytes.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

# Each batch is copied off-heap several times during transfer to Python. Spark's default of
# 64 MB would use hundreds of megabytes per core.
BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_ragged(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null texts as a ragged byte array, without copying the bytes."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array, without copying the bytes."""
    byte_offsets = (offsets * flat.itemsize).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array using a 64-bit dtype. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if flat.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(flat, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a final end marker."""
    mask = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:-1])
    return mask


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, ending each once it reaches ``n_bytes`` or ``SLICE_ROWS``.

    Texts are never split, so a slice may exceed ``n_bytes``.
    """
    _, offsets = to_utf8_ragged(texts)
    start = 0
    while start < len(texts):
        byte_limit_row = int(np.searchsorted(offsets, offsets[start] + n_bytes))
        stop = min(byte_limit_row, start + SLICE_ROWS, len(texts))
        yield slice(start, stop)
        start = stop


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
    n_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches with about ``n_bytes`` of text in ``column``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch[column], n_bytes)
        )
        yield from func(chunks)
        pa.default_memory_pool().release_unused()

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(apply, schema)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, n_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of about ``n_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, n_bytes)]
        )

    _set_default_batch_limit(SparkSession.active())
    # Mark as nondeterministic, or Spark may evaluate it once for a filter and again for the output.
    return arrow_udf(apply, return_type).asNondeterministic()


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
