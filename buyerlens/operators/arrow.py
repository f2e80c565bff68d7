"""Conversions for the NumPy routines that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut a flat column into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def split_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut batches that are sorted by ``keys`` into pieces with a single key each.

    A large group comes as several pieces in a row, so it is never held in memory as a whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in keys:
            changes |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        starts = [0, *(np.flatnonzero(changes) + 1)]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                start, end - start
            )
