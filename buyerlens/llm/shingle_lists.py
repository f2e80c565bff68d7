"""Build an inverted index of shingles with one pass over the texts and one large shuffle.

A shingle found in only one document cannot produce a match, so it is only counted. Shingles that
occur in exactly the same documents are merged into one posting list with a ``weight``. A shared
passage therefore takes one entry rather than hundreds, and overlap counts stay exact.

Each task pre-aggregates a chunk of texts and emits each distinct shingle once, with the ``group``
of documents in the chunk that contain it. Even a very frequent shingle shuffles only one entry per
chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.llm.batches import (
    run_boundary_mask,
    map_texts,
    concat_ranges,
    row_indices,
)
from buyerlens.llm.columns import row_key, sanitise_text
from buyerlens.llm.words import Words, mix64
from buyerlens.operators.arrow import split_by_key, to_lists
from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint

_TEXT_BYTES_PER_BUCKET = 4 << 20
_MEMBERSHIPS_PER_BATCH = 1 << 19

# A group id bit-packs the partition id, the chunk index, and the group's index within the chunk.
_CHUNK_BITS, _PLACE_BITS = 16, 24

_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("place", "<u4"), ("n_documents", "<u2")])

# Documents, packed entries and posting lists share a schema, since each pass emits two of them.
_ROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "key": pa.string(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "least_shingle": pa.int64(),
        "groups": pa.list_(pa.int64()),
        "entries": pa.binary(),
        "list": pa.int64(),
        "length": pa.int64(),
        "weight": pa.int64(),
    }
)


def build_inverted_index(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return two checkpointed DataFrames: the document rows and each group's posting lists.

    A document row has ``doc_id``, ``key``, and the ``digest``, ``size`` and ``least_shingle`` of
    its shingle set. At least one row per digest also has the ``groups`` it belongs to. A posting
    row has ``group``, ``list``, the list's ``length``, and ``weight``, which may be split into
    partial counts across several rows.
    """
    [[n_bytes]] = documents.agg(
        F.sum(octet_length(col(text_column).cast("string")))
    ).collect()
    n_partitions = shuffle_partitions(documents.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil((n_bytes or 0) / _TEXT_BYTES_PER_BUCKET / n_partitions)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_chunk_id = TaskContext.get().partitionId() << _CHUNK_BITS
        for chunk_id, batch in enumerate(batches, base_chunk_id):
            yield from _index_chunk(
                batch, chunk_id << _PLACE_BITS, shingle_words, n_buckets
            )

    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        row_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    # Sort so that a retried task produces the same chunks as the original attempt.
    index_df = checkpoint(
        map_texts(
            texts.sortWithinPartitions("key"),
            index_partition,
            from_arrow_schema(_ROW_SCHEMA),
        )
        .repartitionById(n_partitions, col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(_build_posting_lists, from_arrow_schema(_ROW_SCHEMA))
    )
    doc_rows = index_df.where(col("key").isNotNull())
    postings = index_df.where(col("key").isNull()).select(
        "group", "list", "length", "weight"
    )
    return (
        doc_rows.select("doc_id", "key", "digest", "size", "least_shingle", "groups"),
        postings,
    )


def _to_record_batch(**columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _ROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_ROW_SCHEMA)


def _index_chunk(
    chunk: pa.RecordBatch, base_group_id: int, shingle_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's document rows, followed by its shingle entries packed by bucket."""
    shingles, offsets = Words.of(chunk["text"]).distinct_ngrams(shingle_words)
    sizes, n_rows = np.diff(offsets), len(chunk)
    digests = [
        xxhash.xxh3_128_digest(hashes) for hashes in np.split(shingles, offsets[1:-1])
    ]
    min_shingles = np.append(shingles, np.uint64(0))[offsets[:-1]].view(np.int64)
    is_canonical = np.zeros(n_rows, bool)
    is_canonical[list({digest: row for row, digest in enumerate(digests)}.values())] = (
        True
    )

    rows = row_indices(offsets)
    entries, members, local_ids = _group_shingles(
        shingles[is_canonical[rows]], rows[is_canonical[rows]], n_rows
    )
    groups = base_group_id + local_ids[np.argsort(members, kind="stable")]
    yield _to_record_batch(
        bucket=(mix64(base_group_id + np.arange(n_rows)) % np.uint64(n_buckets)).astype(
            np.int32
        ),
        doc_id=chunk["doc_id"],
        key=chunk["key"],
        digest=pa.array(digests, pa.binary(), mask=sizes == 0),
        size=sizes,
        least_shingle=min_shingles,
        groups=to_lists(groups, np.bincount(members, minlength=n_rows)),
    )

    buckets = (entries["shingle"] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
        32
    )
    bounds = np.flatnonzero(run_boundary_mask(buckets))
    # Transpose entries into byte planes so that the high bytes compress well in the shuffle.
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    packed = [
        planes[:, start:stop].tobytes() for start, stop in zip(bounds[:-1], bounds[1:])
    ]
    yield _to_record_batch(
        bucket=buckets[bounds[:-1]].astype(np.int32),
        group=np.full(len(packed), base_group_id),
        entries=pa.array(packed, pa.binary()),
    )


def _group_shingles(
    shingles: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Group shingles by the set of rows that contain them.

    Returns one entry per distinct shingle in ascending order, and parallel arrays of member rows
    and chunk-local group ids. A single-row group uses its row index as its id; larger groups are
    numbered from ``n_rows``.
    """
    unique_rows = np.flatnonzero(np.bincount(rows))
    order = np.argsort(shingles)
    shingles, rows = shingles[order], rows[order]
    run_offsets = np.flatnonzero(run_boundary_mask(shingles))
    starts = run_offsets[:-1]
    lengths = np.diff(run_offsets)
    entries = np.empty(len(starts), _ENTRY_DTYPE)
    entries["shingle"], entries["place"] = shingles[starts], rows[starts]
    entries["n_documents"] = lengths

    shared = np.flatnonzero(lengths > 1)
    starts, lengths = starts[shared], lengths[shared]
    group_hashes = _run_sums(mix64(rows[concat_ranges(starts, lengths)]), lengths)
    _, first_runs, group_indices = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    entries["place"][shared] = n_rows + group_indices
    members = rows[concat_ranges(starts[first_runs], lengths[first_runs])]
    local_ids = n_rows + np.repeat(np.arange(len(first_runs)), lengths[first_runs])
    return (
        entries,
        np.concatenate([unique_rows, members]),
        np.concatenate([unique_rows, local_ids]),
    )


def _run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries into posting lists one bucket at a time, passing document rows through."""
    pending: list[pa.Table] = []
    for _, bucket_batches in groupby(split_by_key(batches, ["bucket"]), itemgetter(0)):
        packed, base_group_ids = [], []
        for _, batch in bucket_batches:
            yield batch.filter(batch["entries"].is_null())
            packed += batch["entries"].drop_null().to_pylist()
            base_group_ids += batch["group"].drop_null().to_pylist()
        if packed:
            pending.append(_build_memberships(packed, base_group_ids))
        if sum(map(len, pending)) >= _MEMBERSHIPS_PER_BATCH:
            yield _count_list_shingles(pending)
            pending = []
    if pending:
        yield _count_list_shingles(pending)
    pa.default_memory_pool().release_unused()


def _count_list_shingles(memberships: list[pa.Table]) -> pa.RecordBatch:
    """Count shingles per group and posting list."""
    table = pa.concat_tables(memberships)
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = [column.combine_chunks() for column in counts.columns]
    return _to_record_batch(**dict(zip([*table.column_names, "weight"], columns)))


def _build_memberships(packed: list[bytes], base_group_ids: list[int]) -> pa.Table:
    """Return one row per group and shared shingle in a bucket.

    Each posting list is identified by a hash of its group ids.
    """
    planes = [
        np.frombuffer(data, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for data in packed
    ]
    entries = np.ascontiguousarray(np.hstack(planes).T).view(_ENTRY_DTYPE).ravel()
    groups = (
        np.repeat(base_group_ids, [plane.shape[1] for plane in planes])
        + entries["place"]
    )

    order = np.argsort(entries["shingle"])
    is_run_start = run_boundary_mask(entries["shingle"][order])
    order = order[
        ~(is_run_start[:-1] & is_run_start[1:]) | (entries["n_documents"] > 1)[order]
    ]
    entries, groups = entries[order], groups[order]
    n_groups = np.diff(np.flatnonzero(run_boundary_mask(entries["shingle"])))
    memberships = {
        "group": groups,
        "list": np.repeat(_run_sums(mix64(groups), n_groups).view(np.int64), n_groups),
        "length": np.repeat(
            _run_sums(entries["n_documents"].astype(np.int64), n_groups), n_groups
        ),
    }
    return pa.table(memberships)
