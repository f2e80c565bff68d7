"""Pack tokenized documents into training sequences, using local search to minimise their number.

``split_into_pieces`` tokenizes and splits the documents, ``pack_pieces`` assigns each piece to a
sequence, and ``assemble_sequences`` concatenates the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from buyerlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_texts,
    row_indices,
)
from buyerlens.llm.bin_search import best_fit_decreasing, improve_packing
from buyerlens.llm.columns import sanitise_text
from buyerlens.llm.tokens import Encoder
from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint_with_aggregates


def split_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, where
    ``ids`` holds the token ids as little-endian uint32 values.

    ``eos_id`` is appended to every document, so a null or empty text yields a piece of length 1.
    Only documents longer than ``capacity`` are split, and only the first piece may be shorter than
    ``capacity``. Each input row is treated as a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            n_ids = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-n_ids // capacity))
            doc_indices = row_indices(piece_offsets)
            lengths = np.full(len(doc_indices), capacity)
            lengths[piece_offsets[:-1]] = (n_ids - 1) % capacity + 1
            token_offsets = lengths_to_offsets(lengths)
            first_piece = piece_offsets[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (np.arange(len(doc_indices)) - first_piece).astype(
                        np.int32
                    ),
                    "start": token_offsets[:-1] - token_offsets[first_piece],
                    "length": lengths,
                    "ids": to_binary_array(ids, token_offsets),
                }
            )

    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Full-length pieces already fill a sequence and skip the shuffle. The rest are distributed
    round-robin, in length order, into shards of about ``shard_pieces`` pieces, so all shards get
    the same length distribution regardless of skew. Each shard is packed with best-fit decreasing
    and then improved by swapping pieces.

    Pieces of equal length are interchangeable, duplicate rows are packed separately, and empty
    input gives empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten; other
    columns pass through. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    length = col("length")
    numbered, counts = checkpoint_with_aggregates(
        pieces.sortWithinPartitions(length).withColumns(
            {
                "sequence_id": monotonically_increasing_id(),
                "offset": lit(0).cast("long"),
            }
        ),
        n_short=count_if(length < capacity),
        n_unfit=count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if counts["n_unfit"]:
        raise ValueError(
            f"{counts['n_unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("sequence_id", "ascending")])
        bins = improve_packing(
            best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
        )
        sizes = np.concatenate(bins)
        bin_offsets = lengths_to_offsets([len(b) for b in bins])
        shard = shard.take(np.argsort(np.argsort(sizes, kind="stable")))
        bin_starts = bin_offsets[row_indices(bin_offsets)]
        token_offsets = lengths_to_offsets(sizes)
        assignments = {
            "sequence_id": shard["sequence_id"].take(bin_starts),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | assignments)

    # The offset column temporarily holds the shard id until the piece is packed. Each partition
    # starts its round-robin at a shard chosen by hashing the partition id.
    n_shards = max(1, -(-counts["n_short"] // shard_pieces))
    first_shard = pmod(xxhash64(shiftright("sequence_id", 33)), lit(n_shards))
    short_pieces = numbered.filter(length < capacity).withColumn(
        "offset", (first_shard + col("sequence_id")) % n_shards
    )
    n_partitions = min(4 * n_shards, shuffle_partitions(pieces.sparkSession))
    shards = short_pieces.repartition(n_partitions, "offset").groupBy("offset")
    packed = shards.applyInArrow(pack_shard, numbered.schema.toNullable())
    return numbered.filter(length == capacity).unionByName(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
