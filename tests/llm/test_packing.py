"""Test chunking against the tokenizer library and sequence packing against its lower bound."""

import math
import random
import zlib
from collections import Counter
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm import queries
from buyerlens.llm.bin_search import (
    best_fit_decreasing,
    improve_packing,
    swap_until_converged,
)
from buyerlens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from buyerlens.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows


def validated_sequence_lengths(placements, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts per sequence."""
    lengths = Counter()
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in lengths.values())
    return lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_load(sizes):
    for initial_bins in (best_fit_decreasing(sizes, 30), [[size] for size in sizes]):
        initial_loads = list(map(sum, initial_bins))
        swapped = swap_until_converged(initial_bins, 30)
        assert sum(sum(items) ** 2 for items in swapped) >= sum(
            load**2 for load in initial_loads
        )
        bins = improve_packing(swapped, 30)
        assert sorted(chain.from_iterable(bins)) == sorted(sizes)
        assert all(0 < sum(items) <= 30 for items in bins) and len(bins) <= len(
            initial_loads
        )


@pytest.mark.parametrize(
    "bins",
    [[[14], [6], [20]], [[8, 8], [6, 6, 6], [6]], [[10, 9], [5, 5], [7, 4]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_swap_type_eliminates_a_bin(bins):
    assert list(map(sum, swap_until_converged(bins, 20))) == [20, 20]


def test_swaps_eliminate_most_excess_best_fit_bins():
    rng = random.Random(0)
    sizes = [rng.randint(200, 500) for _ in range(2000)]
    lower_bound = math.ceil(sum(sizes) / 1024)
    initial_bins = best_fit_decreasing(sizes, 1024)
    excess_bins = len(initial_bins) - lower_bound
    assert len(improve_packing(initial_bins, 1024)) - lower_bound < excess_bins / 3


def test_sample_documents_pack_near_lower_bound(spark, corpus_dir, library_ids):
    placements = queries.packed_sequences(spark, corpus_dir).collect()
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = brute_force.chunk_documents(documents, library_ids, 1024)
    assert_same_rows(
        [row[:5] for row in placements], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    lengths = validated_sequence_lengths(placements, 1024)
    assert len(lengths) <= len(
        best_fit_decreasing([row.length for row in placements], 1024)
    )
    # The token-count lower bound may be unreachable when near-capacity pieces outnumber tiny ones.
    assert len(lengths) <= 1.0025 * math.ceil(lengths.total() / 1024)


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip_through_sequences(
    spark, encoder, library_ids, documents
):
    documents = documents and [
        *documents,
        *((20 + n, " a" * n) for n in (62, 63, 64, 127)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA),
            encoder,
            64,
            2,
        ),
        64,
    )
    placements = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df)["sequence_id", "ids"].collect())
    validated_sequence_lengths(placements, 64)
    assert_same_rows(
        [
            (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
            for row in placements
        ],
        brute_force.chunk_documents(documents, library_ids, 64),
    )


def test_duplicate_rows_are_balanced_across_shards(spark):
    lengths = [(70,)] * 1000 + [(10,), (20,)] * 1000
    placements = pack_pieces(
        create_df_with_conflicting_columns(spark, lengths, "length long"),
        100,
        shard_pieces=500,
    ).collect()
    assert {row.row for row in placements} == {"extra"}
    assert (
        len(placements) == 3000
        and len(validated_sequence_lengths(placements, 100)) <= 1000 + 6
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_local_dataframe(spark, [(length,)], "length long"), 10)
