"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from buyerlens.llm import queries
from buyerlens.llm.permutation_index import InvertedFiles, PermutationIndex
from tests.llm.corpora import read_rows, create_df_with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, rows):
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbours."""
    ids, vectors = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        cosines = dict(zip(ids, vectors @ vectors[query_idx]))
        del cosines[ids[query_idx]]
        query_results = sorted(
            row[1:] for row in results if row.query_id == ids[query_idx]
        )
        ranks, neighbours, scores = zip(*query_results)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        np.testing.assert_allclose(
            scores, [cosines[vec_id] for vec_id in neighbours], rtol=1e-12
        )
        hits += [
            vec_id in neighbours for vec_id in sorted(cosines, key=cosines.get)[-5:]
        ]
    assert len(hits) == len(results)
    return np.mean(hits)


def test_inverted_files_compute_footrule_distance():
    permutations = np.argsort(np.random.default_rng(0).random((50, 12)))[:, :5]
    ranks = np.full((50, 12), 5)
    np.put_along_axis(ranks, permutations, np.arange(5), axis=1)
    actual = InvertedFiles(permutations, 12).footrule(permutations[0])
    assert actual.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_recall_on_sample_embeddings(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    assert recall(queries.nearest_embeddings(spark, corpus_dir).collect(), rows) >= 0.95


def test_recall_on_random_vectors_with_many_near_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 64))
    vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA)
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    search_options = {"shard_rows": 3000, "block_rows": 100}
    measured_recall = recall(
        index.search(queries_df, 5, **search_options).collect(), rows
    )
    assert measured_recall >= 0.9 and index.recall(
        queries_df, 5, **search_options
    ) == pytest.approx(measured_recall)
    assert recall(index.search(queries_df, 5, rerank_share=1).collect(), rows) == 1


def test_handles_invalid_rows_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [1e-300, 0.0]),
        (3, [1e300, 0.0]),
        *[(5, [-2.0, 0.0])] * 2,
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 50 = 0"), 5, shard_rows=1
    )
    expected = [(0, 1, 3, 1.0), (0, 2, 9, 1.0), (0, 3, 5, -1.0), (0, 4, 5, -1.0)]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA)
    assert (
        PermutationIndex.build(embeddings_df).search(embeddings_df, 5).collect() == []
    )


def test_multi_probe_search_finds_clustered_neighbours_with_bounded_shards(spark):
    rng = np.random.default_rng(0)
    cluster_ids = np.append(rng.integers(1, 60, 2000), np.zeros(1000, int))
    vectors = rng.normal(size=(60, 16))[cluster_ids] + rng.normal(0, 0.1, (3000, 16))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = PermutationIndex.build(embeddings_df, n_pivots=64, n_nearest=16)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    actual = index.search(
        queries_df, 5, shard_rows=200, block_rows=8, probes=2
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors[::50] @ unit_vectors.T)[:, 1:6]
    expected = {
        (50 * n, vec_id)
        for n, neighbours in enumerate(nearest)
        for vec_id in neighbours
    }
    assert (
        len(actual) == 300
        and {(row.query_id, row.vec_id) for row in actual} == expected
    )
    assert index.search(queries_df.limit(0), 5, probes=2).collect() == []
