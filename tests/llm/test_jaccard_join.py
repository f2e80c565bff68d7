"""Test the Jaccard join and its building blocks against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerlens.llm import jaccard_join, queries
from buyerlens.llm.components import connected_components
from buyerlens.llm.divide_skip import IndexCell, ShingleSet
from buyerlens.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_similar_groups,
    find_similar_pairs,
)
from buyerlens.llm.words import Words
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, SAMPLE_FRACTION_CONF
from buyerlens.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    replace_words,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

TOKEN_SETS = st.sets(st.integers(0, 11), min_size=1)


@pytest.fixture(scope="module")
def tangle():
    """Build a corpus with near-duplicate chains, dense clusters and a shared passage.

    Many pairs fall just above or below the similarity threshold.
    """
    rng = random.Random(0)
    base = random_text(104, "base")
    passage = random_text(60, "passage")
    texts = [replace_words(base, range(4, 10 * n, 10)) for n in range(10)]
    texts += [
        replace_words(random_text(90, n % 3), rng.sample(range(90), 2), n)
        for n in range(90)
    ]
    texts += [f"{random_text(rng.randrange(20), n)} {passage}" for n in range(40)]
    words = random_text(200, "slide").split()
    texts += [" ".join(words[n : n + 50]) for n in rng.sample(range(150), 30)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += ["a b c d e f g h", "a b c d e f g", "a b c d e f", *texts[:20]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def tiny_cells(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CELL_SET_BITS", 2)


@given(
    st.lists(st.text("aAb \n\té\0", max_size=40), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_equal_hashes_imply_equal_shingles(texts, shingle_size):
    hashes, offsets = Words.of(pa.array(texts)).distinct_ngrams(shingle_size)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [
        brute_force.ngrams(brute_force.tokenize(text), shingle_size) for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(doc_hashes & actual[0]) for doc_hashes in actual] == [
        len(shingles & expected[0]) for shingles in expected
    ]


@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=25),
    TOKEN_SETS,
    st.integers(1, 100),
    st.randoms(),
)
def test_divide_skip_matches_brute_force(sets, query, threshold_pct, rng):
    weights = np.array([rng.choice([1, 1, 2, 40]) for _ in range(12)])
    candidate_mask = np.array([rng.random() < 0.8 for _ in sets])

    def sum_weights(tokens):
        return int(weights[list(tokens)].sum())

    def to_shingle_set(tokens):
        return ShingleSet(
            sum_weights(tokens), np.array(list(tokens)), weights[list(tokens)]
        )

    expected = [
        (index, sum_weights(tokens & query))
        for index, tokens in enumerate(sets)
        if candidate_mask[index]
        and 100 * sum_weights(tokens & query)
        >= threshold_pct * sum_weights(tokens | query)
    ]
    cell = IndexCell(list(map(to_shingle_set, sets)), threshold_pct)
    assert list(cell.search(to_shingle_set(query), candidate_mask)) == expected


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(20)] + [(99, n) for n in range(30, 99)]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(60)]
    actual = connected_components(
        create_local_dataframe(spark, [*edges, (25, 25)], "a long, b long")
    )
    node_components = enumerate(brute_force.components(200, edges))
    assert_same_rows(
        actual.collect(),
        [
            (node, min(component))
            for node, component in node_components
            if len(component) > 1
        ],
    )


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = brute_force.near_duplicate_groups(
        read_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir).collect(), expected
    )


@pytest.mark.usefixtures("tiny_cells")
@pytest.mark.parametrize(("width", "percent"), [(5, 75), (3, 85)])
def test_finds_groups_across_index_cells(spark, tangle, width, percent):
    actual = find_similar_groups(
        create_df_with_conflicting_columns(spark, tangle, DOCUMENTS_SCHEMA),
        width,
        percent,
    )
    assert_same_rows(
        actual.collect(), brute_force.near_duplicate_groups(tangle, width, percent)
    )


@pytest.mark.usefixtures("tiny_cells")
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tangle):
    min_id_by_shingles = {
        frozenset(brute_force.ngrams(text.split(), 5)): doc_id
        for doc_id, text in tangle[::-1]
    }
    ids = list(min_id_by_shingles.values())
    expected = [
        (*sorted((ids[i], ids[j])), jaccard)
        for (i, j), jaccard in brute_force.links(list(min_id_by_shingles)).items()
    ]
    assert_same_rows(
        find_similar_pairs(
            create_df_with_conflicting_columns(spark, tangle, DOCUMENTS_SCHEMA)
        ).collect(),
        expected,
    )


@pytest.mark.usefixtures("tiny_cells")
def test_count_links_includes_exact_duplicates(spark, tangle):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((1000 + doc_id, text) for doc_id, text in tangle),
    ]
    actual = count_links(
        create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(actual.collect(), brute_force.link_counts(documents))


def test_count_links_handles_empty_input(spark):
    assert (
        count_links(
            create_df_with_conflicting_columns(spark, [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "documents", [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:3], []], ids=len
)
def test_find_similar_groups_handles_edge_cases(spark, documents):
    actual = find_similar_groups(
        create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(actual.collect(), brute_force.near_duplicate_groups(documents))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base = random_text(100, "base")
    near_duplicates = [(100 + n, replace_words(base, [n % 50])) for n in range(150)]
    documents = create_df_with_conflicting_columns(
        spark, [*EDGE_CASE_DOCUMENTS, *near_duplicates], DOCUMENTS_SCHEMA
    )
    with settings(spark, {BROADCAST_BYTES_CONF: 0, SAMPLE_FRACTION_CONF: 1}):
        deduplicated_df = drop_near_duplicates(documents)
        assert deduplicated_df.columns == documents.columns
        actual = deduplicated_df.select("doc_id", "text").collect()
    duplicates = {(5, " oNE\n"), (None, random_text(40, "repeated"))}
    assert_same_rows(actual, {*EDGE_CASE_DOCUMENTS, near_duplicates[0]} - duplicates)
