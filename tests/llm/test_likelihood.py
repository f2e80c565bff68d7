"""Test lattice sums against brute-force segmentation and corpus counts against a Counter."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from buyerlens.llm import queries
from buyerlens.llm.columns import in_fold
from buyerlens.llm.lattice import Vocabulary
from buyerlens.llm.likelihood import score_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows

WEIGHTS = {
    b"a": 9,
    b"b": 7,
    b" ": 5,
    b" a": 4,
    b"ab": 6,
    b"ba": 2,
    b"abab": 3,
    "é".encode(): 0.01,
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *WEIGHTS]))
VOCABULARY = Vocabulary.from_weights(WEIGHTS)
WORDS = ["a", "abab", "bababa", "éab", "z", "ababababab"]


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def weighted_segmentations(word):
    paths = segmentations(f" {word}".encode())
    return [(path, math.exp(VOCABULARY.log_weights[path].sum())) for path in paths]


def marginal(word):
    return sum(weight for _, weight in weighted_segmentations(word))


def reference_unigram_likelihoods(documents):
    tokenized = [
        (i, brute_force.in_fold(i, 5, 1), [*brute_force.tokenize(t), ""])
        for i, t in documents
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    n_train = counts.total()
    return [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                n_train,
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized
    ]


def test_forward_algorithm_sums_all_segmentations():
    actual = VOCABULARY.lattice(pa.array(WORDS)).log_marginals(VOCABULARY.log_weights)
    np.testing.assert_allclose(np.exp(actual), list(map(marginal, WORDS)))


def test_expected_piece_counts_match_brute_force():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES) + 1)
    for word, count in zip(WORDS, counts):
        for path, weight in weighted_segmentations(word):
            np.add.at(expected, path, count * weight / marginal(word))
    actual = VOCABULARY.lattice(pa.array(WORDS)).expected_uses(
        VOCABULARY.log_weights, counts
    )
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(("held_out", "em_steps"), [(False, 0), (True, 1)])
def test_scores_use_initial_weights_without_training(spark, held_out, em_steps):
    documents_df = create_df_with_conflicting_columns(
        spark, [(1, "ABAB\néab abab"), (2, None)], DOCUMENTS_SCHEMA
    )
    scored_df = score_documents(documents_df, VOCABULARY, lit(held_out), em_steps)
    eos_prob = math.exp(VOCABULARY.log_weights[-1])
    assert_same_rows(
        scored_df.select("doc_id", "score").collect(),
        [
            (1, math.log10(marginal("abab") ** 2 * marginal("éab") * eos_prob)),
            (2, math.log10(eos_prob)),
        ],
    )


def test_edge_case_scores_are_independent_of_max_common_words(spark):
    documents_df = create_df_with_conflicting_columns(
        spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA
    )
    held_out = in_fold("doc_id", 5, 1)
    no_common, some_common, all_common = (
        score_documents(
            documents_df, VOCABULARY, held_out, 1, max_common_words=n
        ).collect()
        for n in (0, 200, 10**6)
    )
    assert_same_rows(no_common, all_common)
    assert_same_rows(some_common, all_common)
    assert_same_rows(
        [row[:-1] for row in some_common],
        reference_unigram_likelihoods(EDGE_CASE_DOCUMENTS),
    )
    assert all(-math.inf < row.score < 0 for row in some_common)


def test_empty_input_returns_no_rows(spark):
    assert not score_documents(
        create_df_with_conflicting_columns(spark, [], DOCUMENTS_SCHEMA),
        VOCABULARY,
        lit(False),
    ).count()


def test_sample_matches_reference_and_training_improves_likelihood(
    spark, corpus_dir, tokenizer_dir
):
    scored = queries.lattice_likelihood(spark, corpus_dir).collect()
    documents = dict(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        [row[:-1] for row in scored], reference_unigram_likelihoods(documents.items())
    )

    pretrained = Vocabulary.from_file(f"{tokenizer_dir}/{queries.PIECE_FILE}")
    assert np.exp(pretrained.log_weights).sum() == pytest.approx(1)
    held_out = [row for row in scored if row.held_out]
    words = pa.array(
        word for row in held_out for word in brute_force.tokenize(documents[row.doc_id])
    )
    baseline_score = pretrained.lattice(words).log_marginals(
        pretrained.log_weights
    ).sum() / math.log(10)
    assert 0.7 * baseline_score < sum(row.score for row in held_out) < 0
