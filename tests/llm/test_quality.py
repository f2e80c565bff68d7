"""Test the additive model on known functions and the quality classifier on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from buyerlens.llm import queries
from buyerlens.llm.additive_model import AdditiveModel
from buyerlens.llm.quality import FEATURES, fit_quality, quality_score, text_features
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic examples: prose for odd IDs and a repeated uppercase word for even IDs.
TRAINING_DOCUMENTS = [
    (n, random_text(50, n) if n % 2 else "BUY!! " * (n - 90)) for n in range(100, 160)
]
TRAINING_LABELS = [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_DOCUMENTS]


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.2)).astype(float)

    def accuracy(model):
        return ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean()

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], n_pairs=n) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.8 and accuracy(pairwise_model) > 0.9


def test_features_match_hand_computed_values():
    first, empty, second = text_features(pa.array(["A a b!\nb. #1 é", "", "é"]))
    expected = {
        "log_words": math.log(7),
        "log_words_per_line": math.log(4),
        "mean_word_length": 10 / 6,
        "repeated_word_share": 1 / 6,
        "distinct_word_share": 5 / 6,
        "distinct_trigram_share": 1,
        "upper_case_share": 1 / 4,
        "non_ascii_share": 2 / 10,
        "symbols_per_word": 1 / 6,
    }
    assert {name: first[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not empty.any() and second[FEATURES.index("repeated_word_share")] == 0


def test_held_out_accuracy_on_sample(spark, corpus_dir):
    scored = queries.quality_scores(spark, corpus_dir).collect()
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "quality"))
    assert len(scored) == len(read_rows(corpus_dir, "documents", "doc_id"))
    for row in scored:
        assert row.held_out == brute_force.in_fold(row.doc_id, 4, 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_handles_edge_case_rows_and_labels(spark):
    documents_df = create_df_with_conflicting_columns(
        spark, [*EDGE_CASE_DOCUMENTS, *TRAINING_DOCUMENTS], DOCUMENTS_SCHEMA
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 7),
        (9, 0),
        (9, 1),
        (9, 1),
        (777, 0),
    ]
    model = fit_quality(
        documents_df,
        create_df_with_conflicting_columns(
            spark, [*TRAINING_LABELS, *edge_case_labels], LABELS_SCHEMA
        ),
    )
    rows = documents_df.select("text", quality_score(model)).collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + len(TRAINING_DOCUMENTS) and len(
        set(rows)
    ) == len(scores)
    assert [scores[text] for _, text in EDGE_CASE_DOCUMENTS[:3]] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())
    assert all(
        (scores[text] >= 0.7) == doc_id % 2 for doc_id, text in TRAINING_DOCUMENTS
    )


def test_training_sample_is_bounded_and_order_independent(spark, monkeypatch):
    monkeypatch.setattr(AdditiveModel, "fit", lambda values, labels: values)
    labels_df = create_df_with_conflicting_columns(
        spark, TRAINING_LABELS, LABELS_SCHEMA
    )
    first, second = (
        fit_quality(
            create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA),
            labels_df,
            max_rows=10,
        )
        for rows in (TRAINING_DOCUMENTS, TRAINING_DOCUMENTS[::-1] * 2)
    )
    assert len(first) == 10 and (first == second).all()


def test_handles_empty_documents_and_labels(spark):
    empty_df = create_df_with_conflicting_columns(spark, [], DOCUMENTS_SCHEMA)
    score = quality_score(
        fit_quality(
            empty_df, create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA)
        )
    )
    assert empty_df.select(score).collect() == []
    assert create_df_with_conflicting_columns(
        spark, TRAINING_DOCUMENTS, DOCUMENTS_SCHEMA
    ).select(score).first()[0] == pytest.approx(0.75)
