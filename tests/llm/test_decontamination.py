"""Test winnowing-based decontamination against brute-force n-gram matching."""

import hashlib
import random

from buyerlens.llm import queries
from buyerlens.llm.decontamination import drop_contaminated, mark_contamination
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, SAMPLE_FRACTION_CONF
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TOKENS = [f"q{i}" for i in range(30)]


def assert_contamination_matches_reference(spark, documents, items):
    marked_df = mark_contamination(
        create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA),
        create_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA),
    )
    actual = []
    for row in marked_df.collect():
        match_positions = [position for span in row.spans for position in range(*span)]
        assert row.n_hit == len(match_positions) and row.key == "extra"
        assert all(
            earlier.stop < later.start
            for earlier, later in zip(row.spans, row.spans[1:])
        )
        actual.append(
            (row.doc_id, row.n_words, match_positions, row.item_ids, row.contaminated)
        )
    assert_same_rows(actual, brute_force.contamination(documents, items))


def test_sample_corpus_matches_reference(spark, corpus_dir):
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(match_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, match_positions, item_ids, is_contaminated in brute_force.contamination(
            documents, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).collect(), expected
    )


def test_handles_edge_cases_short_items_and_all_offsets(spark):
    items = [
        *[(10, " ".join(QUESTION_TOKENS))] * 2,
        (9, ", ".join(QUESTION_TOKENS[5:20]).upper()),
        (None, "no\u00a0break \U0001f600"),
        *[(1, None), (2, "?"), (3, "one"), (4, "ÉMILE İ"), (5, "it s endoftext we ll")],
        (6, " ".join(random_text(30_000, "long").split()[-13:])),
    ]
    shifted_documents = [
        (
            100 * n + offset,
            " ".join([*["pad"] * offset, *QUESTION_TOKENS[offset : offset + n]]),
        )
        for n in (12, 13, 14)
        for offset in range(16)
    ]
    assert_contamination_matches_reference(
        spark, [*EDGE_CASE_DOCUMENTS, *shifted_documents], items
    )


def test_handles_repetitive_texts_without_broadcasting_benchmark(spark):
    rng = random.Random(0)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices("ab", [3, 1], k=n_words))

    items = [
        (item_id, generate_repetitive_text(rng.randint(9, 25))) for item_id in range(30)
    ]
    with settings(spark, {BROADCAST_BYTES_CONF: 0, SAMPLE_FRACTION_CONF: 1}):
        assert_contamination_matches_reference(
            spark, [(n, generate_repetitive_text(n)) for n in range(120)], items
        )


def test_drops_documents_at_five_percent_overlap(spark):
    passage = " ".join(QUESTION_TOKENS[:13])
    rows = [(n, passage + " pad" * (n - 13)) for n in (260, 260, 261, 261)] + [
        (None, None)
    ]
    documents = create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA)
    filtered_df = drop_contaminated(
        documents,
        create_df_with_conflicting_columns(spark, [(1, passage)], BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        filtered_df.collect(), [row for row in documents.collect() if row.doc_id != 260]
    )


def test_handles_empty_inputs(spark):
    assert_contamination_matches_reference(spark, [], [(1, "one")])
    assert_contamination_matches_reference(spark, [(1, "one")], [])
