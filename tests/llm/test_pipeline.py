"""Test each corpus pipeline stage using the previous stage's output as its input."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_pipeline_stages(
    spark, documents: pa.Table, corpus_dir: str, work_dir: Path
) -> dict[str, pa.Table]:
    """Run the pipeline and return its input and each stage's output table, keyed by name."""
    pq.write_table(documents, work_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet"), work_dir / f"{name}.parquet"
        )
    corpus_pipeline.run(spark, str(work_dir), f"{work_dir}/out")
    return {"input": documents} | {
        name: pq.read_table(work_dir / "out" / name) for name in STAGE_NAMES
    }


@pytest.fixture(scope="module")
def tables(spark, corpus_dir, tmp_path_factory):
    sample = pq.read_table(f"{corpus_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id and -abs(doc_id), "text": text}
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    documents = pa.concat_tables(
        [sample, sample[:50], pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    return run_pipeline_stages(
        spark, documents, corpus_dir, tmp_path_factory.mktemp("pipeline")
    )


@pytest.fixture(scope="module")
def kept(tables):
    return lambda stage: [
        (row["doc_id"], row["text"]) for row in tables[stage].to_pylist()
    ]


def test_filters_only_remove_rows(tables):
    counts = [
        Counter(tuple(row.items()) for row in tables[name].to_pylist())
        for name in ("input", *STAGE_NAMES[:-1])
    ]
    assert all(after < before for before, after in zip(counts, counts[1:]))


def test_language_filter_keeps_sample_and_drops_texts_without_letters(kept, corpus_dir):
    assert set(kept("language")) >= set(
        read_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert not {None, "", "?!"} & {text for _, text in kept("language")}


def test_quality_filter_matches_labels(kept, corpus_dir):
    retained_ids = {doc_id for doc_id, _ in kept("quality")}
    labels = read_rows(corpus_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_deduplication_keeps_min_id_per_group(kept):
    min_ids = {
        min_id for _, _, min_id in brute_force.near_duplicate_groups(kept("quality"))
    }
    assert Counter(doc_id for doc_id, _ in kept("near_duplicates")) == Counter(min_ids)


def test_decontamination_removes_exactly_the_contaminated_rows(kept, corpus_dir):
    benchmark_items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    input_rows = kept("near_duplicates")
    results = brute_force.contamination(input_rows, benchmark_items)
    clean_rows = [row for row, result in zip(input_rows, results) if not result[-1]]
    assert_same_rows(kept("decontamination"), clean_rows)


def test_all_remaining_documents_are_packed(tables, kept, library_ids):
    placements = [tuple(row.values())[:4] for row in tables["packing"].to_pylist()]
    pieces = brute_force.chunk_documents(kept("decontamination"), library_ids, 1024)
    assert_same_rows(placements, [piece[:4] for piece in pieces])


def test_all_stages_handle_empty_input(spark, corpus_dir, tmp_path):
    empty_table = pq.read_table(f"{corpus_dir}/documents.parquet")[:0]
    assert not any(
        map(len, run_pipeline_stages(spark, empty_table, corpus_dir, tmp_path).values())
    )
