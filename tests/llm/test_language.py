"""Test language identification signals on synthetic text and held-out accuracy on the sample."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from buyerlens.llm import queries
from buyerlens.llm.language import (
    declared_language,
    identify_languages,
    filter_by_language,
    visible_text,
)
from buyerlens.llm.language_profiles import LanguageProfiles, trigram_buckets
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, SAMPLE_FRACTION_CONF
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

EVIDENCE_SCHEMA = "name string, text string, lang string, url string"
AMBIGUOUS_TEXT = "ok"


def english_text(seed):
    return random_text(200, seed)


def german_text(seed):
    return random_text(200, seed, "zq xw yv cj hg fz qy wc vx jh")


@pytest.fixture(scope="module")
def profiles(spark):
    examples = [("EN-gb", english_text(n) + " ok") for n in range(20)]
    examples += [("de", german_text(n) + " ok") for n in range(20)]
    examples += [(None, "unlabelled"), ("de", None), ("", "")]
    return LanguageProfiles.fit(
        create_df_with_conflicting_columns(spark, examples, "lang string, text string")
    )


@pytest.fixture(scope="module")
def verdicts(spark, profiles):
    rows = [
        ("", german_text(n), "de", f"http://www.land.example/{n}") for n in range(20)
    ]
    rows += [("", english_text(n), "en", "http://en.land.example/") for n in range(8)]
    rows += [("", english_text(n), "en", "http://hot.example/") for n in range(32)]
    rows += [
        ("nothing", AMBIGUOUS_TEXT, None, None),
        ("declared", AMBIGUOUS_TEXT, "de-AT", "http://one.test/"),
        ("unknown declaration", AMBIGUOUS_TEXT, "xx", "http://two.invalid/"),
        ("suffix", AMBIGUOUS_TEXT, None, "http://example.de/"),
        ("host", AMBIGUOUS_TEXT, None, "HTTP://WWW.LAND.EXAMPLE:80/x"),
        ("domain", AMBIGUOUS_TEXT, None, "http://new.land.example/"),
        ("host against domain", AMBIGUOUS_TEXT, None, "http://en.land.example/"),
        ("text against all", english_text("new"), "de", "http://www.land.example/"),
        (
            "no profile",
            "это совсем другой язык и другие буквы",
            "en",
            "http://hot.example/",
        ),
        ("no letters", "12 + 34", "en", "http://hot.example/"),
    ]
    with settings(spark, {BROADCAST_BYTES_CONF: 0, SAMPLE_FRACTION_CONF: 1}):
        df = create_df_with_conflicting_columns(spark, rows, EVIDENCE_SCHEMA)
        predictions = identify_languages(df, profiles, "text", "lang", "url")
        return {row.name: row for row in predictions.collect()}


@pytest.mark.parametrize(
    ("name", "language"),
    [
        ("nothing", "en"),
        ("declared", "de"),
        ("unknown declaration", "en"),
        ("suffix", "de"),
        ("host", "de"),
        ("domain", "de"),
        ("host against domain", "en"),
        ("text against all", "en"),
        ("no profile", "und"),
        ("no letters", "und"),
    ],
)
def test_language_signal_precedence(verdicts, name, language):
    assert verdicts[name].language == language
    assert 0 <= verdicts[name].confidence <= 1 and verdicts[name].host == "extra"


def test_log_likelihoods_are_independent_of_batching(profiles):
    texts = ["bade", "", "zq xw", "é", "k"]
    unbatched = [profiles.log_likelihoods(pa.array([text]))[0] for text in texts]
    np.testing.assert_array_equal(profiles.log_likelihoods(pa.array(texts)), unbatched)


def test_ascii_trigrams_have_no_bucket_collisions():
    context_chars = " " + ascii_lowercase
    trigrams = list(
        map("".join, product(context_chars, ascii_lowercase, context_chars))
    )
    assert len(set(trigram_buckets(pa.array(trigrams))[0][1::3])) == len(trigrams)


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        "<HTML dir=ltr xml:lang='de-AT'>a<script>'</p>'</script><!-- c -->&amp;b",
        "<p>",
        None,
    ]
    df = create_df_with_conflicting_columns(spark, zip(pages), "html string")
    rows = df.select(declared_language("html"), visible_text("html")).collect()
    actual = sorted((tag, text.split()) for tag, text in rows)
    assert actual == [("", []), ("", []), ("de-AT", ["a", "b"])]


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_filters_edge_case_rows_without_modifying_them(spark, profiles, documents):
    df = create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA)
    assert identify_languages(df, profiles).count() == len(documents)
    filtered_df = filter_by_language(df, profiles, min_confidence=0.999)
    assert_same_rows(
        filtered_df.collect(),
        [row for row in df.collect() if row.doc_id in (7, 9, None)],
    )


def test_keeps_all_texts_with_letters_when_profiles_are_empty(spark):
    df = create_df_with_conflicting_columns(
        spark, [("", "a", None, None), ("", "1", None, None)], EVIDENCE_SCHEMA
    )
    filtered_df = filter_by_language(df, LanguageProfiles.fit(df))
    assert [row.text for row in filtered_df.collect()] == ["a"]


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    predictions = queries.corpus_languages(spark, corpus_dir).collect()
    labels = dict(read_rows(corpus_dir, "documents", "doc_id", "lang"))
    documents = [row for row in predictions if row.page_id is None]
    pages = [row for row in predictions if row.doc_id is None]
    assert len(documents) == len(labels)
    assert len(pages) == len(read_rows(corpus_dir, "pages", "url"))
    assert (
        np.mean(
            [row.language == labels[row.doc_id] for row in documents if row.held_out]
        )
        > 0.97
    )
    assert np.mean([row.text_language == row.declared for row in pages]) > 0.95
    assert np.mean([row.language == row.declared for row in pages]) > 0.95
