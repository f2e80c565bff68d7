"""Test token counts and IDs against the tokenizer library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from buyerlens.llm import queries
from buyerlens.llm.tokens import Encoder, count_tokens
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2028\u3000'stmdrevlSa1٣é.!\0\U0001f600",
    *(
        "  ",
        "'s",
        "'ll",
        "'re",
        " the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "aaaaaaa",
        "=" * 50,
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_token_ids_match_library(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_sample_token_counts_match_library(spark, corpus_dir, library_ids):
    expected = [
        (doc_id, len(text.encode()), n := len(library_ids(text)), n > 512)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_preserve_extra_columns(spark, encoder, library_ids, documents):
    counts_df = count_tokens(
        create_df_with_conflicting_columns(spark, documents, DOCUMENTS_SCHEMA), encoder
    )
    assert sorted(counts_df.columns) == sorted(
        {"doc_id", "text", "n_bytes", *CONFLICTING_COLUMNS}
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "row").collect(),
        [
            (i, len((text or "").encode()), len(library_ids(text)), "extra")
            for i, text in documents
        ],
    )


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/tiny.json")
    encoder = Encoder.from_file(f"{tmp_path}/tiny.json")
    assert {b"ab", b"bc", b"abc"} & set(encoder.whole_strings.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert encoder.count(pa.array(["abc", "bc"])).tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
