"""Exact byte-level BPE token counts and ids, with a fast path for single-token strings.

Most pre-tokens encode to a single token. Vocabulary membership does not guarantee this, since the
merges may produce a different split, so each vocabulary entry is verified up front by encoding it
on its own. Tasks look up verified strings directly and run BPE merges only on the remaining
distinct pre-tokens.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from buyerlens.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_udf,
    to_utf8_ragged,
)
from buyerlens.llm.columns import sanitise_text
from buyerlens.llm.pretokens import Pretokenizer

# Vectorised merging is quadratic in length, so longer pre-tokens use the library's heap-based BPE.
_MAX_VECTORISED_WIDTH = 48
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and its single-token lookup table, serialised so tasks need no tokenizer file."""

    definition: str
    splitter: Pretokenizer
    whole_strings: pa.Array
    whole_ids: np.ndarray
    byte_ids: np.ndarray
    pairs_by_rank: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Load a ``tokenizers`` JSON file and precompute which strings encode to a single token."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(tokenizer.to_str())
        _require_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        model = tokenizer.model

        char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
        single_tokens = {
            bytes(map(char_to_byte.get, string)): token_id
            for string, token_id in vocab.items()
            if char_to_byte.keys() >= set(string)
            and [t.id for t in model.tokenize(string)] == [token_id]
        }
        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        single_tokens |= added_tokens

        merges = spec["model"]["merges"]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        merged_ids = np.array([vocab[left + right] for left, right in merges], np.int32)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        return cls(
            definition,
            Pretokenizer.build(list(added_tokens)),
            pa.array(list(single_tokens), pa.binary()),
            np.array(list(single_tokens.values()), np.int32),
            np.array([vocab[char] for char in char_to_byte], np.int32),
            pairs[is_last_occurrence],
            merged_ids[is_last_occurrence],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, offsets = self.splitter.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        _, _, counts = self._encode_distinct(dict_encoded.dictionary)
        return row_sums(counts[dict_encoded.indices.to_numpy()], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of values and offsets."""
        pre_tokens, offsets = self.splitter.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids, starts, counts = self._encode_distinct(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        counts = counts[indices]
        return ids[concat_ranges(starts[indices], counts)], lengths_to_offsets(
            row_sums(counts, offsets)
        )

    def _encode_distinct(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each pre-token's start offset and token count."""
        starts = (
            pc.index_in(pre_tokens, self.whole_strings)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        counts = np.ones(len(pre_tokens), np.int32)
        unmatched = np.flatnonzero(starts < 0)
        merged_ids, merged_starts, counts[unmatched] = self._merge(
            pre_tokens.take(unmatched)
        )
        starts[unmatched] = len(self.whole_ids) + merged_starts
        return np.concatenate([self.whole_ids, merged_ids]), starts, counts

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply BPE merges to all pre-tokens of equal width at once, widest first.

        Each row holds the symbols of one pre-token followed by a -1 sentinel. Each step merges the
        lowest-ranked pair in every row, shrinking the rows to the width of the next shorter group.
        """
        data, offsets = to_utf8_ragged(pre_tokens)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        n_bytes = np.diff(offsets)
        counts = n_bytes.copy()
        for row in np.flatnonzero(n_bytes > _MAX_VECTORISED_WIDTH):
            chars = (
                pre_tokens[row]
                .as_py()
                .decode("latin-1")
                .translate(_byte_level_alphabet())
            )
            tokens = [token.id for token in self._model.tokenize(chars)]
            ids[starts[row] : starts[row] + len(tokens)], counts[row] = tokens, len(
                tokens
            )

        rows, symbols, ranks = (
            np.zeros(0, dtype) for dtype in (np.int64, np.int32, np.uint32)
        )
        for width in range(min(n_bytes.max(initial=0), _MAX_VECTORISED_WIDTH), 0, -1):
            new_rows = np.flatnonzero(n_bytes == width)
            new_bytes = data[starts[new_rows, None] + np.arange(width)]
            new_symbols = np.full((len(new_rows), width + 1), -1, np.int32)
            new_ranks = np.full(new_symbols.shape, _NO_MERGE, np.uint32)
            new_symbols[:, :-1] = self.byte_ids[new_bytes]
            new_ranks[:, :-2] = self._byte_ranks[new_bytes[:, :-1], new_bytes[:, 1:]]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, new_symbols.ravel()])
            ranks = np.concatenate([ranks, new_ranks.ravel()])

            merge_pos = ranks.reshape(-1, width + 1).argmin(axis=1) + np.arange(
                len(rows)
            ) * (width + 1)
            can_merge = ranks[merge_pos] != _NO_MERGE
            finished_rows = rows[~can_merge]
            merge_pos = merge_pos[can_merge]
            ids[starts[finished_rows, None] + np.arange(width)] = symbols.reshape(
                -1, width + 1
            )[~can_merge, :-1]
            counts[finished_rows] = width

            symbols[merge_pos] = merged_ids = self.merged_ids[ranks[merge_pos]]
            ranks[merge_pos - 1] = self._rank(symbols[merge_pos - 1], merged_ids)
            ranks[merge_pos] = self._rank(merged_ids, symbols[merge_pos + 2])
            keep_mask = np.repeat(can_merge, width + 1)
            keep_mask[merge_pos + 1] = False
            rows = rows[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
        return ids, starts, counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs_by_rank.get_indexer(
            left.astype(np.int64) << 32 | right
        ).astype(np.uint32)

    @cached_property
    def _byte_ranks(self) -> np.ndarray:
        ranks = self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        return ranks.reshape(256, 256)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.definition).model


def count_tokens(
    documents: DataFrame, encoder: Encoder, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full text of each document, without a shuffle.

    No BOS or EOS token is added, and a special token's string counts as one token. Both counts are
    0 for null or empty text. Duplicate rows are preserved, and empty input yields empty output.
    Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all others pass through.
    """
    count_udf = text_udf(
        lambda texts: pa.array(encoder.count(texts)), "long", BATCH_BYTES
    )
    text = sanitise_text(text_column)
    return documents.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )


def _byte_level_alphabet() -> str:
    """Return the character for each byte: itself if visible, else a code point from U+0100 up."""
    spare_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare_code_points))
        for byte in range(256)
    )


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("expected a plain byte-level BPE tokenizer")
