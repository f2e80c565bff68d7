r"""Vectorised pre-tokenization that matches a byte-level BPE tokenizer.

Texts are split first on the tokenizer's added tokens and then by its pattern,
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from buyerlens.llm.batches import to_binary_array, run_boundary_mask, to_utf8_ragged

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_PLANE = 1 << 16


@dataclass(frozen=True)
class Pretokenizer:
    """A character class lookup by code point, and a regex for added tokens (never split)."""

    kinds: np.ndarray
    added: re.Pattern[bytes] | None

    @classmethod
    def build(cls, added_tokens: Sequence[bytes]) -> Pretokenizer:
        """Classify code points with the ``tokenizers`` library to match its Unicode version."""
        classes = np.full(17 * _PLANE, _OTHER, np.uint8)
        for plane_start in range(0, len(classes), _PLANE):
            code_points = np.arange(plane_start, plane_start + _PLANE, dtype="<u4")
            characters = code_points.tobytes().decode("utf-32-le", "replace")
            for class_id, pattern in (
                (_LETTER, r"\P{L}+"),
                (_NUMBER, r"\P{N}+"),
                (_BLANK, r"\S+"),
            ):
                spans = pre_tokenizers.Split(
                    Regex(pattern), "removed"
                ).pre_tokenize_str(characters)
                for _, (start, stop) in spans:
                    classes[plane_start + start : plane_start + stop] = class_id
        longest_first = sorted(added_tokens, key=len, reverse=True)
        return cls(
            classes,
            (
                re.compile(b"|".join(map(re.escape, longest_first)))
                if added_tokens
                else None
            ),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offsets into it."""
        data, offsets = to_utf8_ragged(texts)
        added_spans = self._added_tokens(data, offsets)
        hard_boundary = np.zeros(len(data) + 1, bool)
        hard_boundary[offsets] = True
        hard_boundary[np.array(added_spans, np.int64)] = True

        classes = self._byte_kinds(data)
        is_split = run_boundary_mask(classes) | hard_boundary
        _split_trailing_whitespace(data, classes == _BLANK, hard_boundary, is_split)
        _split_contractions(data, hard_boundary, is_split)
        for start, stop in added_spans:
            is_split[start + 1 : stop] = False
        starts = np.flatnonzero(is_split)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def _added_tokens(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self.added is None or not self.added.search(data.data):
            return []
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for span in spans
            for match in self.added.finditer(data.data, *span)
        ]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self.kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self.kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def _split_trailing_whitespace(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    hard_boundary: np.ndarray,
    is_split: np.ndarray,
) -> None:
    """Split off the last character of each whitespace run that is followed by other text.

    If that character is a space, it prefixes the next pre-token. Updates ``is_split`` in place.
    """
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundary[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == 32)
    is_split[1:-1] &= ~is_prefix_space
    is_split[:-2] |= is_prefix_space
    other_whitespace = np.flatnonzero(is_run_end ^ is_prefix_space)
    for _ in range(3):
        other_whitespace -= data[other_whitespace] & 0xC0 == 0x80
    is_split[other_whitespace] = True


def _split_contractions(
    data: np.ndarray, hard_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
