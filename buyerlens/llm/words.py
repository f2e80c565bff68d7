"""Vectorised 64-bit hashing of words and word n-grams over batches of texts.

Texts are split into words on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerlens.llm.batches import (
    lengths_to_offsets,
    run_boundary_mask,
    concat_ranges,
    row_indices,
    to_utf8_ragged,
)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that the results can be summed to hash a set."""
    mixed = values.astype(np.uint64) + _HASH_INCREMENT
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The hash and byte length of each word in a batch of texts, plus each text's word offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words and hash them. The texts must not be null."""
        data, text_offsets = to_utf8_ragged(pc.ascii_lower(texts))
        is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
        boundaries = run_boundary_mask(is_whitespace)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        is_word = ~is_whitespace[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        hashes = _hash_spans(data, starts, lengths)
        return cls(hashes, lengths, np.searchsorted(starts, text_offsets))

    def distinct_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes in ascending order, as a ragged array.

        A text with at least one but fewer than ``n`` words yields a single n-gram.
        """
        n_words = np.diff(self.bounds)
        counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
        padded = np.zeros(len(self.hashes) + (n - 1) * len(self.bounds), np.uint64)
        padded[np.arange(len(self.hashes)) + (n - 1) * row_indices(self.bounds)] = (
            self.hashes
        )

        window_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for position in range(n):
            window_hashes *= _HASH_INCREMENT
            window_hashes += padded[position : position + len(window_hashes)]
        ngrams = window_hashes[
            concat_ranges(self.bounds[:-1] + (n - 1) * np.arange(len(counts)), counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            ngrams[start:stop].sort()
        is_run_start = run_boundary_mask(ngrams)
        is_run_start[offsets] = True
        distinct_indices = np.flatnonzero(is_run_start[:-1])
        return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans of any length by reading them eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.astype(np.uint64) * _HASH_INCREMENT)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
    )
    return hashes
