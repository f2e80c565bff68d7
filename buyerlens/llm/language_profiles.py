"""Per-language text likelihoods from hashed letter trigram counts over all training examples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from buyerlens.llm.batches import SLICE_BYTES, map_texts, row_sums, to_utf8_ragged
from buyerlens.llm.columns import ascii_lower, sanitise_text
from buyerlens.sources.workspace import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << 16
_UNSEEN_SHARE = 0.01

# This multiplier hashes ASCII letter trigrams without collisions.
_HASH_MULTIPLIER = np.uint32(0xA11EF9AF)

# Lowercases ASCII letters, preserves non-ASCII bytes and maps all other bytes to 0.
_LETTER_TABLE = bytes(
    b if b >= 0x80 else b | 0x20 if chr(b).isalpha() else 0 for b in range(256)
)


def language_code(tag: str | Column) -> Column:
    """Extract the lowercase language code from a tag like ``en-GB``, or an empty string if none."""
    return ascii_lower(regexp_extract(sanitise_text(tag), r"^\s*([A-Za-z]*)", 1))


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram log probabilities per language. The last profile, undetermined, is uniform."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        language_column: str = "lang",
        text_column: str = "text",
    ) -> LanguageProfiles:
        """Fit profiles from the trigram counts of all labelled rows, including duplicates.

        Raises an error if there are more than ``MAX_LANGUAGES`` languages. With no labelled rows,
        the only profile is ``und``.
        """
        labelled = examples.select(
            language_code(language_column).alias("language"),
            sanitise_text(text_column).alias("text"),
        ).filter(~col("language").isin("", UNDETERMINED))
        language_rows = collect_at_most(
            labelled.select("language").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.language for row in language_rows)

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
            for batch in batches:
                for language in batch["language"].unique().to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["language"], language))
                    buckets, _ = trigram_buckets(texts)
                    counts[language] += np.bincount(buckets, minlength=_NUM_BUCKETS + 1)
            for language, bucket_counts in counts.items():
                nonzero_buckets = np.flatnonzero(bucket_counts[1:])
                flat_indices = (
                    languages.index(language) * _NUM_BUCKETS + nonzero_buckets
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "n": bucket_counts[1:][nonzero_buckets]}
                )

        partial_counts = map_texts(
            labelled, count_trigrams, "cell long, n long", n_bytes=SLICE_BYTES
        )
        totals = partial_counts.groupBy("cell").sum("n").toArrow()
        counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
        counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
        counts[-1] = 1
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probs = np.log((1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE / _NUM_BUCKETS)
        return cls(
            (*languages, UNDETERMINED), np.pad(log_probs, [(0, 0), (1, 0)]).astype("f4")
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, with zeros for texts without letters.

        Each letter appears in three trigrams, so the sum is divided by 3 to count it once.
        """
        buckets, offsets = trigram_buckets(texts)
        sums = [
            row_sums(log_probs.take(buckets), offsets) for log_probs in self.log_shares
        ]
        return np.column_stack(sums) / 3


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the text offsets.

    Buckets start at 1; non-letter bytes map to 0.
    """
    data, offsets = to_utf8_ragged(texts)
    letters = np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8)
    prev_letters, next_letters = (
        np.pad(letters, 1).astype(np.uint32) for _ in range(2)
    )
    prev_letters[offsets], next_letters[offsets + 1] = 0, 0
    hashes = (
        prev_letters[:-2] << 16 | next_letters[2:] << 8 | letters
    ) * _HASH_MULTIPLIER
    return (((hashes >> 16) + 1) * (letters > 0)).astype(np.intp), offsets
