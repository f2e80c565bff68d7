"""Score text quality with an additive model over document-level statistics.

Scores depend only on the text. The model is fitted on a bounded sample of labelled rows, and
scoring requires no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from buyerlens.llm.additive_model import AdditiveModel
from buyerlens.llm.batches import run_boundary_mask, row_sums, text_udf, to_utf8_ragged
from buyerlens.llm.columns import sanitise_text
from buyerlens.llm.words import Words
from buyerlens.operators.arrow import to_lists
from buyerlens.sources.workspace import checkpoint

FEATURES = (
    "log_words",
    "log_words_per_line",
    "mean_word_length",
    "word_length_deviation",
    "short_word_share",
    "repeated_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "upper_case_share",
    "digit_share",
    "non_ascii_share",
    "symbols_per_word",
    "stops_per_word",
    "commas_per_word",
    "exclamations_per_word",
)

# Byte classes counted during feature extraction.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "wide": bytes(range(0x80, 0x100)),
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "line_end": b"\n",
}


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Texts without words get all zeros."""
    data, offsets = to_utf8_ragged(texts)
    text_bytes = np.split(data, offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    counts = {
        name: histograms[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    n_bytes = row_sums(words.lengths, words.bounds)
    is_run_start = run_boundary_mask(words.hashes)
    is_run_start[words.bounds] = True

    def ratio(numerator: np.ndarray, denominator: np.ndarray = n_words) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    variance = ratio(row_sums(words.lengths**2, words.bounds)) - ratio(n_bytes) ** 2
    features = {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(n_words / (counts["line_end"] + 1)),
        "mean_word_length": ratio(n_bytes),
        "word_length_deviation": np.sqrt(np.maximum(variance, 0)),
        "short_word_share": ratio(row_sums(words.lengths <= 3, words.bounds)),
        "repeated_word_share": ratio(row_sums(~is_run_start[:-1], words.bounds)),
        "distinct_word_share": ratio(np.diff(words.distinct_ngrams(1)[1])),
        "distinct_trigram_share": ratio(
            np.diff(words.distinct_ngrams(3)[1]), n_words - 2
        ),
        "upper_case_share": ratio(counts["upper"], counts["upper"] + counts["lower"]),
        "digit_share": ratio(counts["digit"], n_bytes),
        "non_ascii_share": ratio(counts["wide"], n_bytes),
        "symbols_per_word": ratio(counts["symbol"]),
        "stops_per_word": ratio(counts["stop"]),
        "commas_per_word": ratio(counts["comma"]),
        "exclamations_per_word": ratio(counts["exclamation"]),
    }
    return np.column_stack([features[name] for name in FEATURES])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit the quality model on at most ``max_rows`` labelled documents, sampled by id hash.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Multiple labels
    for one id are averaged, and documents are deduplicated by id. With no training examples, every
    text that contains words scores 0.75. Other columns of both tables are ignored.
    """
    doc_id = col(id_column).alias("id")
    id_hash = xxhash64("id")
    labelled = checkpoint(
        labels.filter(col(label_column).isin(0, 1))
        .groupBy(doc_id)
        .agg(avg(label_column).alias("label"))
        .join(documents.select(doc_id).distinct(), "id", "left_semi")
    )
    # Downsample first so that only about 2 * max_rows rows need sorting.
    downsampled = labelled.filter(
        pmod(id_hash, lit(max(1, labelled.count() // (2 * max_rows)))) == 0
    )
    sampled_labels = broadcast(downsampled.orderBy(id_hash, "id").limit(max_rows))

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    features = text_udf(extract_features, "array<double>")(sanitise_text("text"))
    examples = (
        documents.select(doc_id, col(text_column).alias("text"))
        .join(sampled_labels, "id")
        .select("id", "label", features.alias("values"))
        .groupBy("id", "label")
        .agg(F.max("values").alias("values"))
        .toArrow()
        .sort_by("id")
    )
    matrix = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(np.asfortranarray(matrix), examples["label"].to_numpy())


def quality_score(model: AdditiveModel, text_column: str = "text") -> Column:
    """Return the probability that a text is high quality, scored without truncation.

    Null, empty and whitespace-only texts score 0, and identical texts get identical scores. The
    result is a column expression, so rows and other columns are unaffected.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        return pa.array(
            model.predict(features) * (features[:, FEATURES.index("log_words")] > 0)
        )

    return text_udf(score_batch, "double")(sanitise_text(text_column))
