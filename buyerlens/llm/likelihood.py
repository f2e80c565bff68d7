"""Score documents by their marginal probability under a subword unigram model.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices. Its
marginal is the product of the word marginals and the end token probability, so each distinct word
only needs to be scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from buyerlens.llm.batches import lengths_to_offsets, map_texts, row_sums, text_udf
from buyerlens.llm.columns import sanitise_text
from buyerlens.llm.lattice import Vocabulary
from buyerlens.operators.arrow import to_lists
from buyerlens.sources.workspace import checkpoint

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

_LATTICE_BYTES = 128 << 10
_MAX_COMMON_WORD_LENGTH = 64
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_steps: int = 2,
    prior_pieces: float = 10_000,
    max_common_words: int = 300_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``held_out``, token counts and two log10 probabilities.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. ``score``
    marginalises over all segmentations of the words into vocabulary pieces. The set of pieces is
    fixed, but their scores are fitted to the training documents (those not held out) with
    ``em_steps`` iterations of expectation maximisation. The initial scores act as a prior with a
    total pseudocount of ``prior_pieces``. ``base_score`` is a whole-token unigram baseline with
    add-0.5 smoothing, ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the
    total number of training tokens.

    At most ``max_common_words`` frequent words are sent to the tasks for a map-side lookup, which
    keeps them from becoming hot join keys. The rest are joined, so the limit does not affect
    results.

    Null or empty text consists of just the end token, and long texts and words are not truncated.
    Every row is counted and returned, including duplicates and rows with null ids. A null
    ``held_out`` is treated as false. With no training rows, the initial scores are used. Other
    columns are ignored.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitise_text(text_column).alias("text"),
    )
    token_counts = checkpoint(_count_tokens(texts))
    n_train, n_distinct, is_common = _summarise_token_counts(
        token_counts, max_common_words
    )

    log_weights = vocabulary.log_weights
    for _ in range(em_steps):
        piece_counts = _expected_piece_counts(token_counts, vocabulary, log_weights)
        piece_counts += prior_pieces * np.exp(vocabulary.log_weights)
        log_weights = np.log(piece_counts / piece_counts.sum())

    baseline_prob = (col("n_train") + 0.5) / (n_train + 0.5 * (n_distinct + 1))
    token_scores = checkpoint(
        token_counts.select(
            "token",
            is_common.alias("common"),
            (col("n_train") > 0).cast("long").alias("n_known"),
            log10(baseline_prob).alias("base_score"),
            _log10_marginal(vocabulary, log_weights).alias("score"),
        )
    )
    return _sum_per_document(texts, token_scores).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split each text into words plus an end token, returning flattened tokens and offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, _END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten().dictionary_encode(), lengths_to_offsets(
        tokens.value_lengths().to_numpy()
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each distinct token in the training rows (``n_train``) and in all rows (``n_all``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            token_ids = tokens.indices.to_numpy()
            held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            n_all = np.bincount(token_ids)
            n_train = n_all - np.bincount(token_ids[held_out], minlength=len(n_all))
            yield pa.record_batch(
                {"token": tokens.dictionary, "n_train": n_train, "n_all": n_all}
            )

    partial_counts = map_texts(
        texts, count_partition, "token string, n_train long, n_all long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _summarise_token_counts(
    token_counts: DataFrame, max_common_words: int
) -> tuple[int, int, Column]:
    """Return the total and distinct training token counts, and a predicate for common tokens.

    The predicate matches at most ``max_common_words`` of the most frequent tokens.
    """
    frequency_bin = floor(4 * log2("n_all"))
    histogram = token_counts.groupBy(frequency_bin.alias("level")).agg(
        F.count("*").alias("n_tokens"),
        F.sum("n_train").alias("n_train"),
        count_if(col("n_train") > 0).alias("n_distinct"),
    )
    bins = sorted(histogram.collect(), reverse=True)
    cumulative_counts = zip(bins, accumulate(row.n_tokens for row in bins))
    min_bin = min(
        (row.level for row, n in cumulative_counts if n <= max_common_words),
        default=math.inf,
    )
    is_common = (frequency_bin >= min_bin) & (
        octet_length("token") <= _MAX_COMMON_WORD_LENGTH
    )
    return (
        sum(row.n_train for row in bins),
        sum(row.n_distinct for row in bins),
        is_common,
    )


def _expected_piece_counts(
    token_counts: DataFrame, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece and the end token in the training texts (E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for batch in batches:
            is_end = pc.equal(batch["token"], _END_TOKEN)
            piece_counts[-1] += batch["n_train"].filter(is_end).to_numpy().sum()
            words = batch.filter(pc.invert(is_end))
            lattice = vocabulary.lattice(words["token"])
            piece_counts += lattice.expected_uses(
                log_weights, words["n_train"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    train_counts = token_counts.filter(col("n_train") > 0).select("token", "n_train")
    partial_counts = map_texts(
        train_counts, run_e_step, "piece long, uses double", "token", _LATTICE_BYTES
    )
    piece_counts = np.zeros(len(log_weights))
    for piece, count in partial_counts.groupBy("piece").sum("uses").collect():
        piece_counts[piece] = count
    return piece_counts


def _log10_marginal(vocabulary: Vocabulary, log_weights: np.ndarray) -> Column:
    def compute_log_marginals(words: pa.Array) -> pa.Array:
        return pa.array(vocabulary.lattice(words).log_marginals(log_weights))

    word_log_prob = text_udf(compute_log_marginals, "double", _LATTICE_BYTES)("token")
    return when(col("token") == _END_TOKEN, float(log_weights[-1])).otherwise(
        word_log_prob
    ) / math.log(10)


def _sum_per_document(texts: DataFrame, token_scores: DataFrame) -> DataFrame:
    """Sum scores per document, with a map-side lookup for common tokens and a join for the rest."""
    common_scores = (
        token_scores.filter("common").drop("common").toArrow().combine_chunks()
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(common_scores[name].to_numpy(), 0) for name in _SUM_COLUMNS
        }
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            indices = (
                pc.index_in(tokens.dictionary, common_scores["token"])
                .fill_null(-1)
                .to_numpy()
            )
            indices = indices[tokens.indices.to_numpy()]
            rare_tokens = tokens.filter(pa.array(indices < 0)).dictionary_decode()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(offsets),
                    **{
                        name: row_sums(values[name][indices], offsets)
                        for name in _SUM_COLUMNS
                    },
                    "rare": to_lists(rare_tokens, row_sums(indices < 0, offsets)),
                }
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,"
        " score double, rare array<string>"
    )
    partial_sums = map_texts(texts, sum_common_scores, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_sums = checkpoint(partial_sums)
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("token"))
        .join(token_scores.filter(~col("common")), "token")
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS])
    )
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
