"""Detect benchmark passages in a corpus by winnowing, using only built-in DataFrame functions.

Each run of ``span`` words is fingerprinted by the minimum hash of its k-grams (Schleimer,
Wilkerson and Aiken, 2003). Adjacent runs usually share a fingerprint, so a text has few distinct
ones, and two texts with ``span`` consecutive words in common are guaranteed to share one. Each
matching fingerprint is expanded to candidate windows, which are then compared word for word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from buyerlens.llm.columns import ascii_lower, row_key, sanitise_text
from buyerlens.operators.joins import lookup_join, bloom_prefilter, sparse_join
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Runs per winnowing block. The expressions are unrolled because Spark has no codegen for lambdas.
_BLOCK_SIZE = 8

# Shorter windows are winnowed separately, so that fingerprints of longer ones stay selective.
_MIN_PHRASE_WORDS = 4


class _Winnowing(NamedTuple):
    """Winnowing config: runs of ``span`` words are fingerprinted by their ``k``-grams."""

    span: int
    k: int


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to every document.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. A window is ``window_words`` consecutive words of
    a benchmark item, or the whole item if it is shorter. A hit is a document word covered by a
    matching window. ``spans`` lists the runs of hits as zero-based ranges with an exclusive
    ``stop``, and ``item_ids`` lists the matched items as sorted strings. A document is contaminated
    if it has hits and they make up at least ``min_percent`` percent of its words.

    Null and empty texts have no words or windows, and long texts are not truncated. Duplicate rows
    each get their own result, even with null or duplicate ids. Duplicate items count once, and an
    item with a null id produces hits but is omitted from ``item_ids``. Either input may be empty.
    Existing columns named like the five output columns are replaced; all others pass through.
    """
    joined = _with_hits(
        documents, benchmark, window_words, min_percent, id_column, text_column
    )
    new_columns = {
        "n_words": size(_split_words(sanitise_text(col("document")[text_column]))).cast(
            "long"
        ),
        "n_hit": coalesce("n_hit", lit(0)).cast("long"),
        "spans": coalesce("spans", array()),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": coalesce("contaminated", lit(False)),
    }
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in new_columns
    ]
    return joined.select(
        *[col("document")[name].alias(name) for name in passthrough_columns],
        *[value.alias(name) for name, value in new_columns.items()],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving all columns unchanged."""
    joined = _with_hits(
        documents, benchmark, window_words, min_percent, id_column, text_column
    )
    return joined.filter(~col("contaminated").eqNullSafe(True)).select("document.*")


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Wrap each row in a ``document`` struct and left join its hit summary."""
    join_key = row_key(id_column, text_column).alias("key")
    texts = documents.select(
        join_key, _split_words(ascii_lower(sanitise_text(text_column))).alias("words")
    )
    hits = _summarise_hits(
        _find_window_matches(texts, benchmark, window_words), min_percent
    )
    keyed_documents = documents.select(join_key, struct("*").alias("document"))
    return sparse_join(keyed_documents, hits, ["key"])


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return window matches with ``key``, ``n_words``, ``start``, ``length`` and ``item_id``."""
    windows, stats = checkpoint_with_aggregates(
        _build_benchmark_windows(benchmark, window_words),
        lengths=collect_set(size("context")),
    )
    config_by_length = _choose_winnowings({window_words, *stats["lengths"]})
    configs = sorted(set(config_by_length.values()))
    config_indices = {
        length: configs.index(config) for length, config in config_by_length.items()
    }
    config_idx = coalesce(
        *[when(size("context") == n, i) for n, i in config_indices.items()]
    )
    windows = checkpoint(
        _with_fingerprints(windows, configs, 1).select(
            get("minima", config_idx).alias("fingerprint"),
            array_join("context", " ").alias("window"),
            "item_id",
        )
    )

    blocks = _with_fingerprints(
        _split_into_blocks(texts, window_words), configs, _BLOCK_SIZE
    )
    fingerprints = blocks.withColumn(
        "fingerprint", explode_outer(array_distinct("minima"))
    )
    benchmark_fingerprints = windows.select("fingerprint").distinct()
    # The Bloom filter avoids shuffling the corpus when the benchmark is too large to broadcast.
    candidates = bloom_prefilter(fingerprints, benchmark_fingerprints, ["fingerprint"])
    matched = lookup_join(
        candidates, benchmark_fingerprints, ["fingerprint"], "left_semi"
    )
    return lookup_join(
        _expand_candidate_windows(matched, config_indices),
        windows,
        ["fingerprint", "window"],
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each benchmark item, with their words in ``context``."""
    items = benchmark.select(
        col("item_id").cast("string"),
        _split_words(ascii_lower(sanitise_text("text"))).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.withColumn("start", explode_outer(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("context"))
        .filter(size("context") > 0)
        .distinct()
    )


def _choose_winnowings(lengths: set[int]) -> dict[int, _Winnowing]:
    """Map each window length to one of at most three winnowing configs with ``span <= length``."""

    def tier(length: int) -> tuple[bool, bool]:
        return length >= _MIN_PHRASE_WORDS, length == max(lengths)

    spans = {n: min(m for m in lengths if tier(m) == tier(n)) for n in sorted(lengths)}
    return {
        n: _Winnowing(span, min(span, max(3, span // 2))) for n, span in spans.items()
    }


def _split_into_blocks(texts: DataFrame, window_words: int) -> DataFrame:
    """Split texts into overlapping blocks whose ``context`` covers all windows starting in them."""
    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(_BLOCK_SIZE))
    return texts.withColumn("block", explode_outer(starts)).select(
        "key",
        "block",
        size("words").alias("n_words"),
        F.slice("words", col("block") + 1, _BLOCK_SIZE + window_words - 1).alias(
            "context"
        ),
    )


def _with_fingerprints(
    blocks: DataFrame, configs: Sequence[_Winnowing], n_runs: int
) -> DataFrame:
    """Add ``minima``, the fingerprints of the first ``n_runs`` runs of ``context`` per config."""
    n_words = n_runs - 1 + max(config.span for config in configs)
    word_hashes = [xxhash64(get("context", i)) for i in range(n_words)]
    word_cols = [get("word_hashes", i) for i in range(n_words)]
    gram_hashes, minima = [], []
    for span, k in configs:
        n_grams = span - k + 1
        grams = [
            get("gram_hashes", len(gram_hashes) + i)
            for i in range(n_runs - 1 + n_grams)
        ]
        gram_hashes += [xxhash64(*word_cols[i : i + k]) for i in range(len(grams))]
        minima += [
            least(*grams[i : i + n_grams]) if n_grams > 1 else grams[i]
            for i in range(n_runs)
        ]
    return (
        blocks.withColumn("word_hashes", array(word_hashes))
        .withColumn("gram_hashes", array(gram_hashes))
        .select(*blocks.columns, array(minima).alias("minima"))
    )


def _expand_candidate_windows(
    blocks: DataFrame, config_indices: Mapping[int, int]
) -> DataFrame:
    """Expand blocks into the windows of each length whose first run has the matched fingerprint."""
    window_structs = ", ".join(
        f"struct({offset} AS place, {length} AS length, {config_idx * _BLOCK_SIZE + offset} AS run)"
        for length, config_idx in config_indices.items()
        for offset in range(_BLOCK_SIZE)
    )
    start = col("block") + col("place")
    return (
        blocks.selectExpr("*", f"inline(array({window_structs}))")
        .filter(get("minima", "run") == col("fingerprint"))
        .filter(start + col("length") <= col("n_words"))
        .select(
            "key",
            "n_words",
            "fingerprint",
            start.alias("start"),
            "length",
            array_join(F.slice("context", col("place") + 1, "length"), " ").alias(
                "window"
            ),
        )
    )


def _summarise_hits(matches: DataFrame, min_percent: int) -> DataFrame:
    """Aggregate matches to one row per text with hits.

    The collected sets are bounded by the text's word count and the number of benchmark items.
    """
    texts = matches.groupBy("key", "n_words").agg(
        collect_set(struct("start", "length")).alias("found"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_ranges = transform("found", lambda m: sequence(m.start, m.start + m.length - 1))
    texts = texts.withColumn("hit", sort_array(array_distinct(flatten(hit_ranges))))

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~get("hit", i + step).eqNullSafe(pos + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("stop"))

    n_hit = size("hit").cast("long")
    return texts.select(
        "key",
        "item_ids",
        n_hit.alias("n_hit"),
        zip_with(find_boundaries(-1), find_boundaries(1), build_span).alias("spans"),
        (100 * n_hit >= min_percent * col("n_words").cast("long")).alias(
            "contaminated"
        ),
    )
