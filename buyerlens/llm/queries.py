"""Queries that run each corpus operator with production settings on a data directory's full tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    nullif,
    sha2,
    size,
)

from buyerlens.llm.additive_model import AdditiveModel
from buyerlens.llm.columns import in_fold
from buyerlens.llm.decontamination import mark_contamination
from buyerlens.llm.jaccard_join import find_similar_groups
from buyerlens.llm.language import declared_language, identify_languages, visible_text
from buyerlens.llm.language_profiles import LanguageProfiles
from buyerlens.llm.lattice import Vocabulary
from buyerlens.llm.likelihood import score_documents
from buyerlens.llm.packing import split_into_pieces, pack_pieces
from buyerlens.llm.permutation_index import PermutationIndex
from buyerlens.llm.quality import fit_quality, quality_score
from buyerlens.llm.style_tree import extract_main_text
from buyerlens.llm.tokens import Encoder, count_tokens
from buyerlens.llm.warc import fetch_records, write_archive
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import scratch_folder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 2
MIN_QUALITY = 0.7

# (number of folds, index of the fold held out from training)
_TEXT_FOLD = (5, 1)
_QUALITY_FOLD = (4, 2)


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations.

    One fifth of the documents are held out from training.
    """
    vocabulary = Vocabulary.from_file(_tokenizer_path(tokenizer_dir, PIECE_FILE))
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, vocabulary, in_fold("doc_id", *_TEXT_FOLD))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC bundles, read them back and return the record metadata."""
    output_dir = output or scratch_folder(spark, "warc")
    index = write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return fetch_records(index, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    encoder = Encoder.from_file(_tokenizer_path(tokenizer_dir, BYTE_PAIR_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), encoder).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 1024-token training sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using its host's style tree to remove boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id",
        in_fold("doc_id", *_QUALITY_FOLD).alias("held_out"),
        quality_score(fit_quality_model(spark, data_dir)).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page; each row has a ``doc_id`` or ``page_id``.

    Pages are classified by text, markup and URL, and documents by text and source. ``lang`` is used
    only as the training label for documents that are not held out, never as a prediction input.
    """
    held_out = in_fold("doc_id", *_TEXT_FOLD)
    documents = read_table(spark, data_dir, "documents")
    profiles = LanguageProfiles.fit(documents.filter(~held_out))
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        lit(True).alias("held_out"),
        visible_text("html").alias("text"),
        col("url").alias("address"),
        nullif(declared_language("html"), lit("")).alias("declared"),
    )
    texts = documents.select(
        "doc_id", held_out.alias("held_out"), "text", col("source").alias("address")
    ).unionByName(pages, allowMissingColumns=True)
    return identify_languages(texts, profiles, "text", "declared", "address").select(
        "doc_id",
        "page_id",
        "held_out",
        "language",
        "confidence",
        "text_language",
        "declared",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark; summarise matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return mark_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the quality model on the tables in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *_QUALITY_FOLD)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to sequences, replacing their token ids with a CRC32 checksum."""
    encoder = Encoder.from_file(_tokenizer_path(tokenizer_dir, BYTE_PAIR_FILE))
    pieces = split_into_pieces(documents, encoder, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
