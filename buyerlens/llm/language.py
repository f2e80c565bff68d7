"""Identify languages by Bayesian fusion of text, markup, top-level domain (TLD) and host.

The posterior of a language is proportional to the product of three factors:

* the likelihood of the text;
* the likelihood of the declared language, with its reliability estimated from the corpus;
* a hierarchical prior, smoothed from the corpus down through TLD and domain to the host.

The prior is built by grouped aggregation of text-only language probabilities (votes). Each row's
own vote is subtracted to avoid double counting. Texts are scored once and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from buyerlens.functions.text import row_hash
from buyerlens.llm.batches import text_udf
from buyerlens.llm.columns import extract_host, sanitise_text
from buyerlens.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    language_code,
)
from buyerlens.operators.arrow import to_lists, to_matrix
from buyerlens.operators.joins import lookup_join, sparse_join
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates

# Country-code TLDs whose sites are predominantly in one language.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_TLD_ODDS = 20
_MAX_RELIABILITY = 0.99

_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([a-z-]+)"""
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)[^<>]*>?|<[^<>]*>|&#?\w+;"
)
_PREDICTION_SCHEMA = "language string, confidence double, text_language string"


def declared_language(html: str | Column) -> Column:
    """Extract the ``lang`` attribute of the root element, or an empty string if it is missing."""
    return regexp_extract(sanitise_text(html), _HTML_LANG_PATTERN, 1)


def visible_text(html: str | Column) -> Column:
    """Strip tags, scripts, styles, comments and character references from HTML."""
    return regexp_replace(sanitise_text(html), _MARKUP_PATTERN, " ")


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    declared: str | None = None,
    address: str | None = None,
    smoothing: float = 5.0,
) -> DataFrame:
    """Replace the ``text`` column with ``language``, ``confidence`` and ``text_language``.

    These hold the most likely language, its posterior probability, and the prediction from the full
    text alone. ``declared`` names a column of language tags, and ``address`` a column of URLs or
    hostnames. Each level of the prior weights its parent level as ``smoothing`` rows.

    Text that matches no profile is labelled ``und``. Text that is null, empty or has no letters is
    ``und`` with confidence 0. Null or unknown declarations are ignored, and rows without an address
    are grouped as one host. Ties are broken alphabetically. Duplicate rows are all counted and
    retained, and empty input gives empty output. Other columns pass through, except that any named
    like the three output columns are overwritten.
    """
    row_without_text = struct("*").withField(text, lit(0)).alias("row")
    predictions = _predict_language(
        df.select(row_without_text, *_language_signals(text, declared, address)),
        profiles,
        smoothing,
    )
    dropped_columns = (text.lower(), *predictions.select("verdict.*").columns)
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in dropped_columns
    ]
    return predictions.select(*passthrough_columns, "verdict.*")


def filter_by_language(
    df: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    declared: str | None = None,
    address: str | None = None,
    smoothing: float = 5.0,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with at least ``min_confidence``.

    Rows are returned unchanged. ``languages`` defaults to every language with a profile; if there
    are no profiles, all rows whose text contains letters are kept.
    """
    if languages is None:
        languages = profiles.languages[:-1] or [UNDETERMINED]
    prediction = col("verdict")
    is_accepted = prediction.language.isin(*languages) & (
        prediction.confidence >= min_confidence
    )
    signals = _language_signals(text, declared, address)
    key = row_hash(signals)
    predictions = _predict_language(
        df.select(key.alias("row"), *signals), profiles, smoothing
    )
    rejected_keys = (
        predictions.filter(~is_accepted)
        .selectExpr("row AS key", "true AS rejected")
        .distinct()
    )
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    return (
        sparse_join(keyed, rejected_keys, ["key"])
        .filter(isnull("rejected"))
        .select("row.*")
    )


def _language_signals(
    text: str, declared: str | None, address: str | None
) -> list[Column]:
    """Return non-null columns for the text, declared language and host."""
    return [
        sanitise_text(text),
        language_code(declared or lit("")),
        extract_host(address or lit("")),
    ]


def _predict_language(
    signals: DataFrame, profiles: LanguageProfiles, smoothing: float
) -> DataFrame:
    """Given a ``row`` column followed by the three signals, return ``row`` and its ``verdict``."""
    languages = profiles.languages

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = profiles.log_likelihoods(texts)
        lengths = np.full(len(texts), len(languages))
        columns = [
            to_lists(values.ravel(), lengths)
            for values in (scores, _text_votes(scores))
        ]
        return pa.StructArray.from_arrays(columns, ["logs", "votes"])

    text_scores = text_udf(score_texts, "logs array<double>, votes array<double>")(
        "text"
    )
    evidence = checkpoint(
        signals.toDF("row", "text", "claim", "host")
        .withColumns(
            {"claim": _language_index(col("claim"), languages), "weighed": text_scores}
        )
        .select("row", "claim", "host", "weighed.*")
    )
    hosts, corpus_totals = _aggregate_host_votes(evidence, languages)
    corpus_votes = np.array(corpus_totals["votes"], float)
    reliability = (corpus_totals["n_agreeing"] + 0.9 * smoothing) / (
        corpus_totals["n_claims"] + smoothing
    )
    reliability = min(max(reliability, 1 / len(languages)), _MAX_RELIABILITY)
    declared_odds = reliability / (1 - reliability) * max(len(languages) - 1, 1)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(
        scores: pa.Array,
        declared_index: pa.Array,
        tld_index: pa.Array,
        *level_votes: pa.Array,
    ) -> pa.Array:
        def build_odds_matrix(indices: pa.Array, odds: float) -> np.ndarray:
            return np.where(
                indices.to_numpy()[:, None] == np.arange(len(languages)), odds, 1
            )

        log_likelihoods = to_matrix(scores)
        row_votes = _text_votes(log_likelihoods)
        prior = _normalise_rows(
            (np.maximum(corpus_votes - row_votes, 0) + 1)
            * build_odds_matrix(tld_index, _TLD_ODDS)
        )
        for votes in level_votes:
            prior = _normalise_rows(
                np.maximum(to_matrix(votes) - row_votes, 0) + smoothing * prior
            )
        posterior = _softmax(
            log_likelihoods
            + np.log(prior * build_odds_matrix(declared_index, declared_odds))
        )

        has_letters = log_likelihoods.any(axis=1)
        codes = np.array(languages)
        fields = {
            "language": codes[np.where(has_letters, posterior.argmax(axis=1), -1)],
            "confidence": posterior.max(axis=1) * has_letters,
            "text_language": codes[np.where(has_letters, row_votes.argmax(axis=1), -1)],
        }
        return pa.record_batch(fields).to_struct_array()

    prediction = predict(
        "logs", "claim", "usual", "suffix_votes", "domain_votes", "host_votes"
    )
    joined = lookup_join(evidence, hosts, ["host"], stored=True)
    return joined.select("row", prediction.alias("verdict"))


def _aggregate_host_votes(
    evidence: DataFrame, languages: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return the host, domain and TLD vote totals for each host, and the corpus totals."""
    vote_sums = array(
        [zeroifnull(F.sum(get("votes", i))) for i in range(len(languages))]
    )
    agreement = when(array_max("votes") > 0, get("votes", "claim"))
    hosts = (
        evidence.groupBy("host")
        .agg(
            count(agreement).alias("n_claims"),
            F.sum(agreement).alias("n_agreeing"),
            vote_sums.alias("votes"),
        )
        .withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 1))
        .withColumn("suffix", substring_index("domain", ".", -1))
    )
    aggregates = {name: zeroifnull(F.sum(name)) for name in ("n_claims", "n_agreeing")}
    hosts, corpus_totals = checkpoint_with_aggregates(
        hosts, votes=vote_sums, **aggregates
    )

    hierarchy = hosts.select(
        "host", "domain", "suffix", col("votes").alias("host_votes")
    )
    for level in ("suffix", "domain"):
        level_votes = hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        hierarchy = lookup_join(hierarchy, level_votes, [level])
    tld_languages = [
        when(col("suffix").isin(*tlds), code)
        for code, tlds in _TLDS_BY_LANGUAGE.items()
    ]
    hierarchy = hierarchy.withColumn(
        "usual", _language_index(coalesce(*tld_languages, lit("")), languages)
    )
    return hierarchy.drop("domain", "suffix"), corpus_totals


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the zero-based index of a language, or -1 if it has no profile."""
    known_languages = array([lit(code) for code in languages[:-1]]).cast(
        "array<string>"
    )
    return (array_position(known_languages, language) - 1).cast("int")


def _text_votes(log_likelihoods: np.ndarray) -> np.ndarray:
    """Return text-only language probabilities, or all zeros for a text without letters."""
    return _softmax(log_likelihoods) * log_likelihoods.any(axis=1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalise_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
