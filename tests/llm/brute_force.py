"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def in_fold(row_id: int | None, n_folds: int, fold: int) -> bool:
    return row_id is not None and zlib.crc32(str(row_id).encode()) % n_folds == fold


def ngrams(tokens: Sequence[str], length: int) -> set[tuple[str, ...]]:
    starts = range(max(1, len(tokens) - length + 1)) if tokens else ()
    return {tuple(tokens[start : start + length]) for start in starts}


def links(sets: Sequence[set], threshold_pct: int = 75) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair meeting the threshold, keyed by index pair."""
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            union = len(left) + len(right) - overlap
            if 100 * overlap >= threshold_pct * union:
                similarities[i, j] = overlap / union
    return similarities


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    node_components = [{node} for node in range(n_nodes)]
    for i, j in edges:
        if node_components[i] is not node_components[j]:
            merged = node_components[i] | node_components[j]
            for node in merged:
                node_components[node] = merged
    return node_components


def near_duplicate_groups(
    documents: Sequence[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in documents]
    sets = [ngrams(tokenize(text), shingle_size) for _, text in documents]
    return [
        (
            doc_id,
            len(shingles),
            min((ids[i] for i in group if ids[i] is not None), default=None),
        )
        for doc_id, shingles, group in zip(
            ids, sets, components(len(sets), links(sets, threshold_pct))
        )
    ]


def link_counts(documents: Sequence[tuple]) -> list[tuple]:
    """Return (id, smallest id with identical shingles, similarity link count) per document."""
    sets = [frozenset(ngrams(tokenize(text), 5)) for _, text in documents]
    ids_by_shingles = defaultdict(list)
    for (doc_id, _), shingles in zip(documents, sets):
        if shingles and doc_id is not None:
            ids_by_shingles[shingles].append(doc_id)
    n_links = Counter(index for pair in links(sets) for index in pair)
    return [
        (doc_id, min(ids_by_shingles[sets[index]], default=doc_id), n_links[index])
        for index, (doc_id, _) in enumerate(documents)
    ]


def contamination(documents: Iterable[tuple], items: Iterable[tuple]) -> list[tuple]:
    """Return (id, word count, matched positions, item ids, contamination flag) per document."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text, pattern), 13):
            ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in documents:
        tokens = tokenize(text, pattern)
        match_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in ngram_index:
                    match_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        is_contaminated = bool(match_positions) and 20 * len(match_positions) >= len(
            tokens
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sorted(match_positions),
                sorted(map(str, item_ids - {None})),
                is_contaminated,
            )
        )
    return results


def chunk_documents(
    documents: Iterable[tuple], encode: Callable, max_tokens: int
) -> list[tuple]:
    """Return (document id, chunk index, start, length, token ids as bytes) per chunk."""
    chunks = []
    for doc_id, text in documents:
        token_ids = np.array([*encode(text), 2], "<u4")
        stops = sorted(range(len(token_ids), 0, -max_tokens))
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return chunks
