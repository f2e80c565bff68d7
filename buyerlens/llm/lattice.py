"""Segmentation lattices of words over a subword vocabulary (Kudo, 2018)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from buyerlens.llm.batches import lengths_to_offsets, concat_ranges, to_utf8_ragged

# Initial probability of the end-of-text token, before it is re-estimated from a corpus.
_END_SHARE = 0.001


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces and their natural log probabilities, with the end token last.

    ``steps[i]`` encodes the transition to state ``i + 1`` as ``state * 256 + byte``.
    """

    steps: pd.Index
    piece_of_state: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> Vocabulary:
        """Build from positive piece weights, adding missing single bytes at the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in weights:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        piece_of_state[terminal_states] = np.arange(len(weights))

        probs = np.array(list(weights.values()), float)
        probs = np.append(probs / probs.sum() * (1 - _END_SHARE), _END_SHARE)
        return cls(pd.Index(list(transitions)), piece_of_state, np.log(probs))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model, replacing its word boundary marker with a space.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in reserved_checks)
        ]
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        return cls.from_weights(dict(zip(pieces, weights)))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build a lattice by matching pieces at every byte offset of each space-prefixed word."""
        data, offsets = to_utf8_ragged(words)
        n_nodes = np.diff(offsets) + 2
        node_offsets = lengths_to_offsets(n_nodes)
        first = node_offsets[:-1]
        last = node_offsets[1:] - 1
        next_byte = np.full(node_offsets[-1], ord(" "), np.int64)
        next_byte[concat_ranges(first + 1, n_nodes - 2)] = data
        next_byte[last] = -1

        edges = [np.zeros((3, 0), np.int64)]
        start = stop = np.arange(node_offsets[-1])
        state = np.zeros_like(start)
        while len(start):
            state = self.steps.get_indexer(state << 8 | next_byte[stop]) + 1
            active = np.flatnonzero(state)
            start = start[active]
            stop = stop[active] + 1
            state = state[active]
            piece = self.piece_of_state[state]
            matches = np.flatnonzero(piece >= 0)
            edges.append((start[matches], stop[matches], piece[matches]))
        start, stop, piece = map(np.concatenate, zip(*edges))

        depth_dtype = np.min_scalar_type(n_nodes.max(initial=0))
        depth = concat_ranges(np.zeros_like(first), n_nodes).astype(depth_dtype)[start]
        order = np.argsort(depth, kind="stable")
        layers = lengths_to_offsets(np.bincount(depth))
        return Lattice(
            start[order],
            stop[order],
            piece[order],
            layers,
            first,
            last,
            node_offsets[-1],
        )


@dataclass(frozen=True)
class Lattice:
    """A DAG of byte boundaries (nodes) and pieces (edges), layered by start offset in the word."""

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    layers: np.ndarray
    first: np.ndarray
    last: np.ndarray
    n_nodes: int

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        return self._forward(log_weights[self.piece])[self.last]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        edge_weights = log_weights[self.piece]
        forward = self._forward(edge_weights)
        backward = np.full(self.n_nodes, -np.inf)
        backward[self.last] = np.log(word_counts) - forward[self.last]
        for end, begin in pairwise(self.layers[::-1].tolist()):
            path_scores = backward[self.stop[begin:end]] + edge_weights[begin:end]
            np.logaddexp.at(backward, self.start[begin:end], path_scores)
        edge_counts = np.exp(forward[self.start] + edge_weights + backward[self.stop])
        return np.bincount(self.piece, edge_counts, len(log_weights))

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        forward = np.full(self.n_nodes, -np.inf)
        forward[self.first] = 0
        for begin, end in pairwise(self.layers.tolist()):
            stop = self.stop[begin:end]
            path_scores = forward[self.start[begin:end]] + edge_weights[begin:end]
            forward[stop] = np.logaddexp(forward[stop], path_scores)
        return forward
