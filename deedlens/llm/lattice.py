"""Subword segmentation lattices with forward and backward passes vectorized across words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from deedlens.llm.batches import find_run_starts, to_bytes
from deedlens.llm.vocabulary import Vocabulary


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte boundaries and edges are pieces.

    The edge arrays ``source``, ``target`` and ``piece`` are sorted by the target's depth (its byte
    offset within the word), then by target. Each step of a pass processes one depth for all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_bytes(words)
        word_indices = np.arange(len(words))
        self.first = offsets[:-1] + word_indices
        self.last = offsets[1:] + word_indices
        self.n_nodes = len(data) + len(words)
        sizes = np.diff(offsets)
        depth = np.arange(self.n_nodes) - np.repeat(self.first, sizes + 1)
        depth = depth.astype(np.min_scalar_type(sizes.max(initial=0)))

        next_bytes = np.insert(data.astype(np.int16), offsets[1:], -1)
        source, target, piece = map(
            np.concatenate, zip(*_generate_edges(vocabulary, next_bytes))
        )
        order = np.argsort(target, kind="stable")
        order = order[np.argsort(depth[target[order]], kind="stable")]
        self.source = source[order]
        self.target = target[order]
        self.piece = piece[order]
        bounds = [*find_run_starts(depth[self.target]), len(order)]
        self._steps = [slice(start, end) for start, end in zip(bounds, bounds[1:])]

    def forward(self, log_probs: np.ndarray, reduce_op: np.ufunc) -> np.ndarray:
        """Compute each node's log score over all paths from the start of its word.

        Pass ``np.maximum`` for the Viterbi score or ``np.logaddexp`` for the marginal probability.
        """
        scores = np.full(self.n_nodes, -np.inf)
        scores[self.first] = 0
        for step in self._steps:
            incoming_scores = scores[self.source[step]] + log_probs[self.piece[step]]
            starts = find_run_starts(self.target[step])
            scores[self.target[step][starts]] = reduce_op.reduceat(
                incoming_scores, starts
            )
        return scores

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``weights``."""
        marginal = self.forward(log_probs, np.logaddexp)
        edge_flow = np.exp(
            marginal[self.source] + log_probs[self.piece] - marginal[self.target]
        )
        node_counts = np.zeros(self.n_nodes)
        node_counts[self.last] = weights
        for step in reversed(self._steps):
            edge_flow[step] *= node_counts[self.target[step]]
            np.add.at(node_counts, self.source[step], edge_flow[step])
        return np.bincount(self.piece, edge_flow, len(log_probs))


def _generate_edges(
    vocabulary: Vocabulary, next_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (source, target, piece) arrays by traversing the trie from all characters at once.

    ``next_bytes`` holds the byte after each node, or -1 at the end of a word.
    """
    is_char_start = (next_bytes & 0xC0) != 0x80
    has_piece = next_bytes < 0
    source = np.flatnonzero(is_char_start & ~has_piece).astype(np.int32)
    state, length = np.zeros(len(source), np.int64), 0
    while len(source):
        transitions = vocabulary.trie_steps.get_indexer(
            (256 * state) | next_bytes[source + length]
        )
        found = transitions >= 0
        source = source[found]
        state = transitions[found] + 1
        length = length + 1
        pieces = vocabulary.trie_pieces[state - 1]
        is_terminal = pieces >= 0
        matched = source[is_terminal]
        yield matched, matched + length, pieces[is_terminal]
        if length <= 4:
            has_piece[matched[_utf8_char_length(next_bytes[matched]) == length]] = True

    char_indices = np.cumsum(is_char_start) - 1
    fallback_nodes = np.flatnonzero(~has_piece[is_char_start][char_indices]).astype(
        np.int32
    )
    yield fallback_nodes, fallback_nodes + 1, vocabulary.byte_pieces[
        next_bytes[fallback_nodes]
    ]


def _utf8_char_length(first_byte: np.ndarray) -> np.ndarray:
    return 1 + (first_byte >= 0xC0) + (first_byte >= 0xE0) + (first_byte >= 0xF0)
