"""SentencePiece encoding and decoding, with N-best segmentation of each full text.

A forward Viterbi pass scores every node of the piece lattice. A backward A* search then uses these
scores as an exact heuristic, so complete paths are dequeued best first (Nagata, 1994).

A text is split at every boundary that no piece can span, so its lattice is a chain of word
lattices, and each distinct word in a batch is scored once. The N best paths can deviate from the
best one only in the N - 1 words with the lowest deviation cost, so the search is restricted to
those words regardless of text length.

Paths are ranked by the sum of their pieces' log probabilities. For a BPE model, the best path is a
valid encoding, but may differ from the result of applying the merges in order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from deedlens.llm.batches import (
    BroadcastModel,
    EncodedWords,
    prepend_space,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_batches,
    to_bytes,
)
from deedlens.llm.lattice import Lattice
from deedlens.llm.vocabulary import Vocabulary

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "piece_ids": _IDS_TYPE})
_NBEST_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece_ids": _IDS_TYPE,
        "nbest": _NBEST_TYPE,
        "round_trip": pa.bool_(),
    }
)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Return ``doc_id``, the best ``piece_ids``, ``nbest`` and ``round_trip`` for each input row.

    ``nbest`` holds up to ``n_best`` segmentations, best first, each as its natural-log ``score`` and
    its ``edits`` relative to the best one; :func:`nth_best` applies them. ``round_trip`` indicates
    whether decoding reproduces the text exactly, which is always the case with byte fallback.

    A null text returns nulls, and an empty text returns a single empty segmentation. Ties are broken
    in favour of the shorter last piece. The result depends only on the full ``text``, so null ids,
    duplicate rows and other columns have no effect. Empty input returns an empty result.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    broadcast_vocab = BroadcastModel(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"]
            search = _ViterbiSearch(broadcast_vocab.value, texts)
            ids = pc.if_else(texts.is_valid(), search.best_paths(), None)
            nbest = [
                search.n_best(row_index, n_best) if is_valid else None
                for row_index, is_valid in enumerate(texts.is_valid().to_pylist())
            ]
            round_trip = pc.equal(
                _decode(broadcast_vocab.value, ids), texts.cast(pa.large_binary())
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, nbest, round_trip], schema=_ENCODED_SCHEMA
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``. Nulls are preserved.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 byte sequences
    are replaced with U+FFFD.
    """
    broadcast_vocab = BroadcastModel(encoded_df.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _decode(broadcast_vocab.value, batch["piece_ids"]).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "data": data})

    ids_df = encoded_df.select(col("doc_id").cast("long"), "piece_ids")
    text = make_valid_utf8(col("data").cast("string")).alias("text")
    return ids_df.mapInArrow(decode_batches, "doc_id long, data binary").select(
        "doc_id", text
    )


def nth_best(rank: int) -> Column:
    """Return the piece ids of the segmentation at zero-based ``rank``, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        prefix = F.slice(ids, 1, edit["start"])
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(prefix, edit["piece_ids"], suffix)

    return aggregate(reverse(get("nbest", rank)["edits"]), col("piece_ids"), apply_edit)


class _ViterbiSearch:
    """Viterbi scoring and N-best path search for a batch of texts.

    An edge's *slack* is the score lost by reaching its target via that edge instead of the best one.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.words = words = _pretokenise(vocabulary, texts)
        self.lattice = lattice = Lattice(vocabulary, words.distinct)
        node_scores = lattice.forward(vocabulary.log_probs, np.maximum)
        self.scores = words.sum_per_text(node_scores[lattice.last])
        incoming_scores = (
            node_scores[lattice.source] + vocabulary.log_probs[lattice.piece]
        )
        self.slack = node_scores[lattice.target] - incoming_scores

        starts = find_run_starts(lattice.target)
        self.first_edge, self.n_edges = np.zeros((2, lattice.n_nodes), np.int32)
        self.first_edge[lattice.target[starts]] = starts
        self.n_edges[lattice.target[starts]] = np.diff(
            starts, append=len(lattice.target)
        )
        self.paths, self.least_loss = self._trace_back()
        self.path_sizes = pc.list_value_length(self.paths).to_numpy()
        self.piece_offsets = sizes_to_offsets(self.path_sizes[words.codes])

    def _trace_back(self) -> tuple[pa.Array, np.ndarray]:
        """Return each word's best path and the minimum slack of any other edge into that path."""
        lattice = self.lattice
        piece_by_node = np.full(lattice.n_nodes, -1, np.int32)
        min_slack = np.full(len(lattice.last), np.inf)
        word_ids = np.arange(len(lattice.last))
        nodes = lattice.last
        while len(word_ids):
            edges = concat_ranges(self.first_edge[nodes], self.n_edges[nodes])
            starts = sizes_to_offsets(self.n_edges[nodes])[:-1]
            slack = self.slack[edges]
            zero_slack = np.flatnonzero(slack == 0)
            selected = zero_slack[np.searchsorted(zero_slack, starts)]
            slack[selected] = np.inf
            min_slack[word_ids] = np.minimum(
                min_slack[word_ids], np.minimum.reduceat(slack, starts)
            )
            nodes = lattice.source[edges[selected]]
            piece_by_node[nodes] = lattice.piece[edges[selected]]
            is_active = nodes > lattice.first[word_ids]
            word_ids = word_ids[is_active]
            nodes = nodes[is_active]
        offsets = sizes_to_offsets(piece_by_node >= 0)[
            np.append(lattice.first, lattice.n_nodes)
        ]
        return (
            pa.ListArray.from_arrays(offsets, piece_by_node[piece_by_node >= 0]),
            min_slack,
        )

    def best_paths(self) -> pa.Array:
        """Return the piece ids of each text's best path."""
        pieces = self.paths.take(self.words.codes).flatten()
        return pa.ListArray.from_arrays(self.piece_offsets[self.words.offsets], pieces)

    def n_best(self, row_index: int, n_paths: int) -> list[tuple]:
        """Return the score and edits of up to ``n_paths`` best paths for one text."""
        begin, end = self.words.offsets[row_index : row_index + 2]
        loss_order = np.argsort(
            self.least_loss[self.words.codes[begin:end]], kind="stable"
        )
        positions = begin + np.sort(loss_order[: n_paths - 1])
        word_ids = self.words.codes[positions].tolist()
        starts = (self.piece_offsets[positions] - self.piece_offsets[begin]).tolist()
        top_paths = list(islice(self._a_star(word_ids), n_paths))
        best_score = self.scores.item(row_index)
        best_path = top_paths[0][1]

        def compute_edits(path: list[list[int]]) -> list[tuple]:
            return [
                (start, start + len(old), new)
                for start, old, new in zip(starts, best_path, path)
                if old != new
            ]

        return [(best_score - loss, compute_edits(path)) for loss, path in top_paths]

    def _a_star(
        self, word_ids: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a sequence of words, best first, as (loss, pieces per word).

        A hypothesis is a path suffix, stored as a linked list whose tail is shared with other
        hypotheses. Its score plus the Viterbi score of its first node equals the best score minus
        the accumulated slack, so the priority queue is ordered by that slack. Ties are broken in
        LIFO order.
        """
        lattice, tiebreaker = self.lattice, count(0, -1)
        queue = [(0.0, next(tiebreaker), len(word_ids), None, None)]
        while queue:
            loss, _, index, node, path = heapq.heappop(queue)
            if node is None or node == lattice.first.item(word_ids[index]):
                if index == 0:
                    yield loss, _group_pieces_by_word(path, len(word_ids))
                    continue
                index -= 1
                node = lattice.last.item(word_ids[index])
            first_edge = self.first_edge.item(node)
            for edge in reversed(
                range(first_edge, first_edge + self.n_edges.item(node))
            ):
                extended = (
                    lattice.source.item(edge),
                    (index, lattice.piece.item(edge), path),
                )
                heapq.heappush(
                    queue,
                    (loss + self.slack.item(edge), next(tiebreaker), index, *extended),
                )


def _group_pieces_by_word(path: tuple | None, n_words: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        index, piece, path = path
        pieces[index].append(piece)
    return pieces


def _pretokenise(vocabulary: Vocabulary, texts: pa.Array) -> EncodedWords:
    """Split at byte boundaries that no piece spans, after prepending a space as SentencePiece does."""
    is_non_empty = pc.greater(pc.binary_length(texts), 0).fill_null(False)
    data, offsets = to_bytes(pc.if_else(is_non_empty, prepend_space(texts), ""))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjoins[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    pieces = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(pieces, 0), pc.less(pieces, len(vocabulary.surfaces))
    )
    surfaces = vocabulary.surfaces.take(
        pc.if_else(in_vocabulary, pieces, None)
    ).fill_null(b"")
    data, offsets = to_bytes(surfaces)
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = from_bytes(data, offsets[sizes_to_offsets(sizes)])
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(ids.is_valid(), texts, None)
