"""The pieces and scores of an existing SentencePiece model, as arrays that tasks can share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

SPACE_MARKER = "▁"
# The shift of Mandelbrot's rank-frequency law, p = 1 / (rank + shift).
RANK_SHIFT = 2.7


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's bytes and natural-log probability, and a trie over the ordinary pieces.

    Trie node ``i + 1`` is reached by ``trie_steps[i]``, which is 256 times its parent plus a byte,
    and ends the piece ``trie_pieces[i]``, or none if that is -1. ``byte_pieces`` spell characters
    that have no piece; in a model without byte fallback they are all the unknown piece.
    ``adjoins`` tells for each pair of bytes whether some piece or character has them side by side.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    adjoins: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a ``.model`` file whose pieces do not span words. Texts will not be normalised.

    A unigram model's scores are log probabilities already. A BPE model's are ranks, which the
    rank-frequency law turns into probabilities. A byte costs as much as the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    surfaces = [b""] * len(model)
    surfaces[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
    byte_pieces = np.full(256, model.unk_id(), np.int32)
    ordinary = {}
    for piece in range(len(model)):
        name = model.id_to_piece(piece)
        if model.is_byte(piece):
            surfaces[piece] = bytes([int(name.strip("<>"), 16)])
            byte_pieces[surfaces[piece][0]] = piece
        elif not (
            model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece)
        ):
            if SPACE_MARKER in name.lstrip(SPACE_MARKER):
                raise ValueError(f"The piece {name!r} spans words.")
            surfaces[piece] = ordinary[piece] = name.replace(SPACE_MARKER, " ").encode()

    scores = np.array([model.get_score(piece) for piece in ordinary])
    are_ranks = np.array_equal(scores, scores.round())
    if are_ranks:
        scores = -np.log(
            np.argsort(np.argsort(-scores, kind="stable")) + 1 + RANK_SHIFT
        )
    log_probs = np.full(len(model), -np.inf)
    log_probs[list(ordinary)], log_probs[byte_pieces] = scores, scores.min()
    if are_ranks:
        log_probs -= np.logaddexp.reduce(log_probs)
    spelt = pa.array(surfaces, pa.large_binary())
    return Vocabulary(
        spelt,
        log_probs,
        byte_pieces,
        _build_byte_adjacency(ordinary),
        *_build_trie(ordinary),
    )


def _build_byte_adjacency(surfaces: Mapping[int, bytes]) -> np.ndarray:
    adjoins = np.zeros((256, 256), bool)
    adjoins[:, 0x80:0xC0] = True
    for pair in {
        pair for surface in surfaces.values() for pair in zip(surface, surface[1:])
    }:
        adjoins[pair] = True
    return adjoins


def _build_trie(surfaces: Mapping[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    nodes: dict[int, int] = {}
    ends = {}
    for piece, surface in surfaces.items():
        node = 0
        for byte in surface:
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        ends[node] = piece
    pieces = [ends.get(node, -1) for node in nodes.values()]
    return pd.Index(list(nodes), np.int64), np.array(pieces, np.int32)
