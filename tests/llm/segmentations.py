"""Enumerate the segmentations of a short text."""

from __future__ import annotations

from deedlens.llm.vocabulary import Vocabulary


def enumerate_segmentations(
    vocabulary: Vocabulary, text: str
) -> dict[tuple[int, ...], float]:
    """Map every sequence of piece ids that encodes the text to its log probability."""
    byte_fallback_ids = vocabulary.byte_pieces.tolist()
    surfaces = enumerate(vocabulary.surfaces.to_pylist())
    piece_ids = {
        surface: piece_id
        for piece_id, surface in surfaces
        if piece_id > max(byte_fallback_ids)
    }

    def enumerate_paths(suffix: str) -> list[tuple[int, ...]]:
        if not suffix:
            return [()]
        prefixes = {1: tuple(byte_fallback_ids[byte] for byte in suffix[0].encode())}
        for length in range(1, len(suffix) + 1):
            if suffix[:length].encode() in piece_ids:
                prefixes[length] = (piece_ids[suffix[:length].encode()],)
        return [
            head + tail
            for length, head in prefixes.items()
            for tail in enumerate_paths(suffix[length:])
        ]

    return {
        path: vocabulary.log_probs[list(path)].sum()
        for path in enumerate_paths(text and f" {text}")
    }
