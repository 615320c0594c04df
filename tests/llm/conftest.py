"""Vocabulary and Spark config fixtures for the corpus operator tests."""

import struct

import pytest

from deedlens.llm.queries import load_default_vocabulary
from deedlens.settings import session_settings

# Synthetic unigram vocabulary mapping each piece to its log probability.
UNIGRAM_PIECES = {
    "▁": -2.03,
    "a": -2.21,
    "b": -2.47,
    "c": -3.11,
    "é": -3.77,
    "▁a": -3.01,
    "ab": -3.59,
    "ba": -4.13,
    "▁ab": -4.91,
    "abc": -5.39,
    "bc": -5.87,
    "▁▁": -4.57,
    "cé": -6.07,
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def unigram_file(tmp_path_factory):
    """Write ``UNIGRAM_PIECES`` to a hand-encoded protobuf model file and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_pieces = [
        encode_piece(piece, score, piece_type=1)
        for piece, score in UNIGRAM_PIECES.items()
    ]
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("vocabulary") / "unigram.model"
    path.write_bytes(
        b"".join(
            [
                encode_piece("<unk>", 0, piece_type=2),
                *normal_pieces,
                keep_whitespace_spec,
            ]
        )
    )
    return str(path)
