"""Compute shingle sets, 8-bit MinHash signatures and locality-sensitive hashing (LSH) keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, substring, xxhash64

from deedlens.llm.batches import (
    EncodedWords,
    splitmix64,
    find_run_starts,
    slice_batches,
)
from deedlens.llm.rows import row_key

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least ``percent``.

    A signature has ``chunks * chunk_size`` one-byte MinHash values (Li and Koenig, "b-bit Minwise
    Hashing", 2010). If two signatures differ in at most :attr:`max_distance` positions, then by the
    pigeonhole principle some chunk differs in at most ``chunk_errors`` (Norouzi, Punjani and Fleet,
    "Multi-Index Hashing", 2012). With the defaults, the probability of exceeding that distance is
    1 in 2.5 million for a pair at 85% similarity, and 1 in 2,500 at 80%.
    """

    percent: int = 80
    shingle_words: int = 5
    chunks: int = 20
    chunk_size: int = 6
    chunk_errors: int = 1

    @property
    def signature_size(self) -> int:
        """The signature length in bytes."""
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which signatures are guaranteed to share an LSH key."""
        return self.chunks * (self.chunk_errors + 1) - 1


def compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles``, 128-bit shingle set ``digest`` and ``signature``."""

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = splitmix64(np.arange(1, similarity.signature_size + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]
        for batch in slice_batches(batches):
            doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "row_hash": batch["row_hash"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                    ],
                    "signature": [
                        _minhash_signature(shingles, multipliers)
                        for shingles in doc_shingles
                    ],
                }
            )

    schema = (
        "doc_id long, row_hash long, n_shingles long, digest binary, signature binary"
    )
    return docs.select(*row_key(), "text").mapInArrow(minhash_batches, schema)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = EncodedWords.split(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
    )
    shingles = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]


def generate_lsh_keys(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Generate one LSH ``key`` per ``node``, chunk and combination of masked chunk positions."""
    chunk_size = similarity.chunk_size
    chunk = substring("signature", col("chunk_no") * chunk_size + 1, chunk_size)

    def build_key(mask_id: int, masked_positions: tuple[int, ...]) -> Column:
        bounds = zip((-1, *masked_positions), (*masked_positions, chunk_size))
        segments = [
            substring("chunk", left + 2, right - left - 1) for left, right in bounds
        ]
        return xxhash64("chunk_no", lit(mask_id), *segments)

    masks = enumerate(combinations(range(chunk_size), similarity.chunk_errors))
    return (
        signatures.withColumn("chunk_no", explode(lit(list(range(similarity.chunks)))))
        .select("node", "chunk_no", chunk.alias("chunk"))
        .select(
            "node", explode(array(*(build_key(*mask) for mask in masks))).alias("key")
        )
    )


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    values = shingles.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return splitmix64(min_hashes.astype(np.uint64)).astype(np.uint8).tobytes()
