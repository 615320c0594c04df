"""Helpers for operators that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A dataclass broadcast as its fields only, as its class may not be importable on executors."""

    def __init__(self, spark: SparkSession, model: Model):
        self._kind = type(model)
        self._fields = spark.sparkContext.broadcast(vars(model))

    @property
    def value(self) -> Model:
        """The model, reconstructed from the broadcast fields inside a task."""
        return self._kind(**self._fields.value)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of a text column each.

    Processing uses many times the text size in memory, which Spark's batch sizing ignores.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, where ``codes`` index into ``distinct``.

    The codes of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``. Expensive operations run once
    per distinct word, and the results are mapped back to the texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of the words of all texts, in text order."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace and encode the words. Null texts have no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        token_offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls.of(tokens.filter(is_word), sizes_to_offsets(is_word)[token_offsets])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that each entry in ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        totals = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        starts = self.offsets[:-1][has_words]
        totals[has_words] = np.add.reduceat(
            values[self.codes], starts, dtype=totals.dtype
        )
        return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the standard SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
