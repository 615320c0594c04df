"""Language identification using bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each slot, so ANDing an n-gram's slots gives
a bitmask of all matching languages. Prediction counts a text's hits per language, corrects for the
expected false positives, and picks the highest-scoring language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, map_from_arrays

from deedlens.llm.batches import (
    BroadcastModel,
    EncodedWords,
    prepend_space,
    splitmix64,
    slice_batches,
    to_bytes,
)
from deedlens.runtime import store

UNDETERMINED = "und"


@dataclass(frozen=True)
class FilterSettings:
    """Bloom filter dimensions and n-gram selection thresholds.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_share``, and at least ``min_contrast`` times its highest relative frequency in any
    language. This caps a filter at ``1 / min_share`` n-grams and keeps quoted foreign text from
    saturating it. The model uses ``slots / 8`` bytes per language. Training fails if there are more
    than ``max_languages`` languages.
    """

    longest_ngram: int = 4
    slots: int = 1 << 21
    hashes: int = 3
    min_share: float = 2e-6
    min_contrast: float = 0.2
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageFilters:
    """Trained filters: ``languages`` by descending training size, and one bitmask per slot."""

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    longest_ngram: int
    hashes: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per language and text, corrected for false positives."""
        words = EncodedWords.split(pc.utf8_lower(texts))
        ngrams, word_indices = _extract_ngrams(words.distinct, self.longest_ngram)
        slots = _hash_to_slots(ngrams, self.hashes, len(self.masks))
        masks = np.bitwise_and.reduce([self.masks.take(slot, axis=0) for slot in slots])

        def count_per_text(bits: np.ndarray | None) -> np.ndarray:
            return words.sum_per_text(
                np.bincount(word_indices, bits, len(words.distinct))
            )

        hits = [
            count_per_text(masks[:, i // 8] >> (i % 8) & 1)
            for i in range(len(self.languages))
        ]
        fp_rates = self.false_positive_rates[:, None]
        hit_rates = np.array(hits) / np.maximum(count_per_text(None), 1)
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(0, 1)


def train_filters(
    labelled_df: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Train one Bloom filter per language on the full ``text`` of rows with a non-null ``lang``."""

    def count_ngrams_by_lang(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for lang_batch in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))]
                ):
                    counts = _count_ngrams(lang_batch["text"], settings.longest_ngram)
                    labels = pa.repeat(lang, len(counts))
                    yield from counts.append_column("lang", labels).to_batches()

    def build_filter(lang_ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(settings.slots, bool)
        ngrams = lang_ngrams["ngram"].to_numpy().view(np.uint64)
        for slot in _hash_to_slots(ngrams, settings.hashes, settings.slots):
            bits[slot] = True
        return pa.table(
            {"lang": lang_ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    examples = labelled_df.select("lang", "text").dropna()
    partial_counts = examples.mapInArrow(
        count_ngrams_by_lang, "ngram long, n_sum long, lang string"
    )
    counts = store(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n_sum").alias("n")),
        "ngram_counts",
    )
    totals_df = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
    )
    totals = dict(totals_df.take(settings.max_languages + 1))
    if len(totals) > settings.max_languages:
        raise ValueError(f"There are more than {settings.max_languages} languages.")

    totals_map = map_from_arrays(lit(list(totals)), lit(list(totals.values())))
    frequency = col("n") / totals_map.cast("map<string, long>")[col("lang")]
    selected_ngrams = (
        counts.filter(frequency >= settings.min_share)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency >= settings.min_contrast * col("highest"))
    )
    filters = dict(
        selected_ngrams.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )

    masks = np.zeros((settings.slots, (len(totals) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(totals))
    for index, lang in enumerate(totals):
        packed = np.frombuffer(filters.get(lang, b"\0"), np.uint8)
        bits = np.unpackbits(packed, count=settings.slots)
        masks[:, index // 8] |= bits << (index % 8)
        fp_rates[index] = bits.mean() ** settings.hashes
    return LanguageFilters(
        list(totals), masks, fp_rates, settings.longest_ngram, settings.hashes
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's corrected n-gram hit rate. Predictions depend only on the
    full ``text``, so null ids, duplicate rows and other columns have no effect. Ties go to the
    language with more training text. Texts that are null or contain no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Empty input returns an empty result.
    """
    broadcast_filters = BroadcastModel(docs.sparkSession, filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_filters.value
        for batch in slice_batches(batches):
            texts = batch["text"].fill_null("")
            scores = (
                model.shares(texts) if model.languages else np.zeros((1, len(batch)))
            )
            predictions = pa.array(model.languages or [UNDETERMINED]).take(
                scores.argmax(axis=0)
            )
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                    "score": pc.if_else(has_letter, scores.max(axis=0), 0.0),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _hash_to_slots(
    ngrams: np.ndarray, n_hashes: int, n_slots: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each hash function, using double hashing."""
    base = (ngrams >> np.uint64(32)).astype(np.uint32)
    step = ngrams.astype(np.uint32)
    for i in range(n_hashes):
        yield ((base + np.uint32(i) * step).astype(np.int64) * n_slots) >> 32


def _count_ngrams(texts: pa.Array, max_length: int) -> pa.Table:
    words = EncodedWords.split(pc.utf8_lower(texts))
    ngrams, word_indices = _extract_ngrams(words.distinct, max_length)
    occurrences = pa.table(
        {"ngram": ngrams.view(np.int64), "n": np.bincount(words.codes)[word_indices]}
    )
    counts = occurrences.group_by("ngram", use_threads=False).aggregate([("n", "sum")])
    return counts.select(["ngram", "n_sum"])


def _extract_ngrams(words: pa.Array, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter n-gram hashes of the space-padded words, and each n-gram's word index."""
    padded = prepend_space(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    letters = pc.replace_substring_regex(padded, r"[^\p{L}\p{M} ]", " ")
    text = to_bytes(letters)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(letters).to_numpy()
    )

    is_letter = code_points != ord(" ")
    hashes, valid = splitmix64(code_points), is_letter
    ngram_hashes = [hashes[valid]]
    ngram_word_indices = [word_indices[valid]]
    for size in range(2, max_length + 1):
        hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
        valid = (
            valid[:-1] | valid[1:]
            if size == 2
            else valid[:-1] & is_letter[size - 2 : -1]
        )
        ngram_hashes.append(hashes[valid])
        ngram_word_indices.append(word_indices[: len(valid)][valid])
    return np.concatenate(ngram_hashes), np.concatenate(ngram_word_indices)
