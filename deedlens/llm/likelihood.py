"""Score texts by their marginal probability under a unigram subword language model.

The model samples pieces independently, with a fixed end-of-text probability after each word. A
text's probability is the sum over all its segmentations, computed with the forward algorithm in log
space (Kudo, "Subword Regularization", 2018). Pieces come from an existing vocabulary. Their
probabilities are initialized from its scores and fitted by expectation-maximization (EM).

Pieces never cross word boundaries, so the lattice is evaluated once per distinct word. Scores for
the most frequent words are broadcast, up to a size limit, and the remaining words are joined. This
also avoids skew by keeping hot keys out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    octet_length,
)

from deedlens.llm.batches import (
    BroadcastModel,
    EncodedWords,
    prepend_space,
    sizes_to_offsets,
    slice_batches,
)
from deedlens.llm.lattice import Lattice
from deedlens.llm.rows import ROW_KEY, join_on_row_key, row_key
from deedlens.llm.vocabulary import Vocabulary
from deedlens.operators.columns import union_by_name
from deedlens.runtime import store
from deedlens.settings import get_max_broadcast_bytes

_TEXT_SLICE_BYTES = 8 << 20
_WORD_SLICE_BYTES = 512 << 10
# Overhead per broadcast word, excluding its text: two numbers and a hash table entry in each task.
_BYTES_PER_COMMON_WORD = 128
_SUM_COLUMNS = ("n_known", "log_counts", "log_prob")


@dataclass(frozen=True)
class FitSettings:
    """The number of EM ``passes`` and the total pseudo-count given to the vocabulary's prior.

    With zero passes, the vocabulary's scores are used unchanged.
    """

    passes: int = 2
    prior_pieces: float = 10_000


def score_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Fit the model on rows where ``is_training`` is true, then score every row.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The result has ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens)
    and two log10 probabilities: ``score`` from the subword model and ``base_score`` from a
    word-level baseline with add-one smoothing. The baseline treats all out-of-vocabulary words as
    one unknown token, whereas the subword model segments them into pieces.

    Null text is treated as empty and has only the end-of-text token. Duplicate rows each count in
    training and each get a result, even with a null id. Texts are not truncated, other columns are
    ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    is_train_row = coalesce(is_training, lit(False))
    word_counts = store(
        _count_words(docs.select("text", is_train_row.alias("trains"))), "word_counts"
    )
    n_texts = docs.filter(is_train_row).count()
    n_words, n_distinct, min_common_count = _compute_word_stats(
        word_counts, get_max_broadcast_bytes(spark)
    )

    fitted_vocabulary = fit_pieces(
        word_counts.filter(col("n_training") > 0), vocabulary, settings
    )
    word_scores = store(_with_log_probs(word_counts, fitted_vocabulary), "word_scores")
    is_common = col("n_all") >= min_common_count
    row_sums = _sum_per_row(
        docs, word_scores.filter(is_common), word_scores.filter(~is_common)
    )

    train_tokens = n_words + n_texts
    has_eos = int(n_texts > 0)
    log_total = math.log10(train_tokens + n_distinct + has_eos + 1)
    eos_prob = (n_texts + 1) / (train_tokens + 2)
    n_tokens = col("n_words") + 1
    base_score = col("log_counts") + math.log10(n_texts + 1) - n_tokens * log_total
    score = (
        col("log_prob")
        + col("n_words") * math.log10(1 - eos_prob)
        + math.log10(eos_prob)
    )
    return row_sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + has_eos).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def fit_pieces(
    word_counts: DataFrame, vocabulary: Vocabulary, settings: FitSettings
) -> Vocabulary:
    """Re-estimate the piece probabilities with EM, weighting each ``word`` by ``n_training``."""
    prior = settings.prior_pieces * np.exp(vocabulary.log_probs)
    for _ in range(settings.passes):
        piece_counts = prior + _expected_piece_counts(
            word_counts.select("word", "n_training"), vocabulary
        )
        with np.errstate(divide="ignore"):
            vocabulary = replace(
                vocabulary, log_probs=np.log(piece_counts / piece_counts.sum())
            )
    return vocabulary


def _tokenise(texts: pa.Array) -> EncodedWords:
    return EncodedWords.split(pc.ascii_lower(texts))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_TEXT_SLICE_BYTES):
            words = _tokenise(batch["text"])
            train_mask = np.repeat(
                batch["trains"].to_numpy(zero_copy_only=False), words.counts
            )
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "n_all": np.bincount(words.codes),
                    "n_training": np.bincount(
                        words.codes[train_mask], minlength=len(words.distinct)
                    ),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, n_all long, n_training long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("n_all", "n_training"))
    )


def _compute_word_stats(
    word_counts: DataFrame, max_bytes: int
) -> tuple[int, int, float]:
    """Return the total and distinct training word counts, and the broadcast frequency threshold.

    Words at or above the threshold fit within ``max_bytes`` in total.
    """
    histogram = word_counts.groupBy(length(F.bin("n_all")).alias("binary_digits")).agg(
        F.sum("n_training").alias("words"),
        count_if(col("n_training") > 0).alias("distinct"),
        F.sum(octet_length("word") + _BYTES_PER_COMMON_WORD).alias("bytes"),
    )
    buckets = sorted(histogram.collect(), reverse=True)
    min_common_count = math.inf
    for bucket in buckets:
        max_bytes -= bucket.bytes
        if max_bytes >= 0:
            min_common_count = 2 ** (bucket.binary_digits - 1)
    return (
        sum(b.words for b in buckets),
        sum(b.distinct for b in buckets),
        min_common_count,
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    broadcast_vocab = BroadcastModel(word_counts.sparkSession, vocabulary)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value.log_probs))
        for batch in slice_batches(batches, "word", _WORD_SLICE_BYTES):
            lattice = Lattice(broadcast_vocab.value, prepend_space(batch["word"]))
            counts += lattice.expected_counts(
                broadcast_vocab.value.log_probs, batch["n_training"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_counts = np.zeros(len(vocabulary.log_probs))
    for piece, total in totals.collect():
        piece_counts[piece] = total
    return piece_counts


def _with_log_probs(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = BroadcastModel(word_counts.sparkSession, vocabulary)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _WORD_SLICE_BYTES):
            lattice = Lattice(broadcast_vocab.value, prepend_space(batch["word"]))
            marginal = lattice.forward(broadcast_vocab.value.log_probs, np.logaddexp)[
                lattice.last
            ]
            yield batch.append_column("log_prob", pa.array(marginal / math.log(10)))

    return word_counts.mapInArrow(
        score_words, "word string, n_all long, n_training long, log_prob double"
    )


def _sum_per_row(
    docs: DataFrame, common_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Sum word scores per row, using a broadcast lookup for common words and a join for rare ones."""
    train_count = col("n_training")
    count_cols = [
        (train_count > 0).cast("long").alias("n_known"),
        log10(train_count + 1).alias("log_counts"),
    ]
    common_df, rare_df = (
        df.select("word", *count_cols, "log_prob") for df in (common_df, rare_df)
    )
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        common_df.toArrow().combine_chunks()
    )

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_TEXT_SLICE_BYTES):
            words = _tokenise(batch["text"])
            lookup_indices = pc.index_in(
                words.distinct, value_set=broadcast_words.value["word"]
            )
            is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)
            columns = {name: batch[name] for name in ROW_KEY} | {
                "n_words": words.counts
            }
            for name in _SUM_COLUMNS:
                word_values = (
                    broadcast_words.value[name].take(lookup_indices).fill_null(0)
                )
                columns[name] = words.sum_per_text(word_values.to_numpy())
            offsets = sizes_to_offsets(words.sum_per_text(is_rare))
            rare_words = words.distinct.take(words.codes[is_rare[words.codes]])
            yield pa.record_batch(
                columns | {"rare": pa.ListArray.from_arrays(offsets, rare_words)}
            )

    texts = docs.select(*row_key(), "text").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    schema = (
        "doc_id long, row_hash long, n_words long, n_known long, log_counts double, "
        "log_prob double, rare array<string>"
    )
    common_sums = store(texts.mapInArrow(sum_common_words, schema), "common_word_sums")
    rare_scores = common_sums.select(*ROW_KEY, explode("rare").alias("word")).join(
        rare_df, "word"
    )
    n_copies = count("n_words")
    totals = (
        union_by_name([common_sums.drop("rare"), rare_scores.drop("word")])
        .groupBy(*ROW_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            (F.sum("n_known") / n_copies).cast("long").alias("n_known"),
            *(
                (F.sum(name) / n_copies).alias(name)
                for name in ("log_counts", "log_prob")
            ),
        )
    )
    return join_on_row_key(common_sums.select(*ROW_KEY), totals)
