"""Test text likelihoods against brute-force enumeration, reference counts and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from deedlens.llm.lattice import Lattice
from deedlens.llm.likelihood import FitSettings, score_texts
from deedlens.settings import MAX_BROADCAST_BYTES_KEY, session_settings
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    prose,
    make_rows_with_edge_cases,
    split_words,
)
from tests.llm.segmentations import enumerate_segmentations

END_TOKEN = None


def tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


@pytest.mark.parametrize("broadcast_bytes", ["0", "3000"])
def test_counts_and_base_score_match_reference_implementation(
    spark, vocabulary, broadcast_bytes
):
    word_pool = ["The", "the", "É", "é", *prose(1, 40).split()]
    weights = [1 / rank for rank in range(1, len(word_pool) + 1)]
    doc_lengths = [*range(1, 20), 120_000]
    rows = make_rows_with_edge_cases(
        "\t ".join(random.Random(k).choices(word_pool, weights, k=k))
        for k in doc_lengths
    )
    training_texts = [text for i, text in rows if i is not None and i % 3 < 2]
    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    with session_settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
        docs_df = make_documents_df(spark, rows)
        is_training = col("doc_id") % 3 < 2
        actual = score_texts(
            docs_df, vocabulary, is_training, FitSettings(passes=0)
        ).collect()

    def compute_expected_row(doc_id, text):
        counts = [token_counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((c + 1) / (token_counts.total() + len(token_counts) + 1))
            for c in counts
        )
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            token_counts.total(),
            round(base_score, 4),
        )

    assert Counter((*row[:4], round(row.base_score, 4)) for row in actual) == Counter(
        compute_expected_row(*row) for row in rows
    )


def test_score_sums_over_all_segmentations(spark, vocabulary):
    texts = ["The  cat", "né \U0001f9ff", "tokenize", ""]
    docs_df = make_documents_df(spark, enumerate(texts))
    for row in score_texts(
        docs_df, vocabulary, lit(False), FitSettings(passes=0)
    ).collect():
        segmentations = enumerate_segmentations(
            vocabulary, " ".join(tokenize(texts[row.doc_id])[:-1])
        )
        marginal = sum(map(math.exp, segmentations.values())) * 0.5**row.n_tokens
        assert row.score == pytest.approx(math.log10(marginal))


def test_expected_counts_weight_all_segmentations(vocabulary):
    word_counts = {"banana": 3, "né\U0001f9ff": 2}
    expected = np.zeros(len(vocabulary.log_probs))
    for word, count in word_counts.items():
        segmentations = enumerate_segmentations(vocabulary, word)
        log_marginal = np.logaddexp.reduce(list(segmentations.values()))
        for path, log_prob in segmentations.items():
            np.add.at(expected, list(path), count * math.exp(log_prob - log_marginal))
    lattice = Lattice(vocabulary, pa.array([f" {word}" for word in word_counts]))
    actual = lattice.expected_counts(
        vocabulary.log_probs, np.array(list(word_counts.values()))
    )
    assert np.allclose(actual, expected)


def test_fitting_raises_held_out_score_and_lowers_out_of_domain_score(
    spark, vocabulary
):
    rows = [(-2, "We were your trusty rusty crew"), (-1, prose(99))]
    docs_df = make_documents_df(spark, [*rows, *enumerate(map(prose, range(60)))])

    def compute_scores(passes):
        scores_df = score_texts(
            docs_df, vocabulary, col("doc_id") >= 0, FitSettings(passes)
        )
        return dict(scores_df.select("doc_id", "score").collect())

    before = compute_scores(0)
    after = compute_scores(2)
    assert after[-1] > before[-1] and after[-2] < before[-2]


def test_empty_table(spark, vocabulary):
    assert (
        score_texts(make_documents_df(spark, []), vocabulary, lit(True)).collect() == []
    )
