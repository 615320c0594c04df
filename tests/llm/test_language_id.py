"""Test language identification on held-out documents, many languages and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from deedlens.llm import queries
from deedlens.llm.language_id import FilterSettings, identify_languages, train_filters
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    prose,
    make_rows_with_edge_cases,
)


def generate_language_text(language_index, seed, num_words=60):
    """Generate text in a synthetic language that shares half its alphabet with the next one."""
    alphabet = [chr(0x4E00 + 4 * language_index + i) for i in range(8)]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs_df = queries.read(spark, data_dir)
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        docs_df, "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.97 * len(held_out) > 0
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_supports_more_languages_than_bits_in_a_byte(spark):
    filters = train_filters(
        make_documents_df(
            spark, [(i, generate_language_text(i, i, 500), f"l{i}") for i in range(11)]
        )
    )
    rows = [(i, generate_language_text(i, 100 + i)) for i in range(11)]
    long_row = (
        7,
        generate_language_text(0, 0, 1000)
        + " "
        + generate_language_text(7, 0, 200_000),
    )
    predictions = identify_languages(
        make_documents_df(spark, [*rows, long_row]), filters
    ).collect()
    assert len(predictions) == 12 and all(
        row.lang_pred == f"l{row.doc_id}" for row in predictions
    )


def test_corrects_for_false_positives_of_saturated_filter(spark):
    docs_df = make_documents_df(
        spark,
        [(1, prose(1, 3000), "full"), (2, generate_language_text(0, 0), "sparse")],
    )
    filters = train_filters(docs_df, FilterSettings(slots=1 << 15))
    assert filters.false_positive_rates[0] > 0.3
    assert filters.shares(pa.array([generate_language_text(9, 9, 2000)])).max() < 0.2


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        (1, prose(1), "b"),
        (2, prose(1), "a"),
        (3, prose(3), None),
        (4, None, "c"),
    ]
    filters = train_filters(
        make_documents_df(spark, [*training_rows, (5, "123", "d"), (6, "", "e")])
    )
    assert filters.languages == ["a", "b"]
    rows = make_rows_with_edge_cases([prose(1), "12 + 3 = 15", "ξένο"])
    expected = [
        (i, "a" if any(map(str.isalpha, text or "")) else "und") for i, text in rows
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), filters)
    assert collect_row_counts(predictions_df, "doc_id", "lang_pred") == Counter(
        expected
    )


def test_rejects_too_many_languages(spark):
    docs_df = make_documents_df(spark, [(1, "x", "a"), (2, "y", "b")])
    with pytest.raises(ValueError, match="languages"):
        train_filters(docs_df, FilterSettings(max_languages=1))


def test_empty_table(spark):
    filters = train_filters(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), filters).collect() == []
    assert collect_row_counts(
        identify_languages(make_documents_df(spark, [(1, "word")]), filters)
    ) == {(1, "und", 0.0): 1}
