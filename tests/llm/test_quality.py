"""Test quality counts against a reference implementation, and per-group adaptive thresholds."""

import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from deedlens.llm import quantile_sketch
from deedlens.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
    compute_quality_metrics,
    sketch_signals,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    prose,
    make_rows_with_edge_cases,
    split_words,
)

RULES = QualityRules(min_peers=10)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def make_text_with_symbols(seed):
    return prose(seed).replace(" ", " | ", 30)


def test_counts_match_reference_implementation(spark):
    repeated_span = prose(1, 15)
    texts = [
        prose(0, 50),
        prose(0, 49),
        "a a a a",
        "a b\n \n \na b\na b \na b",
        "#*$%&|<> !",
    ]
    texts += [
        f"{repeated_span} {prose(2, num_words)} {repeated_span}"
        for num_words in (29, 30)
    ]
    texts += [" ".join(random.Random(3).choices(prose(3, 50).split(), k=150_000))]
    rows = make_rows_with_edge_cases(texts)
    results = evaluate_quality(make_documents_df(spark, rows)).collect()
    actual = Counter(map(itemgetter("doc_id", *COUNT_COLUMNS, "base_failed"), results))
    assert actual == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_applies_thresholds_per_peer_group(spark, at_both_sizes):
    rows = [(i, prose(i), "en", "news") for i in range(60)]
    rows += [(i, make_text_with_symbols(i), "en", None) for i in range(100, 112)]
    rows += [
        (200, make_text_with_symbols(200), "en", "news"),
        (201, prose(201).upper(), "en", "news"),
    ]
    rows += [
        (202, make_text_with_symbols(202), "en", "rare"),
        (203, make_text_with_symbols(203), None, None),
    ]
    rows += [
        (200, make_text_with_symbols(200), "en", None),
        (None, prose(204), "rare", "rare"),
        rows[0],
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = filter_by_quality(docs_df, RULES)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == Counter(rows[:72] + rows[-3:])


def test_derives_thresholds_from_previous_batch_sketches(spark):
    previous_sketches = sketch_signals(
        compute_quality_metrics(
            make_documents_df(spark, [(i, prose(i)) for i in range(20)])
        )
    )
    [result] = evaluate_quality(
        make_documents_df(spark, [(1, make_text_with_symbols(1))]),
        RULES,
        previous_sketches,
    ).collect()
    assert not result.kept and "symbols" in result.reasons


def test_merged_sketches_stay_within_relative_error_bound(spark):
    values = [0.0] * 100 + np.random.default_rng(0).lognormal(0, 3, 901).tolist()
    values_df = spark.createDataFrame(
        [(i % 7, x) for i, x in enumerate(values)], "part int, x double"
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    sketches_df = quantile_sketch.build_sketches(values_df, ["part"], "x")
    [estimates] = quantile_sketch.estimate_quantiles(
        sketches_df, [], probabilities
    ).collect()
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert estimates == pytest.approx(
        (len(values), *exact_quantiles), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
