"""Test that spaced seeds find exactly the same overlaps as a brute-force window comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from deedlens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    prose,
    replace_words,
    make_rows_with_edge_cases,
)

BENCHMARK_ITEMS = [
    (1, prose(1, 13)),
    (2, prose(2, 40)),
    (3, prose(3, 8)),
    (4, prose(4, 7)),
    (5, None),
]
BENCHMARK_ITEMS += [(6, ""), (None, prose(7, 20)), BENCHMARK_ITEMS[1], (8, "la " * 15)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def compute_expected_flags(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    matches_by_item = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = (item_text or "").split()
        window_size = min(len(item_words), 13)
        for start in range(
            len(item_words) - window_size + 1
            if window_size >= 8 and set(item_words) & set(words)
            else 0
        ):
            for offset in range(-2, len(words)):
                window = enumerate(item_words[start : start + window_size], offset)
                matched_positions = {
                    i for i, word in window if 0 <= i < len(words) and words[i] == word
                }
                if len(matched_positions) >= (11 if window_size == 13 else window_size):
                    matches_by_item.setdefault(item_id, set()).update(matched_positions)
    return (
        bool(matches_by_item),
        len(matches_by_item),
        len(set().union(*matches_by_item.values())),
    )


def test_matches_brute_force_window_comparison(spark, at_both_sizes):
    # Benchmark items with deliberately replaced words.
    texts = [
        replace_words(BENCHMARK_ITEMS[0][1], positions)
        for positions in combinations(range(13), 2)
    ]
    for seed in range(40):
        positions = random.Random(seed).sample(range(40), 5 + seed // 3)
        texts.append(
            f"{prose(100 + seed, 9)} {replace_words(BENCHMARK_ITEMS[1][1], positions)} end"
        )
    texts += [text.upper().replace(" ", ",\n") for _, text in BENCHMARK_ITEMS if text]
    texts += [
        BENCHMARK_ITEMS[0][1].split(" ", num_dropped)[-1] for num_dropped in (2, 3)
    ]
    texts += [
        replace_words(BENCHMARK_ITEMS[2][1], [7]),
        f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}",
        "la " * 40,
    ]
    rows = make_rows_with_edge_cases(texts)
    flags = collect_row_counts(
        flag_contamination(make_documents_df(spark, rows), make_benchmark_df(spark))
    )
    assert flags == Counter(
        (doc_id, *compute_expected_flags(text)) for doc_id, text in rows
    )


def test_drops_long_contaminated_row_and_keeps_clean_row_with_same_id(spark):
    rows = [
        (1, f"{prose(9, 150_000)} {BENCHMARK_ITEMS[0][1]}"),
        (1, prose(10)),
        (None, None),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(rows[1:])


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=["111111"])


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    flags_df = flag_contamination(
        make_documents_df(spark, [(1, prose(1))]), make_benchmark_df(spark, [])
    )
    assert collect_row_counts(flags_df) == {(1, False, 0, 0): 1}
