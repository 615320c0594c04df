"""Test line deduplication against a reference implementation, and the index lifecycle."""

import random
from collections import Counter

import pytest

from deedlens.llm.line_dedup import (
    LineIndex,
    SortedRun,
    dedup_lines,
    drop_repeated_lines,
)
from deedlens.sources.filesystem import StorageError
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    lower_ascii,
    prose,
    make_rows_with_edge_cases,
)
from tests.physical_plans import get_plan_text


def compute_expected_dedup(rows):
    first_doc_by_key, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [lower_ascii(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return Counter(results)


def test_matches_reference_implementation(spark, at_both_sizes):
    line_pool = [
        "nine char",
        "ten chars!",
        " TEN chars!\t\r",
        "\u00a0ten chars!",
        "É" * 10,
        "é" * 10,
    ]
    line_pool += ["", "\U0001f600" * 9, "Éa and B too", "ÉA and b too"]
    line_pool += [prose(i, 3) for i in range(40)]
    texts = ["\n".join(random.Random(i).choices(line_pool, k=6)) for i in range(40)]
    long_text = "\n".join(f"line number {i}" for i in range(30_000))
    rows = make_rows_with_edge_cases(
        [*texts, long_text, f"{long_text}\nand its own last line"]
    )
    assert collect_row_counts(
        dedup_lines(make_documents_df(spark, rows))
    ) == compute_expected_dedup(rows)


def test_preserves_other_columns_and_null_texts(spark):
    rows = [
        (1, "a shared line", "en"),
        (2, "own\na shared line", "de"),
        (3, None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs_df, batches=1)
    assert deduped_df.columns == docs_df.columns
    expected = [rows[0], (2, "own", "de"), rows[2]]
    assert collect_row_counts(deduped_df, "doc_id", "text", "lang", "lines") == {
        (*r, "extra"): 1 for r in expected
    }


def test_batches_dedup_against_compacted_runs_and_are_idempotent(spark, tmp_path):
    def add_batch(batch_id):
        index = LineIndex(spark, str(tmp_path / "an index"), buckets=2, fanout=2)
        text = "\n".join(f"first seen in batch {i}" for i in range(batch_id + 1))
        [row] = index.add(
            make_documents_df(spark, [(-batch_id, text)]), batch_id
        ).collect()
        return row.text

    for batch_id in (0, 1, 2, 2, 1):
        assert add_batch(batch_id) == f"first seen in batch {batch_id}"
    assert (tmp_path / "an index/level-1/batches-0-1-buckets-2/_SUCCESS").exists()
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(StorageError):
        add_batch(4)


def test_bucketed_runs_are_joined_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), buckets=2)
    plans = []
    docs_df = make_documents_df(spark, [(1, prose(1))])
    index.add(docs_df, 0)
    original_write = LineIndex._write

    def capture_plan_and_write(self, hashes, run):
        plans.append(get_plan_text(hashes))
        original_write(self, hashes, run)

    monkeypatch.setattr(LineIndex, "_write", capture_plan_and_write)
    index.add(docs_df, 1)
    [plan] = plans
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Sort [") == 1


def test_compaction_limits_runs_read_per_batch(spark):
    index = LineIndex(spark, "unused", buckets=1, fanout=4)
    assert index.runs_before(0) == []
    assert index.runs_before(22) == [
        SortedRun(0, 20),
        SortedRun(0, 21),
        SortedRun(1, 16),
        SortedRun(2, 0),
    ]


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
