"""Tests for dropping rows by key when IDs are null or duplicated."""

from collections import Counter

from pyspark.sql.functions import col

from deedlens.llm.rows import row_key, drop_rejected_rows
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    prose,
    make_rows_with_edge_cases,
)


def test_drops_only_rejected_rows(spark, at_both_sizes):
    rows = make_rows_with_edge_cases([prose(1), prose(2)])
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_rejected_rows(
        docs_df, docs_df.filter(col("text") == prose(1)).select(row_key())
    )
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if row[1] != prose(1)
    )
