"""Join operator results back to their source rows.

Operators work on narrow DataFrames without the text column. ``doc_id`` alone is not a reliable join
key, as it may be null or duplicated, so rows are keyed by ``doc_id`` and a hash of id and content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

ROW_KEY = ("doc_id", "row_hash")


def row_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the :data:`ROW_KEY` columns. Rows with the same id and ``content_cols`` share a key."""
    null_flags = [col(name).isNull() for name in content_cols]
    return [
        col("doc_id"),
        xxhash64("doc_id", *content_cols, *null_flags).alias("row_hash"),
    ]


def join_on_row_key(
    df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on the row key, keeping the ids of ``df``. Both sides are partitioned by ``row_hash``."""
    right_df = findings_df.withColumnsRenamed(
        {"doc_id": "found_id", "row_hash": "found_hash"}
    )
    # Compare ids with an inequality so the check runs on joined rows and stays out of the join key.
    ids_differ = coalesce(
        col("doc_id") != col("found_id"), isnull("doc_id") != isnull("found_id")
    )
    join_condition = (col("row_hash") == col("found_hash")) & ~ids_differ
    return df.join(right_df, join_condition, how).drop("found_id", "found_hash")


def join_findings(
    docs: DataFrame,
    findings_df: DataFrame,
    how: str = "left",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Join ``findings_df`` to ``docs``, whose columns are nested in ``row`` to avoid name collisions."""
    return join_on_row_key(
        docs.select(*row_key(content_cols), struct("*").alias("row")), findings_df, how
    )


def drop_rejected_rows(
    docs: DataFrame, rejected_df: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in ``rejected_df``."""
    return join_findings(
        docs, rejected_df.select(*ROW_KEY), "left_anti", content_cols
    ).select("row.*")
