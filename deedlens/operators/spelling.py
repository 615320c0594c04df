"""Exact edit-distance matching using equi-joins instead of all-pairs string comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    md5,
    overlay,
    right,
    sequence,
    struct,
    to_json,
    unhex,
)

from deedlens.operators.joins import lookup_join

# Match keys for long strings are built block by block to keep the per-character cost low.
BLOCK_LENGTH = 64


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def build_single_edit_edges(
    spellings: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return edges ``(left, right)`` between the ``node`` IDs of strings at edit distance 1.

    Two strings are one edit apart if and only if both match a pattern such as ``ab?d``, where the
    wildcard matches zero or one character. Strings sharing a pattern are linked only to its minimum
    node, which yields the same connected components as linking all pairs. A pattern matches at most
    one string per character of the alphabet, so there are no hot keys. The strings must be distinct
    and non-empty.
    """
    text = col(text_col)
    size = col("_size")
    start = col("_start")
    length = F.length(text)
    suffix_length = greatest(size - start - BLOCK_LENGTH, lit(0))
    block_context = struct(
        *within, size, start, left(text, start), right(text, suffix_length)
    )
    blocks = (
        spellings.withColumn("_size", _explode_range(length, length + 1))
        .withColumn("_start", explode(sequence(lit(0), size - 1, lit(BLOCK_LENGTH))))
        .select(
            "node",
            unhex(md5(to_json(block_context))).alias("_outside"),
            text.substr(start + 1, length - start - suffix_length).alias("_block"),
            (length + 1 - size).alias("_gap_length"),
        )
    )
    block = col("_block")
    wildcard_pos = col("_gap")
    wildcard_length = col("_gap_length")
    patterns = blocks.withColumn(
        "_gap", _explode_range(0, F.length(block) - wildcard_length)
    ).select(
        "node",
        "_outside",
        "_gap",
        overlay(block, lit(""), wildcard_pos + 1, wildcard_length).alias("_rest"),
    )
    min_node = F.min("node").over(Window.partitionBy("_outside", "_gap", "_rest"))
    edges = patterns.select(min_node.alias("left"), col("node").alias("right"))
    return edges.filter(col("left") != col("right"))


def fuzzy_join(
    queries: DataFrame,
    query_col: str,
    reference: DataFrame,
    reference_col: str,
    max_edits: int,
    within: Sequence[str] = (),
    condition: Column | bool = True,
    tie_break: Column | int = 0,
) -> DataFrame:
    """Inner-join each distinct row of ``queries`` to its closest match in ``reference``.

    A match has equal ``within`` columns, satisfies ``condition`` and has an ``edit_distance`` of at
    most ``max_edits`` between ``query_col`` and ``reference_col``. Ties are broken by the lowest
    ``tie_break``, then the lowest ``reference_col``. Each reference string is split into
    ``max_edits + 1`` segments. At least one must appear unchanged near the same position in a
    matching query, so only strings that share a segment are compared.
    """
    num_segments = max_edits + 1
    size, index = col("_size"), col("_index")
    start, end = (
        floor(size * bound / num_segments).cast("int") for bound in (index, index + 1)
    )

    segment_index = (
        reference.withColumn("_size", F.length(reference_col))
        .withColumn("_index", _explode_range(0, max_edits))
        .withColumn("_segment", col(reference_col).substr(start + 1, end - start))
    )
    probes = (
        queries.withColumn(
            "_size",
            _explode_range(
                F.length(query_col) - max_edits, F.length(query_col) + max_edits
            ),
        )
        .withColumn("_index", _explode_range(0, max_edits))
        .withColumn("_at", _explode_range(start - max_edits, start + max_edits))
        .filter(col("_at") >= 0)
        .withColumn("_segment", col(query_col).substr(col("_at") + 1, end - start))
    )
    payload_cols = [
        name for name in reference.columns if name not in (reference_col, *within)
    ]
    sort_key = struct(
        "edit_distance",
        lit(tie_break).alias("_tie_break"),
        reference_col,
        *payload_cols,
    )
    return (
        lookup_join(
            probes, segment_index, [*within, "_size", "_index", "_segment"], "inner"
        )
        .withColumn("edit_distance", levenshtein(query_col, reference_col, max_edits))
        .filter((col("edit_distance") >= 0) & condition)
        .groupBy(queries.columns)
        .agg(F.min(sort_key).alias("_nearest"))
        .select(*queries.columns, "_nearest.*")
        .drop("_tie_break")
    )
