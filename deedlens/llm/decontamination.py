"""Detect benchmark passages in training text, allowing for word substitutions.

A *spaced seed* hashes the words at the 1 positions of a fixed mask and skips the 0 positions
(Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds,
and the words around each hit are compared. The masks are validated to be
lossless (Kucherov, Noé and Roytberg, 2005): for any placement of the allowed substitutions
in a window, at least one mask avoids them all.

Document seeds are prefiltered with a bitmap of the benchmark's seeds, and only the remaining seeds
and their context words reach the join. For any benchmark, the bitmap size is bounded and the search
never shuffles full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from deedlens.llm.rows import ROW_KEY, join_on_row_key, row_key, drop_rejected_rows
from deedlens.llm.text import null_to_empty, index_array, split_words
from deedlens.operators.joins import Lookup
from deedlens.settings import get_max_broadcast_bytes

# List the most common letters first, since the regex engine matches those with a lookup table.
_WORD_SEPARATORS = "^" + ascii_lowercase + r"\p{L}\p{M}\p{N}"
_BYTES_PER_BITMAP_ROW = 64


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Define an overlap as ``window`` consecutive item words, at most ``substitutions`` replaced.

    Shorter items must match exactly and in full. Items below ``min_item_words`` are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1101111", "110100111")
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if self.min_item_words < min(map(len, self.masks)):
            raise ValueError("The shortest mask must fit into the shortest item.")
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                all(start + offset not in substituted for offset in _mask_offsets(mask))
                for mask in self.masks
                for start in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"No mask survives substitutions at the positions {substituted}."
                )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per distinct overlapping document and ``item_id``, with the row key.

    ``word_positions`` holds the zero-based positions of the document words that match the item
    within a verified window. Words are runs of letters and digits, compared case-insensitively.
    """
    item_seeds_df = _generate_seeds(benchmark_df, [col("item_id")], rule)
    item_lookup = Lookup(
        item_seeds_df.filter(size("words") >= rule.min_item_words)
        .select(
            "seed",
            "item_id",
            _seed_context(rule).alias("item_words"),
            size("words").alias("size"),
        )
        .distinct(),
        ["seed"],
    )
    candidates_df = _prefilter_seeds(
        _generate_seeds(docs_df, row_key(), rule), item_lookup.table
    )
    contexts_df = candidates_df.select(
        *ROW_KEY, "seed", "position", _seed_context(rule).alias("doc_words")
    )
    hits_df = item_lookup.join(contexts_df, "inner")
    compared_df = hits_df.withColumn(
        "equal", zip_with("item_words", "doc_words", _words_match)
    )
    matched_df = compared_df.select(
        *ROW_KEY, "item_id", explode(_verified_positions(rule)).alias("word")
    )
    return matched_df.groupBy(*ROW_KEY, "item_id").agg(
        sort_array(collect_set("word")).alias("word_positions")
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlap_words`` for each input row.

    Null or empty text on either side never overlaps. Each row is evaluated on its own full text,
    even if its ID is null or duplicated, and items that share an ID count once. Other columns are
    ignored. If the benchmark is empty, no rows are flagged.
    """
    distinct_positions = array_distinct(flatten(collect_list("word_positions")))
    overlap_counts_df = (
        find_overlaps(docs_df, benchmark_df, rule)
        .groupBy(*ROW_KEY)
        .agg(
            count("*").alias("n_items"),
            size(distinct_positions).cast("long").alias("overlap_words"),
        )
    )
    return join_on_row_key(docs_df.select(row_key()), overlap_counts_df).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_items", "overlap_words")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    return drop_rejected_rows(docs_df, find_overlaps(docs_df, benchmark_df, rule))


def _generate_seeds(
    texts_df: DataFrame, keys: Sequence[Column], rule: OverlapRule
) -> DataFrame:
    """Generate a ``seed`` per ``position`` and mask. Codegen passes ``words`` by reference."""
    words = col("words")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= size(words),
            xxhash64(
                lit(mask_index),
                *(words[position + offset] for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    return (
        texts_df.select(
            *keys,
            split_words(lower(null_to_empty("text")), _WORD_SEPARATORS).alias("words"),
        )
        .withColumn("position", explode(index_array(size(words))))
        .withColumn("seed", explode(array(*seeds)))
        .filter(col("seed").isNotNull())
    )


def _prefilter_seeds(seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Filter seeds with a bitmap of the item seeds that fits within the broadcast limit.

    A few false positives may pass, but there are no false negatives.
    """
    n_slots = max(
        get_max_broadcast_bytes(seeds_df.sparkSession) // _BYTES_PER_BITMAP_ROW, 1
    )
    slot = pmod(shiftright("seed", 6), n_slots)
    bit = expr("shiftleft(1L, int(seed & 63))")
    bitmap_df = item_seeds_df.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    is_set = (slot == col("slot")) & (col("bits").bitwiseAND(bit) != 0)
    return seeds_df.join(broadcast(bitmap_df), is_set, "left_semi")


def _seed_margin(rule: OverlapRule) -> int:
    """Return the maximum number of words before a seed at which a window containing it starts."""
    return rule.window - min(map(len, rule.masks))


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows that can contain the seed, null-padded beyond the text."""
    offsets = range(-_seed_margin(rule), rule.window)
    return array(*(get("words", col("position") + offset) for offset in offsets))


def _words_match(item_word: Column, doc_word: Column) -> Column:
    return when(item_word.isNotNull(), item_word.eqNullSafe(doc_word))


def _verified_positions(rule: OverlapRule) -> Column:
    """Return the matching word positions in the windows around a hit that satisfy the rule."""
    length = least("size", lit(rule.window))
    min_matches = when(length == rule.window, length - rule.substitutions).otherwise(
        length
    )
    match_flags = col("equal")

    def get_matching_offsets(start: Column) -> Column:
        is_within_item = (
            match_flags[start].isNotNull()
            & get(match_flags, start + length - 1).isNotNull()
        )
        offsets = sequence(start, start + length - 1)
        return when(
            is_within_item, F.filter(offsets, lambda offset: match_flags[offset])
        )

    windows = transform(sequence(lit(0), lit(_seed_margin(rule))), get_matching_offsets)
    offsets = array_distinct(
        flatten(F.filter(windows, lambda matches: size(matches) >= min_matches))
    )
    return transform(
        offsets, lambda offset: col("position") - _seed_margin(rule) + offset
    )
