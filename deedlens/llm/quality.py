"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff that suits English news rejects German compounds or a programming forum. Instead,
each signal is summarised in a mergeable quantile sketch per language and source, and a document is
rejected only if it is an extreme outlier within its group. A small group falls back to the merged
sketch of its language, then to that of the corpus. Metrics are computed once, without Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from deedlens.llm import quantile_sketch
from deedlens.llm.rows import ROW_KEY, row_key, drop_rejected_rows
from deedlens.llm.text import (
    SPACE_CLASS,
    count_characters,
    null_to_empty,
    index_array,
    split_lines,
    split_words,
)
from deedlens.operators.joins import null_safe_join, lookup_join
from deedlens.runtime import checkpoint

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is flagged if it is too high or, if ``two_sided``, too low.

    ``min_spread`` is a floor on the interquartile range, for groups with near-constant values.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.07),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.07),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated. Otherwise it fails if a signal lies more than
    ``reach`` interquartile ranges outside the quartiles of its group. ``groups`` lists the grouping
    columns; trailing ones are dropped until the group has at least ``min_peers`` documents.
    """

    groups: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = SIGNALS
    reach: float = 6.0
    min_peers: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    prior_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``reasons`` for each input row.

    ``prior_sketches`` is the :func:`sketch_signals` output of earlier batches, which is merged with
    this batch's sketches.

    A null text has no words and fails the base rules. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result, and thresholds are inclusive.
    Texts are not truncated, other columns are ignored, and empty input returns an empty result.
    """
    results_df = _apply_quality_rules(docs, rules, prior_sketches)
    return results_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reasons")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected_df = _apply_quality_rules(docs, rules, None).filter(~col("kept"))
    return drop_rejected_rows(docs, rejected_df, ("text", *rules.groups))


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, grouping columns, counts and ``base_failed``, without its text."""
    text = null_to_empty("text")
    # Most characters are in none of the counted classes, so strip them once for all the counts.
    stripped = regexp_replace(text, f"[{ascii_lowercase}{SPACE_CLASS}]+", "")
    tokenised_df = docs.select(
        *row_key(("text", *rules.groups)),
        *rules.groups,
        split_words(text).alias("words"),
        F.filter(split_lines(text), lambda line: line.rlike(f"[^{SPACE_CLASS}]")).alias(
            "lines"
        ),
        count_characters(stripped, SYMBOLS).alias("n_symbols"),
        count_characters(stripped, r"\p{Lu}").alias("n_capitals"),
        (length(stripped) - count_characters(stripped, r"\p{L}\p{M}")).alias(
            "n_non_letters"
        ),
    )
    encoded_df = tokenised_df.withColumn("codes", _encode_windows(col("words")))
    counts_df = encoded_df.withColumn(
        "windows", _find_repeat_candidates(col("words"), col("codes"))
    ).select(
        *ROW_KEY,
        *rules.groups,
        "n_symbols",
        "n_capitals",
        "n_non_letters",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(col("windows")).alias("n_repeat_words"),
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    return counts_df.withColumn("base_failed", base_failed)


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per group and ``signal`` from the rows that pass the base rules."""
    signal_cols = [signal.value().alias(signal.name) for signal in rules.signals]
    passed_df = metrics_df.filter(~col("base_failed")).select(
        *rules.groups, *signal_cols
    )
    unpivoted_df = passed_df.unpivot(list(rules.groups), None, "signal", "value")
    return quantile_sketch.build_sketches(
        unpivoted_df, [*rules.groups, "signal"], "value"
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per group, with a struct of ``low`` and ``high`` bounds for each signal."""
    rollup_levels = [
        [*rules.groups[:depth], "signal"] for depth in range(len(rules.groups), -1, -1)
    ]

    def estimate_quartiles(keys: list[str], output_col: str) -> DataFrame:
        quartiles_df = quantile_sketch.estimate_quantiles(
            sketches, keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles_df.select(
            *keys, struct("count", "lower", "upper").alias(output_col)
        )

    stats_df = estimate_quartiles(rollup_levels[0], "peers")
    for keys in rollup_levels[1:]:
        group_stats = when(col("peers.count") >= rules.min_peers, col("peers"))
        joined_df = null_safe_join(stats_df, estimate_quartiles(keys, "wider"), keys)
        stats_df = joined_df.withColumn("peers", coalesce(group_stats, "wider")).drop(
            "wider"
        )

    def compute_bounds(signal: Signal) -> Column:
        q1 = col("peers.lower")
        q3 = col("peers.upper")
        margin = rules.reach * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        return F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)

    return stats_df.groupBy(*rules.groups).agg(*map(compute_bounds, rules.signals))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, prior_sketches: DataFrame | None
) -> DataFrame:
    metrics_df = checkpoint(compute_quality_metrics(docs, rules))
    sketches = sketch_signals(metrics_df, rules)
    sketches = checkpoint(
        sketches if prior_sketches is None else sketches.unionByName(prior_sketches)
    )

    def get_failure_reason(signal: Signal) -> Column:
        bounds = col(signal.name)
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    return (
        lookup_join(metrics_df, compute_thresholds(sketches, rules), rules.groups)
        .withColumn("reasons", concat_ws(",", *map(get_failure_reason, rules.signals)))
        .withColumn("kept", ~col("base_failed") & (col("reasons") == ""))
    )


def _window_at(words: Column, start: Column) -> list[Column]:
    return [
        words[start],
        *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
    ]


def _encode_windows(words: Column) -> Column:
    """Pack each window's hash (high bits) and start (low bits), sorted so equal hashes are adjacent."""

    def encode_window(start: Column) -> Column:
        return shiftleft(xxhash64(*_window_at(words, start)), 32).bitwiseOR(start)

    return sort_array(
        transform(index_array(size(words) - REPEAT_WINDOW + 1), encode_window)
    )


def _find_repeat_candidates(words: Column, codes: Column) -> Column:
    """Return the ``text`` and ``start`` of the few windows that share a hash, sorted by text."""

    def matches_next_hash(index: Column) -> Column:
        return shiftright(codes[index].bitwiseXOR(codes[index + 1]), 32) == 0

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", *_window_at(words, start))
        return struct(text.alias("text"), start.alias("start"))

    match_indices = F.filter(index_array(size(codes) - 1), matches_next_hash)
    pairs = transform(
        match_indices, lambda index: array(codes[index], codes[index + 1])
    )
    return sort_array(transform(array_distinct(flatten(pairs)), decode_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(windows, index + offset)["text"] for offset in (-1, 1)
        )
        return (window["text"] == prev_text) | (window["text"] == next_text)

    starts = F.filter(windows, is_duplicate)["start"]
    word_positions = transform(
        starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(word_positions))).cast("long")
