"""Format conversations as training windows within a token budget, without Python UDFs.

Prefix sums of the token counts split a conversation into spans of whole turns. A window contains
the active system turn, a limited history of the turns before its span, and the span itself. The
loss mask covers only the span's assistant texts, so each one is a training target exactly once.

A turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Markers inside a role or text
are escaped with a backslash after the ``<``. Already escaped markers get one more backslash, which
keeps the escaping reversible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    greatest,
    last,
    least,
    length,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from deedlens.llm.text import null_to_empty
from deedlens.operators.columns import union_by_name

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class WindowBudget:
    """Token limit for a window, and token and turn limits for its repeated history.

    Every turn costs ``marker_tokens`` in addition to its text. A span never crosses a turn number
    that is a multiple of ``segment_turns``, so a very long conversation is spread over many tasks.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    marker_tokens: int = 4
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.history_turns <= self.segment_turns:
            raise ValueError("history_turns must lie between 1 and segment_turns.")


def rough_token_count(text: Column) -> Column:
    """Estimate the subword token count: one per punctuation mark and per six letters of a word."""
    return regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]{1,6}|\S"))


def escape(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    return regexp_replace(text, r"<(\\*+(?:/?turn|text)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+(?:/?turn|text)>)", "<$1")


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = rough_token_count,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into one row per training window.

    ``window_id`` increases within a ``conv_id``. ``text`` starts with ``n_context_turns`` repeated
    turns, ``loss_spans`` gives the ``start`` and exclusive ``end`` of each target in code points,
    and ``n_tokens`` is the token count. Turns are never truncated: one that does not fit alongside
    the system turn gets its own window, flagged ``over_budget``. The result is partitioned by
    ``conv_id`` and ``segment``; ``n_segments`` is the number of segments in the conversation.

    A null role or text is treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Rows with duplicate turn numbers are all kept, ordered by
    role and text. Other columns are ignored, and empty input gives an empty result.
    """
    segmented_df = turns_df.select(
        "conv_id",
        "turn",
        floor(col("turn") / budget.segment_turns).alias("segment"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    tokens = count_tokens(col("text")).cast("long") + budget.marker_tokens
    spans_df = _choose_spans(
        _with_context_turns(segmented_df, budget).withColumn("tokens", tokens), budget
    )
    return _render_windows(spans_df, budget)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(block: Column) -> Column:
        role, content = (unescape(split(block, TEXT_START)[index]) for index in (0, 1))
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        array_remove(split(text, f"{TURN_START}|{TURN_END}"), ""), parse_turn
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text under a window's loss mask, unescaped and joined without a separator."""
    targets = transform(
        spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return concat_ws("", targets)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and hash it for comparison with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text under the loss masks. A single-segment conversation is hashed in the task that
    formatted it. Partial SHA-256 digests cannot be merged, so the text of a multi-segment
    conversation is collected into one row.
    """
    count_cols = ("n_turns", "formatted_chars", "n_windows")

    def merge_parts(
        parts_df: DataFrame, keys: list[str], extra_agg: Column
    ) -> DataFrame:
        sorted_parts = sort_array(flatten(collect_list("read"))).alias("read")
        return parts_df.groupBy(*keys).agg(
            sorted_parts, extra_agg, *(F.sum(c).alias(c) for c in count_cols)
        )

    turns_text, loss_text = (
        concat_ws("", f"read.{part}") for part in ("turns", "loss")
    )
    digests = struct(
        sha2(turns_text, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )
    is_whole = col("is_whole")
    segments_df = merge_parts(
        _parse_windows(windows_df),
        ["conv_id", "segment"],
        (F.max("n_segments") == 1).alias("is_whole"),
    ).withColumns(
        {"digests": when(is_whole, digests), "read": when(~is_whole, col("read"))}
    )
    return (
        merge_parts(segments_df, ["conv_id"], F.max("digests").alias("digests"))
        .withColumn("digests", coalesce("digests", digests))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows")
    )


def _parse_windows(windows_df: DataFrame) -> DataFrame:
    """Return each window's counts, with its non-context turns and loss text in ``read``."""
    span_turns = F.slice("turns", col("n_context_turns") + 1, size("turns"))
    lines = transform(
        span_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = struct(
        "window_id",
        concat_ws("", lines).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    return windows_df.withColumn("turns", parse_turns(col("text"))).select(
        "conv_id",
        "segment",
        "n_segments",
        array(parsed).alias("read"),
        (size("turns") - col("n_context_turns")).alias("n_turns"),
        length("text").alias("formatted_chars"),
        lit(1).alias("n_windows"),
    )


def _turn_order_window() -> WindowSpec:
    segment_window = Window.partitionBy("conv_id", "segment")
    return segment_window.orderBy(asc_nulls_last("turn"), "role", "text")


def _full_segment_window() -> WindowSpec:
    """Return a frame over the whole segment, ordered so all window functions share one sort."""
    return _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_context_turns(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``n_segments``, and ``carried`` copies of each segment's system turn and history."""
    turns_to_boundary = budget.segment_turns - pmod("turn", budget.segment_turns)
    is_history = (col("role") != SYSTEM) & (turns_to_boundary <= budget.history_turns)
    carried_flags = when(is_history, lit([False, True])).otherwise(lit([False]))
    with_history_df = turns_df.withColumn("carried", explode(carried_flags)).withColumn(
        "segment", col("segment") + col("carried").cast("int")
    )
    n_segments = coalesce(F.max("n_segments").over(_full_segment_window()), lit(1))
    combined_df = union_by_name(
        [with_history_df, _summarize_segments(turns_df)]
    ).withColumn("n_segments", n_segments)
    return combined_df.filter(col("role").isNotNull())


def _summarize_segments(turns_df: DataFrame) -> DataFrame:
    """Return one row per segment of a split conversation, with its active system turn or nulls."""
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(asc_nulls_last("segment"))
    active_system = F.max("system").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    system_turn = when(col("role") == SYSTEM, struct("turn", "role", "text"))
    return (
        turns_df.groupBy("conv_id", "segment")
        .agg(F.max(system_turn).alias("system"))
        .withColumns(
            {"system": active_system, "n_segments": count("*").over(conv_window)}
        )
        .filter(col("n_segments") > 1)
        .select(
            "conv_id", "segment", "n_segments", "system.*", lit(True).alias("carried")
        )
    )


def _choose_spans(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per span, with its ``own`` turns and preceding ``system`` and ``recent`` ones.

    Turns are bucketed by their token prefix sums. The first bucket gets the full capacity left
    after the system turn, and later buckets reserve part of it for history. The turns that start
    in a bucket form a span, except that a turn that would exceed the capacity gets its own span.
    """
    ordered_window = _turn_order_window()
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_system = col("role") == SYSTEM
    tokens = col("tokens")
    start = col("start")
    turn = struct("position", "role", "text", "tokens")

    system_tokens = F.max(when(is_system, tokens).otherwise(0)).over(
        _full_segment_window()
    )
    is_zero_cost = col("carried") | (is_system & (col("position") == 1))
    prefix_sums_df = (
        turns_df.withColumn("position", row_number().over(ordered_window))
        .withColumn("cost", when(is_zero_cost, 0).otherwise(tokens))
        .withColumns(
            {
                "room": greatest(budget.max_tokens - system_tokens, lit(1)),
                "start": coalesce(F.sum("cost").over(preceding_window), lit(0)),
                "system": last(when(is_system, turn), ignorenulls=True).over(
                    preceding_window
                ),
                "recent": collect_list(when(~is_system, turn)).over(
                    ordered_window.rowsBetween(-budget.history_turns, -1)
                ),
            }
        )
    )
    capacity = col("room")
    reserved = least(lit(budget.history_tokens), floor(capacity / 2))
    bucket = greatest(floor((start - reserved) / (capacity - reserved)), lit(0))
    bucket_start = when(
        bucket > 0, reserved + bucket * (capacity - reserved)
    ).otherwise(0)
    overflows = (start > bucket_start) & (start + col("cost") > bucket_start + capacity)
    return (
        prefix_sums_df.filter(~col("carried"))
        .groupBy(
            "conv_id",
            "segment",
            "n_segments",
            bucket.alias("cell"),
            overflows.alias("alone"),
        )
        .agg(
            sort_array(collect_list(turn)).alias("own"),
            min_by(struct("position", "system", "recent"), "position").alias("first"),
        )
        .select("conv_id", "segment", "n_segments", "own", "first.*")
    )


def _render_windows(spans_df: DataFrame, budget: WindowBudget) -> DataFrame:
    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    def render_prefix(turn: Column) -> Column:
        return concat(lit(TURN_START), escape(turn["role"]), lit(TEXT_START))

    def get_loss_span(turn: Column, index: Column) -> Column:
        start = array_sum(F.slice("chars", 1, index))
        span = struct(
            (start + length(render_prefix(turn))).alias("start"),
            (start + col("chars")[index] - len(TURN_END)).alias("end"),
        )
        return when(
            (index >= col("n_context_turns")) & (turn["role"] == ASSISTANT), span
        )

    remaining_tokens = (
        budget.max_tokens
        - coalesce("system.tokens", lit(0))
        - array_sum(col("own.tokens"))
    )
    history_limit = least(remaining_tokens, lit(budget.history_tokens))
    history = F.filter(
        "recent",
        lambda _, index: array_sum(F.slice("recent.tokens", index + 1, size("recent")))
        <= history_limit,
    )
    blocks = transform(
        "turns",
        lambda turn: concat(render_prefix(turn), escape(turn["text"]), lit(TURN_END)),
    )
    rendered_df = (
        spans_df.withColumn(
            "turns", concat(array_compact(array("system")), history, "own")
        )
        .withColumns({"n_context_turns": size("turns") - size("own"), "blocks": blocks})
        .withColumn("chars", transform("blocks", lambda block: length(block)))
    )
    n_tokens = array_sum(col("turns.tokens"))
    is_unnumbered = col("segment").isNull().alias("unnumbered")
    return rendered_df.select(
        "conv_id",
        struct(is_unnumbered, "segment", "position").alias("window_id"),
        concat_ws("", "blocks").alias("text"),
        array_compact(transform("turns", get_loss_span)).alias("loss_spans"),
        "n_context_turns",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
        "segment",
        "n_segments",
    )
