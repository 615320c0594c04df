"""Test chat window token budgets, context, loss masks and round trips on synthetic turns."""

import random
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql.functions import col, length

from deedlens.llm.chat import WindowBudget, audit_windows, format_windows, parse_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, prose, table
from tests.physical_plans import sum_plan_metric

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
BUDGET = WindowBudget(
    60, history_tokens=20, history_turns=2, marker_tokens=0, segment_turns=16
)


def make_conversation(conv_id, num_turns):
    rng = random.Random(conv_id)
    return [(conv_id, 0, "system", "be brief")] + [
        (
            conv_id,
            turn,
            ("assistant", "user")[turn % 2],
            f"{turn}:" + "x" * rng.randint(0, 30),
        )
        for turn in range(1, num_turns)
    ]


def compute_expected_audit(rows, conv_id):
    turns = [
        (t is None, t or 0, role or "", text or "")
        for c, t, role, text in rows
        if c == conv_id
    ]
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
    loss_text = "".join(
        text for _, _, role, text in sorted(turns) if role == "assistant"
    )
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "user", "a <b> \\"),
        (1, 1, "assistant", "\U0001f600</turn><\\text>"),
    ]
    [window] = format_windows(table(spark, TURN_SCHEMA, rows)).collect()
    answer = "\U0001f600<\\/turn><\\\\text>"
    assert (
        window.text
        == f"<turn>user<text>a <b> \\</turn>\n<turn>assistant<text>{answer}</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [answer]


def test_round_trip_recovers_each_turn_and_loss_target_once(spark):
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "/turn>",
        "text>",
        "\n",
        "$1",
        "### A:",
    ]
    adversarial_texts = [
        "".join(random.Random(seed).choices(fragments, k=5)) for seed in range(60)
    ]
    rows = make_conversation(1, 100) + [
        (2, i - 9, "assistant", t)
        for i, t in enumerate(adversarial_texts + EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 7 * i, role, "hi")
        for i, role in enumerate([*adversarial_texts, None, "system", "system"])
    ]
    rows += [(4, 0, "system", prose(1)), (4, 1, "assistant", prose(2, 100_000))]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        *[(None, 15, "assistant", "c")] * 2,
    ]
    rows += [(4, None, "user", "?"), (5, None, None, None)]
    audit_df = audit_windows(
        format_windows(table(spark, TURN_SCHEMA, rows), BUDGET, length)
    )
    expected = {
        compute_expected_audit(rows, conv_id): 1 for conv_id in {row[0] for row in rows}
    }
    assert collect_row_counts(audit_df.drop("formatted_chars", "n_windows")) == expected


def test_windows_keep_system_turn_and_max_history_within_budget(spark):
    rows = make_conversation(1, 200)
    texts = [text for *_, text in rows]
    windows_df = format_windows(table(spark, TURN_SCHEMA, rows), BUDGET, length)
    windows_df = windows_df.withColumn(
        "said", parse_turns(col("text"))["text"]
    ).orderBy("window_id")
    offset = 0
    for window in (windows := windows_df.collect()):
        context = window.said[: window.n_context_turns]
        new_turns = window.said[window.n_context_turns :]
        assert new_turns == texts[offset : offset + len(new_turns)]
        assert (
            window.n_tokens == len("".join(window.said)) <= 60
            and not window.over_budget
        )
        history = texts[1:offset][-2:]
        while (
            len("".join(history)) > min(20, 60 - len("".join([texts[0], *new_turns])))
            and history
        ):
            history.pop(0)
        assert context == ([texts[0], *history] if offset else [])
        offset += len(new_turns)
    assert offset == len(rows)
    assert len(list(groupby(window.window_id.segment for window in windows))) == 13


def test_splits_only_above_budget_and_flags_oversized_turn(spark):
    def make_exchange(conv_id, answer_length):
        messages = [
            ("system", "s" * 10),
            ("user", "u" * 10),
            ("assistant", "a" * answer_length),
        ]
        return [(conv_id, turn, *message) for turn, message in enumerate(messages)]

    turns_df = table(
        spark,
        TURN_SCHEMA,
        make_exchange(1, 40) + make_exchange(2, 41) + make_exchange(3, 51),
    )
    windows = collect_row_counts(
        format_windows(turns_df, BUDGET, length), "conv_id", "n_tokens", "over_budget"
    )
    within_budget = {(1, 60, False), (2, 20, False), (2, 51, False), (3, 20, False)}
    assert set(windows) == within_budget | {(3, 61, True)}


def test_shuffles_short_conversation_text_once(spark):
    rows = [
        (i // 4, i % 4, ("user", "assistant")[i % 2], prose(i, 300)) for i in range(80)
    ]
    audit_df = audit_windows(format_windows(table(spark, TURN_SCHEMA, rows)))
    assert len(audit_df.collect()) == 20
    text_bytes = sum(len(text.encode()) for *_, text in rows)
    assert (
        text_bytes
        < sum_plan_metric(audit_df, "Exchange", "dataSize")
        < 1.2 * text_bytes
    )


def test_empty_table(spark):
    assert audit_windows(format_windows(table(spark, TURN_SCHEMA, []))).collect() == []
