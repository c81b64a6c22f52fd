"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from pricefeed.llm.chat import TURN_START, compute_conversation_digests, format_chats
from tests.llm.support import expected_digests, create_df, uses_python_udf

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant",
        "<\\|",
        "<\\\\|",
        "<",
        "|",
        "\\",
        "\n",
        "é😀",
        "$1",
        "word ",
    ]
    rows = [(1, 0, "system", "be brief")]
    rows += [
        (
            1,
            turn,
            ("assistant", "user")[turn % 2],
            "".join(rng.choices(fragments, k=rng.randint(0, 5))),
        )
        for turn in range(1, 500)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, "no role"),
        (2, 1, "assistant", None),
        (2, 2, "a\nb <|", "x"),
    ]
    rows += [(3, 0, "assistant", "twice")] * 2 + [
        (3, 0, "assistant", "tied"),
        (3, 1, "system", "late"),
    ]
    return rows + [
        (None, 0, "user", "no id"),
        (4, 0, "system", "s " * 300),
        (4, 1, "assistant", "long " * 20_000),
    ]


def test_turns_and_targets_round_trip_exactly_once_regardless_of_partitioning(spark):
    rows = generate_edge_case_turns()
    unsplit_df, split_df = (
        format_chats(create_df(spark, rows, SCHEMA), 80, 30, turns_per_task=limit)
        for limit in (1000, 1)
    )
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(unsplit_df).collect()
    } == expected_digests(rows)
    windows = sorted(unsplit_df.collect(), key=str)
    assert windows == sorted(split_df.collect(), key=str) and not uses_python_udf(
        unsplit_df
    )
    assert {
        window.conv_id
        for window in windows
        if window.n_tokens > 80 or window.over_budget
    } == {4}
    assert all(
        window.text.startswith(f"{TURN_START}system\nbe brief")
        for window in windows
        if window.conv_id == 1
    )


def test_windows_repeat_system_turn_and_history_outside_loss_mask(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = create_df(
        spark,
        [(1, turn, role, f"text{turn}") for turn, role in enumerate(roles)],
        SCHEMA,
    )
    windows = sorted(
        format_chats(turns_df, budget=40, history=10, count_tokens=F.length).collect()
    )

    def render_turns(*indices: int) -> str:
        return "".join(
            f"<|im_start|>{roles[index]}\ntext{index}<|im_end|>\n" for index in indices
        )

    assert [(window.text, window.n_repeated) for window in windows] == [
        (render_turns(0, 1, 2, 3), 0),
        (render_turns(0, 3, 4, 5), 2),
    ]
    loss_texts = [
        [window.text[start : start + length] for start, length in window.loss_spans]
        for window in windows
    ]
    assert loss_texts == [["text2"], ["text4"]]


def test_empty_input_returns_no_windows(spark):
    assert (
        compute_conversation_digests(
            format_chats(create_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_rejects_history_that_fills_token_budget(spark):
    with pytest.raises(ValueError, match="history"):
        format_chats(create_df(spark, [], SCHEMA), budget=10, history=10)
