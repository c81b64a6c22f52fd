r"""Format conversations as training windows within a token budget.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Prefix sums of token counts give each turn's offset
in its conversation, and whole turns are packed into windows. Each window after the first repeats the initial
system turn and some recent history. The loss mask covers only assistant text that is new in its window, so each
assistant turn is a training target exactly once.

Edge cases: a null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then by role and
text; duplicate rows are separate turns. Rows with a null `conv_id` form one conversation. A turn that exceeds the
budget is never truncated: it gets its own window, flagged `over_budget`. Extra columns are ignored, and empty
input produces no windows.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.frames import bind, with_prefix_sums
from pricefeed.operators.sizing import (
    GROUP_LIMIT,
    apply_by_group_size,
    prepare_for_skew_join,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn overhead: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

# Conversations are packed in independent sections of this many token budgets to bound the row size.
SECTION_BUDGETS = 32


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits, and one per other non-space character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def escape(text: Column) -> Column:
    """Insert an extra backslash between every `<` and `|` so that text cannot inject special tokens."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(
    turns_df: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    turns_per_task: int = GROUP_LIMIT,
) -> DataFrame:
    """Pack turns (`conv_id`, `turn`, `role`, `text`) into windows with at most `history` tokens of repeated turns.

    Output columns: `conv_id`; `token_offset`, the offset of the first new turn in the conversation; `text`;
    `n_tokens`; `over_budget`; `n_repeated`, the number of repeated leading turns; and `loss_spans`, each a
    zero-based `start` and a `length` in code points of `text`. Conversations with more than `turns_per_task`
    turns are distributed across tasks.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget.")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    token_count = F.zeroifnull(count_tokens(text)).cast("long") + TEMPLATE_TOKENS
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count.alias("tokens"),
    )

    def pack_turns(df: DataFrame, is_small: bool) -> DataFrame:
        return _build_windows(
            _with_offsets_local(df) if is_small else _with_offsets_distributed(df),
            budget,
            history,
        )

    return apply_by_group_size(
        normalized_df.withColumn("key", F.xxhash64("conv_id")),
        "key",
        pack_turns,
        turns_per_task,
    )


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]


def _system_turn_struct() -> Column:
    return F.when(
        F.col("role") == "system",
        F.struct(F.lit(0).cast("long").alias("offset"), "tokens", "role", "text"),
    )


def _with_offsets_local(turns_df: DataFrame) -> DataFrame:
    """Add each turn's token `offset`, and the `system` turn if its conversation starts with one."""
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum("tokens").over(running_window) - F.col("tokens")
    return turns_df.withColumns(
        {
            "offset": offset,
            "system": F.first(_system_turn_struct()).over(running_window),
        }
    )


def _with_offsets_distributed(turns_df: DataFrame) -> DataFrame:
    offsets_df = with_prefix_sums(
        turns_df, [F.col("conv_id"), *_turn_order()], {"offset": F.col("tokens")}
    )
    first_turns_df = offsets_df.groupBy(F.col("conv_id").alias("opened")).agg(
        F.min("offset").alias("origin"),
        F.min_by(_system_turn_struct(), "offset").alias("system"),
    )
    joined_df = offsets_df.join(
        prepare_for_skew_join(first_turns_df),
        F.col("conv_id").eqNullSafe(F.col("opened")),
    )
    return joined_df.withColumn("offset", F.col("offset") - F.col("origin"))


def _build_windows(turns_df: DataFrame, budget: int, history: int) -> DataFrame:
    section_size = SECTION_BUDGETS * budget
    # Copy the last turns of each section into the next one to serve as its history.
    section = F.explode(
        F.sequence(
            F.floor(F.col("offset") / section_size),
            F.floor((F.col("offset") + history) / section_size),
        )
    )
    sections_df = (
        turns_df.withColumn("section", section)
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "tokens", "role", "text"))
            ).alias("turns"),
            F.first("system").alias("system"),
        )
    )
    new_turns = F.filter(
        "turns", lambda turn: turn.offset >= F.col("section") * section_size
    )
    spans_df = sections_df.select(
        "conv_id",
        F.inline(
            F.transform(
                _compute_window_spans(new_turns, budget, history), _select_span_turns
            )
        ),
    )
    n_tokens = F.aggregate(
        "shown", F.lit(0).cast("long"), lambda total, turn: total + turn.tokens
    )
    rendered_turns = F.transform("shown", _render_turn)
    return spans_df.select(
        "conv_id",
        "token_offset",
        F.array_join(
            F.transform(
                rendered_turns,
                lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END)),
            ),
            "",
        ).alias("text"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        F.size(
            F.filter("shown", lambda turn: turn.offset < F.col("token_offset"))
        ).alias("n_repeated"),
        _loss_spans(rendered_turns).alias("loss_spans"),
    )


def _compute_window_spans(new_turns: Column, budget: int, history: int) -> Column:
    """Compute each window's token offsets: `since` (history start), `start` (first new turn) and `limit` (max end)."""
    system_tokens = F.zeroifnull("system.tokens")

    def start_window(turn: Column) -> Column:
        capacity = budget - F.when(turn.offset > 0, system_tokens).otherwise(0)
        min_offset = F.greatest(
            turn.offset - F.least(F.lit(history), capacity - turn.tokens), system_tokens
        )
        history_start = F.least(
            turn.offset,
            F.array_min(
                F.filter(F.col("turns.offset"), lambda offset: offset >= min_offset)
            ),
        )
        return bind(
            history_start,
            lambda offset: F.struct(
                offset.alias("since"),
                turn.offset.alias("start"),
                (offset + capacity).alias("limit"),
            ),
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        fits_in_window = (
            turn.offset + turn.tokens <= F.try_element_at(spans, F.lit(-1)).limit
        )
        return F.when(fits_in_window, spans).otherwise(
            F.concat(spans, F.array(start_window(turn)))
        )

    return F.aggregate(
        new_turns,
        F.array().cast("array<struct<since:long,start:long,limit:long>>"),
        add_turn,
    )


def _select_span_turns(span: Column) -> Column:
    def is_in_span(turn: Column) -> Column:
        return (turn.offset == span.start) | (
            (turn.offset >= span.since) & (turn.offset + turn.tokens <= span.limit)
        )

    system_turns = F.filter(
        F.array("system"), lambda turn: turn.isNotNull() & (span.start > 0)
    )
    return F.struct(
        span.start.alias("token_offset"),
        F.concat(system_turns, F.filter("turns", is_in_span)).alias("shown"),
    )


def _render_turn(turn: Column) -> Column:
    return F.struct(
        F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n")).alias("head"),
        escape(turn.text).alias("body"),
        ((turn.role == "assistant") & (turn.offset >= F.col("token_offset"))).alias(
            "is_target"
        ),
    )


def _loss_spans(rendered_turns: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.head)
        length = F.length(turn.body)
        extended_spans = F.concat(
            acc.spans, F.array(F.struct(start.alias("start"), length.alias("length")))
        )
        return make_state(
            start + length + len(TURN_END),
            F.when(turn.is_target, extended_spans).otherwise(acc.spans),
        )

    return F.aggregate(
        rendered_turns,
        make_state(F.lit(0), F.array().cast("array<struct<start:int,length:int>>")),
        update_state,
    ).spans


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window's text and loss mask, adding its new `turns` (`role`, `text`) and unescaped `loss_text`."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(F.substr(raw_turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    raw_turns = F.split("text", re.escape(TURN_END))
    new_turns = F.filter(
        raw_turns,
        lambda raw_turn, index: (index >= F.col("n_repeated")) & (raw_turn != ""),
    )
    target_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span.start + 1, span.length)),
    )
    return windows_df.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "loss_text": F.array_join(target_texts, ""),
        }
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Audit formatted windows by computing counts and SHA-256 digests of each conversation's turns and targets.

    Partial digests cannot be merged, so unlike formatting, this collects each conversation into a single row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    window_content = F.struct(
        "token_offset", F.array_join(lines, "").alias("transcript"), "loss_text"
    )
    conversations_df = (
        parse_windows(windows_df)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(window_content)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("parts.loss_text", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )
