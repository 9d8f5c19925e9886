"""Format conversations as training windows within a token budget, using only Spark SQL functions.

A turn is rendered as `<|role|>user<|text|>Hello<|end|>`. Prefix sums of the token counts give each turn an
offset in its conversation. Sliding frames cover these offsets: each spans the budget minus the system turn and
overlaps the previous frame by the history size. A turn is new in the first frame that contains its end, so each
turn's window can be computed independently and a long conversation need not fit in one partition.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.expressions import let, running_totals
from lakehaul.operators.joins import KeySet
from lakehaul.operators.ordered import scan_groups, scan_small_groups
from lakehaul.scratch import materialize

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>"
# Per-turn overhead: the three markers and the role.
TOKENS_PER_TURN = 4
# Matches what follows the opening bracket of a control token, in this chat template and other common ones.
_CONTROL_TOKEN_PATTERN = r"\||/?s>|/?SYS>>|/?INST\]"


def escape(text: str) -> str:
    """Return SQL that adds a backslash after each control token's opening bracket, even if it is already escaped."""
    return rf"regexp_replace({text}, r'([<\[])(?=\\*+(?:{_CONTROL_TOKEN_PATTERN}))', r'$1\\')"


def unescape(text: str) -> str:
    """Return SQL that exactly reverses `escape`."""
    return rf"regexp_replace({text}, r'([<\[])\\(?=\\*+(?:{_CONTROL_TOKEN_PATTERN}))', '$1')"


def estimate_token_count(text: str = "text") -> Column:
    """Estimate the token count without a tokenizer: one per four letters of a word, and one per digit or symbol."""
    return F.regexp_count(text, F.lit(r"[a-zA-ZÀ-ɏ]{1,4}|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    tokens: Column | None = None,
    turns_per_task: int = 1_000,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) at turn boundaries into windows of at most `budget` tokens.

    A window starts with the active system turn, repeats up to `history_tokens` of earlier turns (or just the
    preceding turn, if it fits), and ends with its new turns. Every turn is new in exactly one window.
    `tokens` is the token count expression and defaults to `estimate_token_count`. The output columns are:

    - `conv_id` and `first_turn`, the number of turns in the conversation before the window's first new turn;
    - `n_repeated`, `n_new`, `n_tokens` and the formatted `text`;
    - `loss_spans`: zero-based `start` and `length`, in characters, of each new assistant text. Repeated turns are masked;
    - `over_budget`: flags the window of a turn too long to fit with the system turn. Such turns are not truncated.

    A later system turn starts a new window and replaces the previous system turn. Null roles and texts are treated as
    empty, and rows with a null `conv_id` form one conversation. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are preserved. Empty input produces empty output, and other columns are ignored.

    Text is shuffled once. Only conversations with more than `turns_per_task` turns are first split across
    tasks, which does not change the result.
    """
    if budget < 1 or history_tokens < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    text_tokens = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    conversation_key = F.xxhash64("conv_id").alias("conversation")
    df = turns.select(
        conversation_key,
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        (text_tokens + TOKENS_PER_TURN).alias("tokens"),
        # Break ties between duplicate rows so that they do not all end up in one task.
        F.spark_partition_id().alias("origin"),
    )
    turn_counts = turns.groupBy(conversation_key).count()
    skewed_keys = KeySet(
        materialize(turn_counts.where(F.col("count") > turns_per_task).drop("count"))
    )
    windows = _group_turns_by_window(
        _assign_turn_offsets(
            skewed_keys.others(df), scan_small_groups, budget, history_tokens
        )
    )
    if skewed_keys.n_keys:
        windows = windows.union(
            _group_turns_by_window(
                _assign_turn_offsets(
                    skewed_keys.matching(df), scan_groups, budget, history_tokens
                )
            )
        )
    return _render_windows(windows, budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding unescaped `new_turns` (`role`, `text`) and `loss_text` columns."""
    role_sql = unescape(f"substring(parts[0], {len(ROLE_MARK) + 1})")
    text_sql = unescape("parts[1]")
    parsed_turn_sql = let(
        f"struct({role_sql} AS role, {text_sql} AS text)",
        parts=f"split(marked, r'{re.escape(TEXT_MARK)}')",
    )
    new_turns_sql = (
        f"slice(split(text, r'{re.escape(END_MARK)}'), n_repeated + 1, n_new)"
    )
    span_text_sql = unescape("substring(text, span.start + 1, span.length)")
    return windows.withColumns(
        {
            "new_turns": F.expr(
                f"transform({new_turns_sql}, marked -> {parsed_turn_sql})"
            ),
            "loss_text": F.expr(
                f"array_join(transform(loss_spans, span -> {span_text_sql}), '')"
            ),
        }
    )


def _assign_turn_offsets(
    df: DataFrame, scan: Callable[..., DataFrame], budget: int, history_tokens: int
) -> DataFrame:
    """Add each turn's token offset (`start`), `width` and frame dimensions. System turns have zero width."""
    is_system = F.col("role") == "system"
    df = df.withColumn("width", F.when(is_system, 0).otherwise(F.col("tokens")))
    system_turn = F.when(is_system, F.struct("text", "tokens"))
    scanned_df = scan(
        df,
        ["conv_id"],
        ["turn", "role", "text", "origin"],
        totals={
            "place": F.lit(1),
            "start": F.col("width"),
            "section": is_system.cast("int"),
        },
        previous={"system": system_turn},
        following={"next_width": F.col("width")},
    )
    active_system_columns = {
        "section": F.col("section") + is_system.cast("int"),
        "system": F.coalesce(system_turn, "system"),
    }
    return (
        scanned_df.withColumns(active_system_columns)
        .withColumn(
            "room", F.expr(f"greatest({budget} - coalesce(system.tokens, 0), 1)")
        )
        .withColumn("overlap", F.expr(f"least({history_tokens}, room DIV 2)"))
        .withColumn("stride", F.expr("room - overlap"))
    )


def _window_id_sql(start: str, width: str) -> str:
    """Return SQL for a turn's window ID: twice the index of the first frame that contains its end.

    A turn that starts before that frame gets its own window, with the preceding odd ID.
    """
    frame_sql = f"(greatest({start} + {width} - 1 - overlap, 0) DIV stride)"
    return f"(2 * {frame_sql} - IF({start} < {frame_sql} * stride, 1, 0))"


def _group_turns_by_window(turns_with_offsets: DataFrame) -> DataFrame:
    """Return one row per window with its `turns` in order. Every turn costs tokens, so the budget bounds group size."""
    assigned_df = (
        turns_with_offsets.withColumn(
            "next",
            F.expr(
                f"IF(next_width > 0, {_window_id_sql('(start + width)', 'next_width')}, NULL)"
            ),
        )
        .withColumn(
            "home",
            F.expr(
                f"IF(width > 0, {_window_id_sql('start', 'width')}, coalesce(next, 0))"
            ),
        )
        .withColumn(
            "later",
            F.expr("IF(width > 0, greatest(2 * (start DIV stride), home), NULL)"),
        )
        .withColumn(
            "window",
            F.expr("explode(array_distinct(array_compact(array(home, next, later))))"),
        )
    )
    grouped_df = assigned_df.groupBy("conv_id", "section", "window").agg(
        F.expr(
            "sort_array(collect_list(struct(place, start, window = home AS is_new, role, text, tokens))) AS turns"
        ),
        F.expr("min(place) FILTER (WHERE window = home) AS first_turn"),
        F.expr("max(start + width - room) AS earliest"),
        F.expr("IF(min(width) > 0, first(system), NULL) AS retained"),
    )
    system_turn_sql = "struct(-1L AS place, 0L AS start, false AS is_new, 'system' AS role, retained.text, retained.tokens)"
    included_turns_sql = "filter(turns, turn -> turn.is_new OR turn.start >= earliest)"
    return grouped_df.where("first_turn IS NOT NULL").selectExpr(
        "conv_id",
        "first_turn",
        f"concat(IF(retained IS NULL, array(), array({system_turn_sql})), {included_turns_sql}) AS turns",
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    span_sql = f"struct(ends[i] - {len(END_MARK)} - length(texts[i]) AS start, length(texts[i]) AS length)"
    loss_spans_sql = f"array_compact(transform(turns, (turn, i) -> IF(turn.is_new AND turn.role = 'assistant', {span_sql}, NULL)))"
    turn_sql = f"concat('{ROLE_MARK}', {escape('turn.role')}, '{TEXT_MARK}', text, '{END_MARK}')"
    window_sql = let(
        f"struct(n_tokens, array_join(marked, '') AS text, {loss_spans_sql} AS loss_spans, n_tokens > {budget} AS over_budget)",
        n_tokens="aggregate(turns, 0L, (total, turn) -> total + turn.tokens)",
        texts=f"transform(turns, turn -> {escape('turn.text')})",
        marked=f"zip_with(turns, texts, (turn, text) -> {turn_sql})",
        ends=running_totals("transform(marked, text -> length(text))"),
    )
    return windows.selectExpr(
        "conv_id",
        "first_turn",
        "size(filter(turns, turn -> NOT turn.is_new)) AS n_repeated",
        "size(filter(turns, turn -> turn.is_new)) AS n_new",
        f"inline(array({window_sql})) AS (n_tokens, text, loss_spans, over_budget)",
    )
