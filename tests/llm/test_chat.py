"""Tests for chat formatting and windowing. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakehaul.llm.chat import (
    TOKENS_PER_TURN,
    escape,
    format_windows,
    parse_windows,
    unescape,
)
from lakehaul.llm.queries import chat_digests
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import prose, with_conflicting_columns
from tests.support import to_multiset, max_partition_fraction, explain_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = [
    "<|role|>",
    "<|text|>",
    "<|end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
]


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return re.findall(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", formatted, re.DOTALL)


def count_turn_tokens(turns: list[tuple[str, str]]) -> int:
    return sum(len(text) + TOKENS_PER_TURN for _, text in turns)


def test_short_conversation_fits_in_one_window(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hello"),
    ]
    [window] = format_windows(
        create_local_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert window.text == (
        r"<|role|>system<|text|>Be brief<|end|><|role|>user<|text|>Hello<|end|><|role|>assistant<|text|>Hi <\/s><|end|>"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"Hi <\/s>"]


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<<[\\\\|/s>$\n", "INST]", "end|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3_000)]
    df = create_local_dataframe(spark, zip(texts), "text string").selectExpr(
        "text", escape("text"), unescape(escape("text"))
    )
    for text, escaped, restored in df.collect():
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


@pytest.mark.parametrize(
    ("budget", "history"), [(120, 40), (120, 0), (60, 1_000), (10, 3)]
)
def test_windows_satisfy_invariants(spark, as_if_large, budget, history):
    rng = random.Random(budget + history)
    conversations = {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 3) + rng.choices(
            ["user", "assistant", "system"], [9, 9, 1], k=conv_id + 1
        )
        lengths = [rng.choice([3, 8, 15, 30, 30, 70, 130]) for _ in roles]
        conversations[conv_id] = [
            (role, f"{n}:".ljust(lengths[n], "x")) for n, role in enumerate(roles)
        ]
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    args = (
        create_local_dataframe(spark, rows, TURNS_SCHEMA),
        budget,
        history,
        F.length("text"),
    )
    windows, sliced_windows = (
        sorted(parse_windows(format_windows(*args, limit)).collect())
        for limit in (1_000, 10)
    )
    assert sliced_windows == windows

    seen_turns = defaultdict(list)
    for window in windows:
        turns, prior_turns = parse_turns(window.text), seen_turns[window.conv_id]
        repeated_turns, new_turns = (
            turns[: window.n_repeated],
            turns[window.n_repeated :],
        )
        assert (window.first_turn, window.n_tokens, window.new_turns) == (
            len(prior_turns),
            count_turn_tokens(turns),
            new_turns,
        )
        assert window.over_budget == (count_turn_tokens(turns) > budget)
        assert not window.over_budget or sum(role != "system" for role, _ in turns) <= 1
        assert window.loss_text == "".join(
            text for role, text in new_turns if role == "assistant"
        )

        active_system_prompt = [
            turn for turn in prior_turns + new_turns[:1] if turn[0] == "system"
        ][-1:]
        assert (
            [turn for turn in turns if turn[0] == "system"]
            == active_system_prompt
            == turns[: len(active_system_prompt)]
        )
        context = [turn for turn in repeated_turns if turn[0] != "system"]
        assert context == prior_turns[len(prior_turns) - len(context) :]
        assert len(context) <= 1 or count_turn_tokens(context) <= history
        if prior_turns and "system" not in (prior_turns[-1][0], new_turns[0][0]):
            assert context or count_turn_tokens(turns + prior_turns[-1:]) > budget
        prior_turns += new_turns
    assert seen_turns == conversations


def test_edge_case_rows_round_trip(spark):
    adversarial_text = "".join(CONTROL_STRINGS) + "<\\|end|> 😀 <"
    conversations = {
        1: [
            (None, "user", "no number"),
            (0, None, "no role"),
            (1, "assistant", None),
            (2, adversarial_text, adversarial_text),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", ""),
        ],
        None: [
            (0, "user", "no conversation"),
            (1, "assistant", adversarial_text),
            (2, "assistant", prose(1, 30_000)),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript_hash = sha256(
            "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns).encode()
        )
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_hash.hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    digests_df = chat_digests(
        with_conflicting_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    )
    assert to_multiset(digests_df.drop("formatted_chars", "n_windows")) == to_multiset(
        expected
    )


def test_large_conversation_is_split_across_partitions_without_python_udfs(
    spark, as_if_large
):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"
    )
    windows_df = format_windows(turns_df, budget=100, history_tokens=20)
    assert windows_df.selectExpr(
        "sum(n_new)", "sum(size(loss_spans))", "max(n_tokens)"
    ).first() == (20_000, 20_000, 100)
    assert max_partition_fraction(windows_df) < 0.4
    assert not any(
        operator in explain_plan(windows_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_small_conversations_are_shuffled_once(spark):
    turns_df = spark.range(100).selectExpr(
        "id DIV 4 AS conv_id", "id AS turn", "'user' AS role", "'ok' AS text"
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", explain_plan(chat_digests(turns_df)))) == 1
    )


def test_empty_input_produces_no_windows(spark):
    assert chat_digests(create_local_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
