"""Tests for chat deduplication and formatting. All conversations are synthetic."""

import random

import pytest

from clinmart.llm.chat import (
    ChatTemplate,
    deduplicate_snapshots,
    format_chats,
    render_conversations,
)
from clinmart.operators import frames, ranking
from clinmart.operators.frames import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import uses_python_workers, with_extra_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", ":", "]", ("[", "]"))


@pytest.mark.parametrize("as_if_large", [False, True])
def test_deduplicate_snapshots_drops_prefixes_and_duplicates(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(ranking, "MAX_RANGE_ROWS", 200)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("userh", "i")]
    chats = {
        conv_id: [("system", "be kind"), *rng.choices(messages, k=rng.randrange(5))]
        for conv_id in range(200)
    }
    chats |= {200: messages * 100, 201: messages * 99, 202: messages[::-1]}
    rows = [
        (conv_id, conv_id + 3 * i, *message)
        for conv_id, chat in chats.items()
        for i, message in enumerate(chat)
    ]
    turns = with_extra_columns(
        create_local_df(spark, rng.sample(rows, len(rows)), SCHEMA),
        "prefix",
        "place",
        "whole",
    )

    def is_superseded(conv_id):
        chat = chats[conv_id]
        return any(
            other[: len(chat)] == chat
            and (len(other), -other_id) > (len(chat), -conv_id)
            for other_id, other in chats.items()
        )

    assert_same_rows(
        deduplicate_snapshots(turns),
        turns.filter(
            turns.conv_id.isin(
                [conv_id for conv_id in chats if not is_superseded(conv_id)]
            )
        ),
    )


def test_renders_edge_case_turns_with_trained_spans_on_assistant_replies(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", "hi [assistant:yes]"),
        (1, 1, "assistant", "😀"),
        (1, 1, "assistant", "😀"),
    ]
    rows += [
        (1, None, "assistant", long_text),
        (1, 2, None, None),
        (None, 0, "user", "lost"),
        (2, 5, *rows[0][2:]),
    ]
    formatted = format_chats(
        with_extra_columns(create_local_df(spark, rows, SCHEMA), "part", "n_turns"),
        PLAIN_TEMPLATE,
    )
    (chat,) = formatted.collect()
    assert (chat.conv_id, chat.part, chat.n_turns) == (
        1,
        0,
        4,
    ) and not uses_python_workers(formatted)
    assert (
        chat.text
        == f"[user:hi �assistant:yes�][assistant:😀][unknown:][assistant:{long_text}]"
    )
    assert [chat.text[span.start :][: span.length] for span in chat.trained_spans] == [
        "😀]",
        f"{long_text}]",
    ]


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    (chat,) = format_chats(create_local_df(spark, rows, SCHEMA)).collect()
    assert (chat.conv_id, chat.n_turns) == (1, 2)


def test_long_conversation_is_split_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (-7, 0, 1, 2, 5, None)]
    parts = (
        render_conversations(
            create_local_df(spark, rows, SCHEMA), PLAIN_TEMPLATE, part_turns=2
        )
        .orderBy("part")
        .collect()
    )
    assert [part.text for part in parts] == [
        "[user:-7][user:0]",
        "[user:1][user:2]",
        "[user:5][user:None]",
    ]


def test_part_size_is_bounded_regardless_of_turn_numbers(spark):
    null_turns, tied_turns = (
        [(conv_id, turn, "user", str(n)) for n in range(25)]
        for conv_id, turn in ((1, None), (2, 0))
    )
    timestamp_turns = [(3, 1_700_000_000 + 9000 * n, "user", str(n)) for n in range(10)]
    duplicate_turns = [(4, 0, "user", "again")] * 50
    parts = render_conversations(
        create_local_df(
            spark, null_turns + tied_turns + timestamp_turns + duplicate_turns, SCHEMA
        ),
        PLAIN_TEMPLATE,
        part_turns=10,
    )
    expected = [
        (conv_id, *part) for conv_id in (1, 2) for part in enumerate((10, 10, 5))
    ] + [(3, 0, 10), (4, 0, 1)]
    assert (
        sorted(map(tuple, parts.select("conv_id", "part", "n_turns").collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_local_df(spark, [], SCHEMA)).isEmpty()
