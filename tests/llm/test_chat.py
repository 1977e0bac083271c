"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random

from ratioquant.llm.chat import format_chats, deduplicate_conversations
from ratioquant.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_alternating_turns(conversations):
    return [
        (conv_id, 10 * turn + conv_id, "assistant" if turn % 2 else "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def test_removes_duplicate_and_prefix_conversations(spark, any_group_size):
    rng = random.Random(1)
    logs = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(60)]
    expected = {
        (logs.index(log), len(log), logs.count(log))
        for log in logs
        if not any(other != log and other.startswith(log) for other in logs)
    }
    assert sorted(
        deduplicate_conversations(
            create_local_df(spark, make_alternating_turns(logs), TURNS_SCHEMA)
        ).collect()
    ) == sorted(expected)


def test_spans_cover_assistant_replies(spark):
    turns_df = create_local_df(
        spark,
        make_alternating_turns(
            [["Hi"], ["Hi", "Héllo", "Bye?", "Bye"], ["Hi", "Héllo"]]
        ),
        TURNS_SCHEMA,
    )
    (chat,) = format_chats(with_conflicting_columns(turns_df)).collect()
    assert chat.conv_id == 1 and chat.text.startswith(
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo"
    )
    assert [chat.text[span.start : span.end] for span in chat.spans] == [
        "Héllo<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]


def test_long_conversation_is_split_into_parts_without_data_loss(spark, any_group_size):
    texts = [f"{turn} " * (50_000 if turn == 7 else 5) for turn in range(40)]
    parts = sorted(
        format_chats(
            create_local_df(
                spark, make_alternating_turns([texts, texts[:9]]), TURNS_SCHEMA
            ),
            part_chars=300,
        ).collect()
    )
    assert len(parts) > 5 and {(part.conv_id, part.n_turns) for part in parts} == {
        (0, 40)
    }
    assert [(part.part, part.n_parts) for part in parts] == [
        (index, len(parts)) for index in range(len(parts))
    ]
    assert "".join(part.text for part in parts).split("\n")[1::2] == [
        f"{text}<|im_end|>" for text in texts
    ]
    replies = [
        part.text[span.start : span.end] for part in parts for span in part.spans
    ]
    assert replies == [f"{text}<|im_end|>\n" for text in texts[1::2]]


def test_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "x")] * 2,
        (2, 0, "system", "x"),
        (3, 0, None, "x"),
        (4, 0, "x", None),
        (5, 0, "x", ""),
        *[
            (6, None, "user", "last"),
            (6, 3, "user", "tied"),
            (6, 3, "assistant", "tied"),
        ],
        (None, 0, "user", "nobody's"),
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(create_local_df(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert {conv_id: chat.n_turns for conv_id, chat in chats.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 3,
    }
    assert chats[3].text == "<|im_start|>unknown\nx<|im_end|>\n"
    assert chats[4].text == chats[5].text == "<|im_start|>x\n<|im_end|>\n"
    assert chats[6].text.startswith("<|im_start|>assistant\ntied") and chats[
        6
    ].text.endswith("last<|im_end|>\n")


def test_empty_table(spark):
    assert format_chats(create_local_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_prefix_conversations_are_dropped_when_bloom_filter_is_saturated(
    spark, nothing_fits
):
    logs = [
        [f"question {chat}", "answer", "thanks"][:length]
        for chat in range(400)
        for length in (1, 2, 3)
    ]
    chats = format_chats(
        create_local_df(spark, make_alternating_turns(logs), TURNS_SCHEMA)
    ).collect()
    assert sorted((chat.conv_id, chat.n_turns) for chat in chats) == [
        (conv_id, 3) for conv_id in range(2, 1200, 3)
    ]
