"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ratioquant.llm.trie import build_trie
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from ratioquant.sources.tables import create_local_df
from tests.builders import settings
from tests.executors import collect_before_and_after_executor_loss
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain import build_reference_trie

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
    "ends_sha256",
)


def create_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def conversations_to_df(spark, conversations):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return create_turns_df(spark, rows[::-1])


def make_branching_conversations(count):
    rng = random.Random(5)
    choices = [("user", "hi"), ("user", "né 😀"), ("assistant", "hi")]
    conv_ids = rng.sample(range(-50, 999), count)
    return {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 6)))
        for conv_id in conv_ids
    }


def collect_node_stats(trie):
    return sorted(map(tuple, trie.with_end_digests().select(*NODE_COLUMNS).collect()))


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS: 30, MAX_BROADCAST_ROWS: 2}], ids=["whole", "split"]
)
def test_nodes_match_reference_trie(spark, limits):
    conversations = make_branching_conversations(150) | {
        1000: (("user", "again"),) * 90,
        1001: (("user", "again"),) * 70,
    }
    conversations |= dict.fromkeys(
        range(8000, 10_500), (("user", "hi"), ("user", "very common"))
    )
    with settings(spark, limits):
        trie = build_trie(conversations_to_df(spark, conversations))
        assert collect_node_stats(trie) == build_reference_trie(conversations)
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] == 1024


def test_handles_edge_case_rows_and_empty_conversations(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        *[
            (1, 5, "user", None),
            (1, None, None, "first"),
            (2, 0, "", "first"),
            (2, 1, "user", ""),
        ],
        *[
            (3, 0, "user", "twice"),
            (3, 0, "user", "twice"),
            (4, 0, "user", "tied"),
            (4, 0, "assistant", "tied"),
        ],
        *[
            (5, 0, "user", long_text),
            (6, 0, "user", long_text),
            (7, 0, "user", f"{long_text}!"),
        ],
        *[(8, 0, "a", "b:c"), (9, 0, "a:b", "c"), (None, 0, "user", "nobody's")],
    ]
    expected = {
        **dict.fromkeys([0, 10], ()),
        **dict.fromkeys([1, 2], (("", "first"), ("user", ""))),
        3: (("user", "twice"),) * 2,
        4: (("assistant", "tied"), ("user", "tied")),
        **dict.fromkeys([5, 6], (("user", long_text),)),
        7: (("user", f"{long_text}!"),),
        8: (("a", "b:c"),),
        9: (("a:b", "c"),),
    }
    turns_df = with_conflicting_columns(create_turns_df(spark, rows)).withColumns(
        dict.fromkeys(["depth", "chars"], F.lit(1))
    )
    conv_ids_df = create_local_df(
        spark, [(0,), (1,), (10,), (10,), (None,)], "conv_id int"
    )
    assert collect_node_stats(
        build_trie(turns_df, conv_ids_df)
    ) == build_reference_trie(expected)


def test_empty_input_produces_no_nodes(spark):
    assert collect_node_stats(build_trie(create_turns_df(spark, []))) == []


def test_trie_round_trips_conversations_and_survives_executor_loss(spark):
    conversations = make_branching_conversations(60)
    turns_df = conversations_to_df(spark, conversations)
    trie = build_trie(turns_df)
    turns_by_node = {
        bytes(row.node): row for row in trie.last_turns(turns_df).collect()
    }

    def reconstruct_turns(node):
        row = turns_by_node.get(bytes(node))
        return (*reconstruct_turns(row.parent), (row.role, row.text)) if row else ()

    assert {
        conv_id: reconstruct_turns(row.node)
        for row in trie.ends.collect()
        for conv_id in row.conv_ids
    } == conversations
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    assert all(
        row.is_leaf == (conversations[row.conv_id] not in proper_prefixes)
        for row in trie.sequences.collect()
    )
    before, after = collect_before_and_after_executor_loss(trie.with_end_digests())
    assert before == after
