"""Prefix trie over conversations, used to find shared prefixes and measure how much text deduplicating them saves.

Each conversation prefix is identified by a rolling hash of its turns. The trie is built in three steps:

1. Deduplicate identical conversations into one sequence, with a weight and a list of conversation ids.
2. Find the leaves with an anti-join that drops sequences that are a prefix of another sequence.
3. Join each sequence's weight to all of its prefixes and aggregate by prefix to produce the nodes.

Subtree totals need no trie traversal. Each node is owned by the sequence with its smallest
``conv_id``, so a sequence owns its path from some depth onward and can compute its contribution to
each prefix's subtree. Every step is therefore linear in the number of turns, and hot prefixes are
partially aggregated before the shuffle. Texts are hashed map-side as they are read.
"""

import hashlib
import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.workers import map_batches
from ratioquant.operators.groups import (
    Groups,
    add_row_numbers,
    group_by,
    join_dimension,
)
from ratioquant.operators.measures import RunningAggregate, running_count, running_sum
from ratioquant.session import materialize, task_count

# A node id is 128 bits, made up of two independent rolling hashes. The root id is all zeros.
_HASH_HALVES = ("high", "low")
_ROOT_NODE = bytes(16)

_SEQUENCE_COLUMNS = ("node", "n_turns", "total_chars")
_IDS_PER_PART = 1024


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    ``nodes`` has one row per ``node``, with its ``parent``, its ``depth`` and:

    * ``conv_id`` and ``parent_conv_id``: the smallest member id of the node and of its parent;
    * ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in its subtree;
    * ``saved_chars``: the characters saved in its subtree by storing each node's last text once, not once per member.

    ``sequences`` has one row per terminal node (where a conversation ends), with the smallest ``conv_id`` ending
    there, the number of such conversations as ``weight``, and ``is_leaf``. ``ends`` lists those ``conv_ids`` in
    ascending order, split into bounded-size chunks numbered by ``part``.
    """

    nodes: DataFrame
    sequences: DataFrame
    ends: DataFrame

    def last_turns(self, turns: DataFrame) -> DataFrame:
        """Return each non-root node's last ``role`` and ``text``. Together with ``ends``, these reconstruct ``turns``."""
        texts_df = (
            _add_turn_metadata(turns)
            .select("conv_id", "digest", "role", "text")
            .dropDuplicates(["conv_id", "digest"])
        )
        return self.nodes.join(texts_df, ["conv_id", "digest"]).select(
            "node", "parent", "role", "text"
        )

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Partial SHA-256 digests cannot be merged, so long lists are streamed through one hasher, a batch at a time.
        """
        ids_csv = F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias(
            "listed"
        )
        multipart_nodes_df = self.sequences.filter(
            F.col("weight") > _IDS_PER_PART
        ).select("node")
        single_part_df = self.ends.filter(F.col("part") == 0).join(
            multipart_nodes_df, "node", "anti"
        )
        digests_df = single_part_df.select(
            "node", F.sha2(ids_csv, 256).alias("ends_sha256")
        )
        if not multipart_nodes_df.isEmpty():
            parts_df = self.ends.join(multipart_nodes_df, "node", "semi").select(
                "node", "part", ids_csv
            )
            sorted_df = parts_df.repartition(
                task_count(parts_df.sparkSession), "node"
            ).sortWithinPartitions("node", "part")
            digests_df = digests_df.union(
                map_batches(
                    sorted_df,
                    _compute_streaming_digests,
                    "node binary, ends_sha256 string",
                )
            )
        return self.nodes.join(digests_df, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every ``conv_id`` in ``conversations`` is also included; those without turns end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and a hash of the text; only the
    order matters, not the turn numbers. Duplicate rows count as separate turns. A null role or text is
    treated as empty, and texts are compared in full regardless of length. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored regardless of name. With no conversations, the trie has no root.
    """
    turn_metadata_df = materialize(_add_turn_metadata(turns).drop("text"))
    by_conversation = group_by(turn_metadata_df, "conv_id")
    prefixes_df = materialize(by_conversation.apply(turn_metadata_df, _hash_prefixes))
    conv_ids_df = turn_metadata_df.select("conv_id")
    if conversations is not None:
        conv_ids_df = conv_ids_df.union(
            conversations.select(F.col("conv_id").cast("bigint")).dropna()
        )
    paths_df = prefixes_df.unionByName(
        _assign_to_root(materialize(conv_ids_df.distinct())), allowMissingColumns=True
    )

    ends_df = materialize(_group_by_terminal_node(paths_df))
    weight = F.sum(F.size("conv_ids")).alias("weight")
    min_conv_id = F.min(F.col("conv_ids")[0]).alias("conv_id")
    sequences_df = ends_df.groupBy(*_SEQUENCE_COLUMNS).agg(weight, min_conv_id)

    leaves_df = sequences_df.join(
        prefixes_df.select(F.col("parent").alias("node")).distinct(), "node", "anti"
    )
    by_owner = (
        paths_df.groupBy("node", "depth", "chars_before")
        .agg(F.min("conv_id").alias("conv_id"))
        .groupBy("conv_id")
    )
    ownership_df = by_owner.agg(
        F.min("depth").alias("owned_from"),
        F.min("chars_before").alias("chars_not_owned"),
    )
    flagged_df = sequences_df.join(
        leaves_df.select("conv_id", F.lit(True).alias("is_leaf")), "conv_id", "left"
    )
    sequences_df = materialize(
        flagged_df.fillna({"is_leaf": False}).join(ownership_df, "conv_id", "left")
    )
    nodes_df = materialize(
        _aggregate_prefixes(
            by_conversation.lookup(paths_df, sequences_df.drop("node"), "inner")
        )
    )
    return PrefixTrie(
        _add_parent_ids(nodes_df),
        sequences_df.select("node", "conv_id", "n_turns", "weight", "is_leaf"),
        ends_df.select("node", "part", "conv_ids"),
    )


def _add_turn_metadata(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    serialized = F.concat_ws(":", F.octet_length(role), role, text)
    digest = F.unhex(F.sha2(serialized, 256)).alias("digest")
    chars = F.length(text).alias("chars")
    turn_metadata_df = turns.select(
        F.col("conv_id").cast("bigint"), "turn", role, text, digest, chars
    )
    return turn_metadata_df.filter(F.col("conv_id").isNotNull())


def _hash_prefixes(turns: DataFrame, conversations: Groups) -> DataFrame:
    """Map each turn to the ``node`` of the prefix ending at it. Turn hashes include depth, so XOR is order-sensitive."""

    def to_node_id(halves: Iterator[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    def merge_hashes(acc: Column, value: Column) -> Column:
        return F.coalesce(acc, F.lit(0)).bitwiseXOR(value)

    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in _HASH_HALVES
    }
    numbered_df = conversations.running(
        conversations.colocate(turns), ["turn", "role", "digest"], depth=running_count()
    )
    rolling_hashes = {
        half: RunningAggregate(turn_hashes[half], F.bit_xor, merge_hashes)
        for half in _HASH_HALVES
    }
    return conversations.running(
        numbered_df, ["depth"], chars_through=running_sum("chars"), **rolling_hashes
    ).select(
        "conv_id",
        F.col("depth").cast("bigint"),
        "digest",
        to_node_id(map(F.col, _HASH_HALVES)).alias("node"),
        to_node_id(
            F.col(half).bitwiseXOR(turn_hashes[half]) for half in _HASH_HALVES
        ).alias("parent"),
        (F.col("chars_through") - F.col("chars")).alias("chars_before"),
        "chars_through",
    )


def _assign_to_root(conversations: DataFrame) -> DataFrame:
    zero_cols = dict.fromkeys(
        ["depth", "chars_before", "chars_through"], F.lit(0).cast("bigint")
    )
    return conversations.select("conv_id").withColumns(
        {"node": F.lit(_ROOT_NODE), **zero_cols}
    )


def _group_by_terminal_node(paths_df: DataFrame) -> DataFrame:
    """Collect conversation ids by terminal node, in chunks that bound row size however many duplicates there are."""
    terminal_node = F.struct(
        F.col("depth").alias("n_turns"),
        "node",
        F.col("chars_through").alias("total_chars"),
    )
    ends_df = materialize(
        paths_df.groupBy("conv_id")
        .agg(F.max(terminal_node).alias("last"))
        .select("conv_id", "last.*")
    )
    part = F.floor((F.col("place") - 1) / _IDS_PER_PART).alias("part")
    by_part = add_row_numbers(
        ends_df, group_by(ends_df, "node"), ["conv_id"], "place"
    ).groupBy(*_SEQUENCE_COLUMNS, part)
    return by_part.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


def _aggregate_prefixes(paths_df: DataFrame) -> DataFrame:
    """Compute each node's subtree statistics by aggregating over the sequences that pass through it."""
    depth = F.col("depth")
    total_chars = F.col("total_chars")
    raw_chars = F.col("weight") * (total_chars - F.col("chars_before"))
    stored_chars = F.when(F.col("owned_from").isNull(), 0).otherwise(
        total_chars - F.greatest("chars_before", "chars_not_owned")
    )
    return paths_df.groupBy("node", "parent", "depth", "digest").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(
            (F.col("n_turns") > depth) & (F.col("owned_from") <= depth + 1)
        ).alias("n_children"),
        F.count_if("is_leaf").alias("n_leaves"),
        F.sum(raw_chars - stored_chars).alias("saved_chars"),
    )


def _add_parent_ids(nodes_df: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Only parents with multiple members are joined; the rest share their child's ``conv_id``."""
    shared_nodes_df = nodes_df.filter(
        (F.col("n_convs") > 1) & (F.col("n_children") > 0)
    )
    parents_df = shared_nodes_df.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    parent_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return join_dimension(nodes_df, parents_df, ["parent"]).withColumn(
        "parent_conv_id", parent_id
    )


def _compute_streaming_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["listed"].to_pylist())
    )
    for node, node_parts in itertools.groupby(parts, operator.itemgetter(0)):
        hasher = hashlib.sha256()
        for index, (_, ids_csv) in enumerate(node_parts):
            hasher.update(f",{ids_csv}".encode() if index else ids_csv.encode())
        yield pa.record_batch({"node": [node], "ends_sha256": [hasher.hexdigest()]})
