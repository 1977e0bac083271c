"""Convert chat logs to training texts, dropping snapshots that are prefixes of longer conversations.

A service that logs every request stores the same conversation many times, each slightly longer. A
rolling hash over the turns identifies every prefix of every conversation. A conversation whose final
hash matches a proper prefix of another is a snapshot, and an anti-join drops it. Only hashes are compared.
Snapshot texts are then filtered out before the shuffle, and the remaining conversations are rendered.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``. They are ordered by ``turn`` (nulls
last), then by role and by the SHA-256 of the text; only the relative order of turn numbers matters. Duplicate
rows count once. Null is distinct from every role and text. Turns with a null ``conv_id`` are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.frames import probe_bloom_filter
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.measures import RunningAggregate, running_count, running_sum
from ratioquant.session import materialize

_TURN_COLUMNS = ("conv_id", "turn", "role", "text")

# Two independent rolling hashes give each prefix a 128-bit fingerprint.
_PREFIX_HASH_COLUMNS = ("prefix_a", "prefix_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn, defaulting to the ChatML format. Texts are inserted without escaping."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for each conversation that is not a prefix of a longer one.

    Among exact duplicates, the smallest id is kept and ``n_copies`` holds the total number of copies.
    """

    def with_prefix_hashes(df: DataFrame, groups: Groups) -> DataFrame:
        hashes = {
            name: RunningAggregate(_turn_hash(name), F.bit_xor, _combine_hashes)
            for name in _PREFIX_HASH_COLUMNS
        }
        numbered = _with_turn_positions(groups.colocate(df), groups)
        return groups.attach(
            groups.running(numbered, ["position"], **hashes), n_turns=F.count("*")
        )

    digests = _with_digests(
        turns.select(*_TURN_COLUMNS).filter(F.col("conv_id").isNotNull())
    ).drop("text")
    prefixes = group_by(turns.select("conv_id"), "conv_id").apply(
        digests, with_prefix_hashes
    )
    prefixes = materialize(
        prefixes.select("conv_id", "position", "n_turns", *_PREFIX_HASH_COLUMNS)
    )
    is_last_turn = F.col("position") == F.col("n_turns")
    by_final_hash = prefixes.filter(is_last_turn).groupBy(*_PREFIX_HASH_COLUMNS)
    min_conv_id = F.min("conv_id").alias("conv_id")
    n_turns = F.max("n_turns").alias("n_turns")
    unique_conversations = by_final_hash.agg(
        min_conv_id, n_turns, F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter(~is_last_turn).select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    return unique_conversations.join(
        proper_prefixes, list(_PREFIX_HASH_COLUMNS), "anti"
    ).drop(*_PREFIX_HASH_COLUMNS)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 22
) -> DataFrame:
    """Deduplicate conversations and return their rendered ``text`` and the ``spans`` to train on.

    Each span holds the ``start`` and ``end`` character offsets of a reply, including its end-of-turn marker. Null
    text is rendered as an empty string. A conversation is one row with ``part`` 0, unless some turns start
    beyond ``part_chars`` characters; those go into additional parts to keep row sizes bounded.
    ``n_parts`` identifies split conversations, where a reply in a later part has its prompt in an earlier one.
    Extra input columns are ignored regardless of their names, and empty input produces empty output.
    """
    conversations = materialize(deduplicate_conversations(turns))
    role = F.coalesce("role", F.lit(template.missing_role))
    header = F.concat(F.lit(template.before_role), role, F.lit(template.after_role))
    body = F.concat(F.coalesce("text", F.lit("")), F.lit(template.after_text))
    turn_start = F.col("end") - F.length("piece")
    crosses_boundary = F.floor(F.col("end") / part_chars) > F.floor(
        turn_start / part_chars
    )
    split_flag = (crosses_boundary & (F.col("position") < F.col("n_turns"))).cast("int")

    def render_turns(df: DataFrame, groups: Groups) -> DataFrame:
        matched_turns = groups.colocate(df, conversations).filter(
            F.col("n_turns").isNotNull()
        )
        numbered = _with_turn_positions(
            _with_digests(matched_turns), groups
        ).withColumn("piece", F.concat(header, body))
        with_offsets = groups.running(
            numbered, ["position"], end=running_sum(F.length("piece"))
        )
        return groups.attach(
            groups.running(with_offsets, ["position"], cuts=running_sum(split_flag)),
            all_cuts=F.sum(split_flag),
        )

    candidate_turns = (
        probe_bloom_filter(
            turns.select(*_TURN_COLUMNS), conversations.select("conv_id")
        )
        .filter("passes")
        .select("row.*")
    )
    rendered_turns = group_by(turns.select("conv_id"), "conv_id").apply(
        candidate_turns, render_turns
    )
    reply_span = F.when(
        F.col("role") == template.trained_role,
        F.struct((turn_start + F.length(header)).alias("start"), "end"),
    )
    part_columns = {
        "part": (F.col("cuts") - split_flag).cast("int"),
        "n_parts": (F.col("all_cuts") + 1).cast("int"),
    }
    parts = (
        rendered_turns.withColumns(part_columns)
        .groupBy("conv_id", *part_columns, "n_turns", "n_copies")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"], ""
            ).alias("text"),
            F.sort_array(F.collect_list(reply_span)).alias("spans"),
            F.min(turn_start).alias("begin"),
        )
    )

    def to_part_offsets(span: Column) -> Column:
        return F.struct(
            *((span[field] - F.col("begin")).alias(field) for field in ("start", "end"))
        )

    return parts.withColumn("spans", F.transform("spans", to_part_offsets)).drop(
        "begin"
    )


def _with_digests(turns: DataFrame) -> DataFrame:
    return turns.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _with_turn_positions(df: DataFrame, groups: Groups) -> DataFrame:
    order = [F.asc_nulls_last(name) for name in ("turn", "role", "digest")]
    return groups.running(df.distinct(), order, position=running_count())


def _turn_hash(seed: str) -> Column:
    """Hash a single turn, including its position so that the running XOR is sensitive to order and repeats."""
    return F.xxhash64(
        F.lit(seed), "position", F.isnull("role"), "role", F.isnull("digest"), "digest"
    )


def _combine_hashes(earlier: Column, later: Column) -> Column:
    return F.coalesce(earlier, F.lit(0)).bitwiseXOR(later)
