"""Merkle manifest of a corpus: a root hash that covers every row, and an inclusion proof for each row.

The leaves of each source form a tree, and the subroots of all sources form a top-level tree. A node's
rank, written in base fan-out, encodes its path from the root, so the rank is split into digit columns
and a ``block``. Within a block, each aggregation drops one digit from the grouping key and nests a
group of siblings inside their parent. Unnesting the result with ``transform`` and ``explode`` gives
every node its siblings, so proofs are built without a join.

Blocks have a bounded size, and their roots are the nodes of the next tier. In the top-down pass, the
proof of a block's root is added to the block as an extra row. Texts are read once, and neither texts
nor completed proofs are shuffled. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import as_column
from ratioquant.llm.frames import compute_global_window
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.measures import running_count
from ratioquant.operators.ordered import add_running_global
from ratioquant.session import materialize, task_count

_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree settings. A leaf hashes the ``fields`` of its row, and a parent has up to ``fan_out`` children.

    Each task nests ``block_levels`` levels at a time, which bounds its memory use without affecting any hash.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16
    block_levels: int = 3

    def __post_init__(self) -> None:
        if not self.fields or self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs fields, a fan_out of at least 2 and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_levels

    def leaf(self, **overrides: Column) -> Column:
        """Return the hash of a row's fields, substituting any columns given in ``overrides``.

        Each field is serialised as ``-`` if null and as ``<byte length>:<text>`` otherwise, so that
        different rows never have the same encoding.
        """
        texts = (
            overrides.get(name, as_column(name)).cast("string") for name in self.fields
        )
        encoded = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256
        )


@dataclass(frozen=True, eq=False)
class _Trees:
    """Materialized tiers of nodes with ``tree``, ``rank``, ``hash`` and ``item`` columns. The last tier holds the roots."""

    layout: TreeLayout
    tiers: list[DataFrame]

    @classmethod
    def over(cls, nodes: DataFrame, max_nodes: int, layout: TreeLayout) -> "_Trees":
        tiers = [nodes]
        while layout.block_size ** (len(tiers) - 1) < max_nodes:
            blocks = _nest_into_blocks(
                tiers[-1].withColumns({"item": F.lit(None), "above": F.lit(None)}),
                layout,
            )
            block_roots = blocks.select(
                "tree",
                F.col("block").alias("rank"),
                "node.hash",
                F.lit(None).alias("item"),
            )
            tiers.append(materialize(block_roots))
        return cls(layout, tiers)

    @property
    def tops(self) -> DataFrame:
        return self.tiers[-1]

    def descend(self, parents: DataFrame) -> DataFrame:
        """Propagate the ``above`` struct from the roots to the leaves, extending its ``proof`` at each level."""
        for nodes in reversed(self.tiers[:-1] or self.tiers):
            proof_rows = parents.select(
                "tree", (F.col("rank") * self.layout.block_size).alias("rank"), "above"
            )
            parents = _unnest_blocks(
                _nest_into_blocks(
                    nodes.unionByName(proof_rows, allowMissingColumns=True), self.layout
                ),
                self.layout,
            )
        return parents


@dataclass(frozen=True, eq=False)
class Manifest:
    """The Merkle trees of a corpus. ``sources`` lists each ``source`` with its ``n_leaves`` and ``subroot``."""

    sources: DataFrame
    _of_leaves: _Trees
    _of_subroots: _Trees

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if it has no rows."""
        root_row = self._of_subroots.tops.first()
        return root_row and root_row.hash

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, extra columns, ``source``, ``rank``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from leaf to root, holding the ``left`` and ``right`` sibling hashes.
        """
        initial_proof = F.struct(
            F.col("hash").alias("root"), F.array().cast(_PROOF_SCHEMA).alias("proof")
        )
        subroots = self._of_subroots.descend(
            self._of_subroots.tops.withColumn("above", initial_proof)
        ).select(
            F.col("item").alias("tree"),
            F.lit(0).alias("rank"),
            F.col("above").withField("subroot", F.col("hash")).alias("above"),
        )
        leaves = self._of_leaves.descend(subroots).withColumnsRenamed(
            {"tree": "source", "hash": "leaf"}
        )
        return leaves.select(
            "item.*",
            "source",
            "rank",
            "leaf",
            "above.subroot",
            "above.root",
            "above.proof",
        )


def build_manifest(
    docs: DataFrame, layout: TreeLayout = TreeLayout(), /, **extra_columns: Column
) -> Manifest:
    """Build one Merkle tree per ``source``, with a leaf per row. Small ``extra_columns`` are passed through to the proofs.

    Leaves are sorted by ``doc_id`` and sources by byte order, both ascending with nulls first. While a level
    has multiple nodes, each group of siblings, including a trailing group of one, is reduced to the SHA-256 of
    their concatenated hex hashes. A single leaf is its source's subroot, and a single subroot is the root.

    Nulls and empty strings hash differently, and texts are hashed in full regardless of length. Rows with the
    same ``doc_id`` are ordered by hash, and each duplicate row gets its own leaf. Other columns are ignored,
    regardless of their names. Empty input has no root and no proofs.
    """
    item = F.struct(
        "doc_id", *(value.alias(name) for name, value in extra_columns.items())
    )
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        layout.leaf().alias("hash"),
        item.alias("item"),
    )
    # The order of identical rows is irrelevant. A unique tiebreaker lets the sort split many duplicates across partitions.
    leaves = materialize(leaves.withColumn("copy", F.monotonically_increasing_id()))
    numbered = add_running_global(
        leaves, ["tree", "item.doc_id", "hash", "copy"], place=running_count()
    )
    sizes = materialize(
        numbered.groupBy("tree").agg(
            F.min("place").alias("first"), F.count("*").alias("n_leaves")
        )
    )
    ranked = join_dimension(numbered, sizes, ["tree"]).withColumn(
        "rank", F.col("place") - F.col("first")
    )
    max_leaves, n_sources = sizes.agg(F.max("n_leaves"), F.count("*")).first()
    source_trees = _Trees.over(
        ranked.select("tree", "rank", "hash", "item"), max_leaves or 0, layout
    )

    source_roots = join_dimension(
        source_trees.tops.select("tree", "hash"), sizes, ["tree"]
    )
    source_roots = materialize(
        compute_global_window(
            source_roots,
            lambda df, window: window.running(df, ["first"], place=running_count()),
        )
    )
    subroots = source_roots.withColumns(
        {"item": F.col("tree"), "tree": F.lit(0), "rank": F.col("place") - 1}
    )
    corpus_tree = _Trees.over(
        subroots.select("tree", "rank", "hash", "item"), n_sources, layout
    )
    sources = source_roots.select(
        F.col("tree").alias("source"), "n_leaves", F.col("hash").alias("subroot")
    )
    return Manifest(sources, source_trees, corpus_tree)


def verify(df: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and ``proof``, and ``verified``, true if it matches ``root``.

    ``leaf`` is the hash of the row as received. Rows with a null leaf, proof or root fail verification.
    """

    def hash_parent(node_hash: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(
                F.array_join(step["left"], ""),
                node_hash,
                F.array_join(step["right"], ""),
            ),
            256,
        )

    folded = df.withColumn("folded_root", F.aggregate("proof", leaf, hash_parent))
    return folded.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def proof_digest_column() -> Column:
    """Return a single digest of all sibling hashes in a row's ``proof``, in level order from left to right."""
    return _hash_concatenated(
        F.transform("proof", lambda step: F.concat_ws("", step["left"], step["right"]))
    )


def _hash_concatenated(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _nest_into_blocks(df: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return one row per block, with its subtree nested in ``node``. Rows with a null hash only supply ``above``."""
    levels = range(layout.block_levels)
    digits = {
        f"digit_{level}": _rank_div(layout.fan_out**level) % layout.fan_out
        for level in levels
    }
    node = F.when(F.col("hash").isNotNull(), F.struct("rank", "hash", "item"))
    df = df.withColumn("block", _rank_div(layout.block_size))
    df = df.repartition(task_count(df.sparkSession), "tree", "block").withColumns(
        {"node": node, **digits}
    )

    sorted_nodes = F.array_sort(
        F.collect_list("node"),
        lambda left, right: (left["rank"] - right["rank"]).cast("int"),
    )
    children = F.col("children")
    parent_hash = F.when(_is_root_level(children), children[0]["hash"]).otherwise(
        _hash_concatenated(children["hash"])
    )
    parent = F.struct(
        children[0]["rank"].alias("rank"), parent_hash.alias("hash"), children
    )
    for level in levels:
        grouped = df.groupBy("tree", "block", *list(digits)[level + 1 :])
        df = grouped.agg(
            sorted_nodes.alias("children"), F.any_value("above", True).alias("above")
        )
        df = df.withColumn("node", parent).drop("children")
    return df


def _unnest_blocks(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Flatten each block to its bottom-level nodes, prepending each node's proof steps to the proof in ``above``."""
    children = F.col("node.children")

    def add_proof_step(child: Column, index: Column) -> Column:
        left = F.slice(children["hash"], 1, index)
        right = F.slice(children["hash"], index + 2, layout.fan_out)
        step = F.when(
            ~_is_root_level(children),
            F.struct(left.alias("left"), right.alias("right")),
        )
        return F.struct(child.alias("node"), step.alias("step"))

    step_cols = []
    for level in reversed(range(layout.block_levels)):
        blocks = blocks.select(
            "tree", "above", *step_cols, F.inline(F.transform(children, add_proof_step))
        )
        step_cols.insert(0, f"step_{level}")
        blocks = blocks.withColumnRenamed("step", step_cols[0])
    above = F.col("above").withField(
        "proof", F.concat(F.array_compact(F.array(*step_cols)), "above.proof")
    )
    return blocks.select("tree", "node.*", above.alias("above"))


def _is_root_level(siblings: Column) -> Column:
    """Return whether ``siblings`` consists of the only node on its level, which is the root of its tree."""
    return (F.size(siblings) == 1) & (siblings[0]["rank"] == 0)


def _rank_div(divisor: int) -> Column:
    return F.call_function("div", F.col("rank"), F.lit(divisor))
