"""Protein inference: group proteins by shared peptides and assign each peptide to one protein."""

import heapq
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.operators.components import find_connected_components
from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import running_sum
from ratioquant.operators.quality import drop_decoys
from ratioquant.session import materialize, get_max_group_rows


def find_protein_peptide_links(hits: DataFrame) -> DataFrame:
    """Return distinct protein-peptide pairs with each peptide's number of ``candidates`` and the first by name."""
    pairs = drop_decoys(hits).select("protein_entry", "peptide_seq").dropna()
    links, by_peptide = group_by(pairs, "peptide_seq").recount(pairs.distinct())
    return materialize(
        by_peptide.attach(
            links, candidates=F.count("*"), first_candidate=F.min("protein_entry")
        )
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root protein to its ``root``, the first protein of its connected component.

    Each of a peptide's proteins is connected to its first candidate, which needs one edge per link
    instead of one per pair of proteins.
    """
    edges = links.select("protein_entry", "first_candidate").toDF("node", "neighbour")
    return find_connected_components(edges).withColumnRenamed("node", "protein_entry")


def group_proteins(hits: DataFrame) -> DataFrame:
    """Group proteins transitively connected by shared peptides, naming each group after its first protein."""
    links = find_protein_peptide_links(hits)
    proteins = materialize(
        links.groupBy("protein_entry")
        .agg(
            F.count_if(F.col("candidates") == 1).alias("own_peptides"),
            F.count_if(F.col("protein_entry") == F.col("first_candidate")).alias(
                "counted_peptides"
            ),
        )
        .join(_find_component_roots(links), "protein_entry", "left")
        .withColumn("group_entry", F.coalesce("root", "protein_entry"))
    )
    with_group_sizes = group_by(proteins, "group_entry").attach(
        proteins, group_proteins=F.count("*"), group_peptides=F.sum("counted_peptides")
    )
    return with_group_sizes.select(
        "protein_entry",
        "group_entry",
        "group_proteins",
        "group_peptides",
        "own_peptides",
    )


def assign_peptides(hits: DataFrame) -> DataFrame:
    """Assign each peptide to one protein by greedy set cover, preferring the most unassigned peptides.

    A protein's count never increases, so a protein that ranks first for all of its peptides is
    guaranteed to get them. Each round selects all such proteins in parallel, which gives the same
    result as the sequential algorithm. Ties are broken by protein name.

    A few rounds are usually enough, but progress stalls on chains where each selection depends on
    the previous one. In that case each connected component is processed sequentially in one task:
    the whole component if it fits, otherwise as many of its top-ranked proteins as fit.
    """
    remaining = find_protein_peptide_links(hits).drop("first_candidate")
    count = remaining.count()
    batches = []
    while count or not batches:
        assignments, remaining = _run_assignment_round(remaining, count)
        batches.append(assignments)
        previous_count, count = count, remaining.count()
        if count > previous_count / 2:
            assignments, remaining = _choose_in_turn(
                _with_protein_groups(remaining, count), count
            )
            batches.append(assignments)
            count = remaining.count()
    return reduce(DataFrame.union, batches)


def _run_assignment_round(
    remaining: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Select the proteins that rank first for all their peptides; return the assignments and remaining links."""
    by_protein, by_peptide = (
        group_by(remaining, key, at_most=count)
        for key in ("protein_entry", "peptide_seq")
    )
    links = by_protein.attach(remaining, protein_peptides=F.count("*"))
    links = by_peptide.attach(
        links, best=F.min(F.struct(-F.col("protein_peptides"), "protein_entry"))
    )
    links = by_protein.attach(
        links, chosen=F.bool_and(F.col("best.protein_entry") == F.col("protein_entry"))
    )
    links = materialize(
        by_peptide.attach(links.drop("best"), taken=F.bool_or("chosen"))
    )
    assignments = links.where("chosen").select(
        "peptide_seq", "protein_entry", "candidates", "protein_peptides"
    )
    return assignments, links.where(~F.col("taken")).select(*remaining.columns)


def _with_protein_groups(remaining: DataFrame, count: int) -> DataFrame:
    """Add ``group_entry`` to the links if missing. Components can only split, so existing values stay valid."""
    if "group_entry" in remaining.columns:
        return remaining
    by_peptide = group_by(remaining, "peptide_seq", at_most=count)
    roots = _find_component_roots(
        by_peptide.attach(remaining, first_candidate=F.min("protein_entry"))
    )
    with_roots = group_by(remaining, "protein_entry", at_most=count).lookup(
        remaining, roots
    )
    return materialize(
        with_roots.select(
            *remaining.columns, F.coalesce("root", "protein_entry").alias("group_entry")
        )
    )


def _choose_in_turn(remaining: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Assign peptides sequentially to each group's top proteins; return the assignments and remaining links.

    If a group is truncated, its task stops as soon as an excluded protein could outrank the next candidate.
    """

    def assign_greedily(links: pd.DataFrame) -> pd.DataFrame:
        unassigned = {
            protein: set(peptides)
            for protein, peptides in links.groupby("protein_entry")["peptide_seq"]
        }
        queue = sorted(
            (-len(peptides), protein) for protein, peptides in unassigned.items()
        )
        priority_cutoff = (
            queue[-1] if len(links) < links["group_links"].iloc[0] else (0, "")
        )
        protein_by_peptide = {}
        while queue and queue[0] <= priority_cutoff:
            priority, protein = heapq.heappop(queue)
            peptides = unassigned[protein] = {
                peptide
                for peptide in unassigned[protein]
                if peptide not in protein_by_peptide
            }
            if len(peptides) == -priority:
                protein_by_peptide.update(dict.fromkeys(peptides, protein))
            elif peptides:
                heapq.heappush(queue, (-len(peptides), protein))
        assigned = links[
            links["peptide_seq"].map(protein_by_peptide) == links["protein_entry"]
        ]
        assigned = assigned[["peptide_seq", "protein_entry", "candidates"]]
        return assigned.assign(
            protein_peptides=assigned.groupby("protein_entry").transform("size")
        )

    keys = ("protein_entry", "peptide_seq", "group_entry")
    by_protein, by_peptide, by_group = (
        group_by(remaining, key, at_most=count) for key in keys
    )
    peptide_counts = materialize(
        remaining.groupBy("group_entry", "protein_entry").count()
    )
    with_group_sizes = by_group.attach(peptide_counts, group_links=F.sum("count"))
    ranked = by_group.running(
        with_group_sizes,
        [F.desc("count"), "protein_entry"],
        so_far=running_sum("count"),
    )
    top_proteins = ranked.where(
        F.col("so_far") <= get_max_group_rows(remaining.sparkSession)
    )
    top_links = by_protein.lookup(
        remaining, top_proteins.select("protein_entry", "group_links"), "inner"
    )
    schema = "peptide_seq string, protein_entry string, candidates bigint, protein_peptides bigint"
    assignments = materialize(
        top_links.groupBy("group_entry").applyInPandas(assign_greedily, schema)
    )
    return assignments, materialize(
        by_peptide.lookup(remaining, assignments.select("peptide_seq"), "anti")
    )
