"""Tests for protein inference and sequence search against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from ratioquant.analysis import inference
from ratioquant.operators.sequences import find_occurrences, match_peptides_to_proteins
from ratioquant.session import MAX_GROUP_ROWS
from ratioquant.sources.tables import create_local_df
from tests.builders import index_by_key, settings, table


@pytest.fixture(scope="module")
def links() -> set[tuple[str, str]]:
    rng = random.Random(5)
    chain = [f"chain {number}" for number in rng.sample(range(40), 40)]
    return {
        *(
            (protein, f"link {index + offset}")
            for index, protein in enumerate(chain)
            for offset in (0, 1)
        ),
        *((f"P{rng.randrange(40)}", f"pep {rng.randrange(70)}") for _ in range(90)),
        *((protein, "common") for protein in ("é", "😀", "￮", "Z", "z", "")),
        ("alone", "its own"),
    }


@pytest.fixture
def hits(spark, links):
    rows = [
        {"protein_entry": protein, "peptide_seq": peptide}
        for protein, peptide in sorted(links)
    ]
    decoy_rows = [
        {"protein_entry": "alone", "peptide_seq": "common", "db_type": "Reverse"}
    ]
    return table(
        spark,
        "peptide_hits",
        [*rows, *rows[:9], *decoy_rows, {"protein_entry": None}, {"peptide_seq": None}],
    )


def test_protein_groups_match_connected_components(hits, links, split_if_exhaustive):
    actual = index_by_key(inference.group_proteins(hits), "protein_entry")
    assert actual.keys() == {protein for protein, _ in links}
    proteins_per_peptide = Counter(peptide for _, peptide in links)
    for protein, row in actual.items():
        members, peptides = {protein}, set()
        while (
            new_peptides := {peptide for member, peptide in links if member in members}
            - peptides
        ):
            peptides |= new_peptides
            members |= {member for member, peptide in links if peptide in new_peptides}
        num_unique_peptides = sum(
            member == protein and proteins_per_peptide[peptide] == 1
            for member, peptide in links
        )
        assert row[1:] == (
            min(members),
            len(members),
            len(peptides),
            num_unique_peptides,
        )


def test_peptide_assignment_matches_sequential_greedy_set_cover(
    hits, links, split_if_exhaustive
):
    proteins_per_peptide, remaining, expected = (
        Counter(peptide for _, peptide in links),
        set(links),
        [],
    )
    while remaining:
        peptide_counts = Counter(protein for protein, _ in remaining)
        best_protein = min(
            peptide_counts, key=lambda protein: (-peptide_counts[protein], protein)
        )
        covered = {peptide for protein, peptide in remaining if protein == best_protein}
        expected += [
            (peptide, best_protein, proteins_per_peptide[peptide], len(covered))
            for peptide in covered
        ]
        remaining = {link for link in remaining if link[1] not in covered}
    assert sorted(inference.assign_peptides(hits).collect()) == sorted(expected)


def test_assignment_converges_on_long_chain_sorted_by_name(spark):
    chain = [
        {"protein_entry": f"{n:04d}", "peptide_seq": str(n + offset)}
        for n in range(1001)
        for offset in (0, 1)
    ]
    assigned_df = inference.assign_peptides(table(spark, "peptide_hits", chain)).select(
        "peptide_seq", "protein_entry"
    )
    assert dict(assigned_df.collect()) == {
        str(n): f"{n - n % 2:04d}" for n in range(1002)
    }


def test_chain_exceeding_group_limit_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_choose = inference._choose_in_turn
    monkeypatch.setattr(
        inference,
        "_choose_in_turn",
        lambda links, count: calls.append(count) or original_choose(links, count),
    )
    chain = [
        {"protein_entry": f"{n:04d}", "peptide_seq": str(n + offset)}
        for n in range(41)
        for offset in (0, 1)
    ]
    with settings(spark, {MAX_GROUP_ROWS: 40}):
        assigned_df = inference.assign_peptides(
            table(spark, "peptide_hits", chain)
        ).select("peptide_seq", "protein_entry")
    assert dict(assigned_df.collect()) == {
        str(n): f"{n - n % 2:04d}" for n in range(42)
    }
    assert len(calls) == 2


def test_peptide_matches_equal_substring_search(spark):
    rng = random.Random(6)
    residues = {
        f"P{number}": "".join(rng.choices("AKé", k=rng.randrange(60)))
        for number in range(30)
    } | {"E": ""}
    peptides = {
        "".join(rng.choices("AKé", k=length))
        for length in range(1, 11)
        for _ in range(15)
    }
    peptides |= {sequence[-12:] for sequence in residues.values()} | {"a", ".*", None}
    catalog_df = table(
        spark,
        "protein_catalog",
        [{"protein_entry": p, "residues": r} for p, r in residues.items()],
    )
    matches_df = match_peptides_to_proteins(
        table(
            spark, "peptide_hits", [{"peptide_seq": peptide} for peptide in peptides]
        ),
        catalog_df,
    )
    expected = [
        (peptide, protein)
        for peptide in peptides
        for protein, sequence in residues.items()
        if peptide and peptide in sequence
    ]
    assert sorted(matches_df.collect()) == sorted(expected)


def test_find_occurrences_includes_overlapping_matches(spark):
    cases = {
        ("AAAAA", "AAA"): [1, 2, 3],
        ("éKéKé", "éKé"): [1, 3],
        ("AK", "AK"): [1],
        ("AK", "R"): [],
        ("", "K"): [],
    }
    df = create_local_df(spark, list(cases), "residues string, peptide string")
    assert {
        row[:2]: row[2]
        for row in df.select("*", find_occurrences("residues", "peptide")).collect()
    } == cases
