"""Single-machine reference implementations of Merkle trees and prefix tries."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

ProofStep = tuple[list[str], list[str]]
Turns = tuple[tuple[str, str], ...]


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: Iterable) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    hashes: list[str], fan_out: int
) -> tuple[str, list[list[ProofStep]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in hashes], range(len(hashes))
    while len(hashes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (hashes[start:position], hashes[position + 1 : start + fan_out])
            )
        hashes = [
            sha256(*hashes[start : start + fan_out])
            for start in range(0, len(hashes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return hashes[0], proofs


def build_reference_manifest(rows: Sequence[tuple], fan_out: int = 16) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row. Rows must start with their ID and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(row))
            for row in rows
            if row[1] == name
        )
        for name in sources
    ]
    subtrees = [
        build_merkle_tree([leaf for _, _, leaf in source_leaves], fan_out)
        for source_leaves in leaves
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for source_leaves, (subroot, proofs), subroot_proof in zip(
            leaves, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(source_leaves, proofs)
    ]


def build_reference_trie(conversations: Mapping[int, Turns]) -> list[tuple]:
    """Return one tuple per node of the conversation prefix trie.

    The fields are the smallest member ID, depth, the parent's smallest member ID, member count, child count,
    leaf count, characters saved by prefix sharing in the subtree, and a digest of the IDs that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        for depth in range(len(turns)):
            children[turns[:depth]].add(turns[: depth + 1])

    def get_subtree(node: Turns) -> list[Turns]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return sorted(
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            sha256(
                ",".join(
                    str(conv_id) for conv_id in ids if conversations[conv_id] == node
                )
            ),
        )
        for node, ids in members.items()
    )
