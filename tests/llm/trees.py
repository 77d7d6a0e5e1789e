"""Pure-Python reference implementation of Merkle manifests for tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[tuple]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs = [()] * len(nodes)
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, position in enumerate(positions):
            positions[leaf_index], offset = divmod(position, fan_out)
            group = groups[positions[leaf_index]]
            proofs[leaf_index] += (
                ("".join(group[:offset]), "".join(group[offset + 1 :])),
            )
        nodes = [sha256("".join(group)) for group in groups]
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each row. Rows must follow ``SCHEMA``."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, by_source[name])), fan_out)
        for name in sources
    ]
    root, source_proofs = (
        build_merkle_tree([subroot for subroot, _ in subtrees], fan_out)
        if rows
        else (None, [])
    )
    return [
        (row, leaf_of(row), subroot, root, leaf_proof + source_proof)
        for name, (subroot, leaf_proofs), source_proof in zip(
            sources, subtrees, source_proofs
        )
        for row, leaf_proof in zip(by_source[name], leaf_proofs)
    ]
