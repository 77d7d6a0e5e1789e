"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from loadlens.llm.components import connected_components, spanning_forest_edges
from loadlens.llm.covering import AnchorCover
from loadlens.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, split_words


def compute_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_distance(fingerprints, distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def test_block_maps_to_exactly_the_anchors_within_hamming_distance_two(spark):
    cover = AnchorCover(5)
    bit_strings = np.arange(2**cover.block_bits)
    syndromes = np.bitwise_xor.reduce(
        [(bit_strings >> n & 1) * (n + 1) for n in range(15)]
    )
    anchors = bit_strings[syndromes == 0]
    blocks = spark.range(0, len(bit_strings), 97)
    for block, flip_masks in blocks.select(
        "id", cover.flips_to_anchors(col("id"))
    ).collect():
        nearby_anchors = anchors[np.bitwise_count(anchors ^ block) <= 2]
        assert sorted(block ^ mask for mask in flip_masks) == nearby_anchors.tolist()
        assert flip_masks[0].bit_count() <= 1


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 1024), (3, 8), (1, 1024), (6, 64)]
)
def test_edges_yield_same_components_as_brute_force(spread_out, distance, tile_side):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_values = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [
        flip_random_bits(value, distance + n % 2) for n, value in enumerate(base_values)
    ]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randrange(5)) for _ in range(200)]
    values = sorted(
        {
            to_signed_int64(value)
            for value in (*base_values, *neighbours, *dense_cluster)
        }
    )
    fingerprints_df = spread_out.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, tile_side).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path_nodes = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, n) for n in range(100, 900) if n != 500),
    ]
    edges += [(1000, 1001), (1001, 1000), (1001, 1001)]
    nodes = {node for edge in edges for node in edge}
    actual = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    expected = [
        (node, min(component))
        for component in find_connected_components(nodes, edges)
        for node in component
    ]
    assert sorted(actual) == sorted(expected)

    forest_edges = spanning_forest_edges(np.array(edges)).tolist()
    assert len(forest_edges) == len(nodes) - 3 and find_connected_components(
        nodes, forest_edges
    ) == find_connected_components(nodes, edges)


def test_handles_edge_case_rows(odd_docs):
    actual = Counter(map(tuple, simhash_components(odd_docs).collect()))
    rows = [
        (doc_id, to_signed_int64(compute_fingerprint(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows_with_id = [row for row in rows if row[0] is not None]
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in sorted(rows_with_id, reverse=True)
    }
    assert actual == Counter(
        (doc_id, value, min_id_by_fingerprint.get(value)) for doc_id, value in rows
    )

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_ROWS if split_words(row[1])} | {(0, None)}
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_drops_near_duplicate_and_keeps_unrelated_text(spark):
    text = prose(1, 3000)
    rows = [(9, text), (4, text.upper() + " more"), (7, prose(2, 3000))]
    assert {
        row.doc_id
        for row in drop_near_duplicates(make_documents_df(spark, rows)).collect()
    } == {4, 7}


def test_empty_input_returns_no_rows(no_docs):
    assert (
        simhash_components(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
