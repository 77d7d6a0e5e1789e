"""Tests for Merkle manifests against Python reference trees, and for tamper detection."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when
from loadlens.llm.manifest_checks import (
    IncompleteManifestError,
    compare_manifests,
    verify_documents,
)
from loadlens.llm.merkle import (
    build_manifest,
    verify_proofs,
    hash_leaves,
    proof_digest,
    compute_root,
    update_manifest,
)
from loadlens.llm.rows import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, get_executed_plan, with_clashing_columns
from tests.llm.trees import SCHEMA, leaf_of, build_reference_manifest, sha256


def assert_matches_reference_manifest(
    manifest, rows: list[tuple], fan_out: int = 3
) -> None:
    actual = verify_proofs(manifest).withColumn("digest", proof_digest()).collect()
    assert Counter(
        (*row[:5], tuple(map(tuple, row.proof))) for row in actual
    ) == Counter(
        (*row[:2], *rest) for row, *rest in build_reference_manifest(rows, fan_out)
    )
    for row in actual:
        assert row.verified and row.digest == sha256("".join(map("".join, row.proof)))


@pytest.mark.parametrize(("fan_out", "block_height"), [(3, 1), (3, 2), (2, 3)])
def test_manifest_matches_reference_across_tree_sizes_and_block_heights(
    spread_out, fan_out, block_height
):
    # The emoji sorts after the halfwidth circle in UTF-8, but before it in UTF-16.
    names = [None, "", "B", "a", "é", "😀", "￮", *(f"s{n}" for n in range(23))]
    sources = [
        name for name, size in zip(names, [*range(1, 30), 82]) for _ in range(size)
    ]
    rows = [
        (n * 37 % 1009 - 500, name, "en", n, f"text {n}")
        for n, name in enumerate(sources)
    ]
    docs = spread_out.createDataFrame(rows, SCHEMA)
    assert_matches_reference_manifest(
        build_manifest(docs, fan_out=fan_out, block_height=block_height), rows, fan_out
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "only", "en", 1, "a")],
        [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS],
    ],
    ids=["empty", "single", "odd"],
)
def test_builds_manifest_for_edge_case_tables(spark, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    clashing_columns = dict.fromkeys(
        ["tree", "node", "order", "member", "leaf", "root"], lit(0)
    )
    assert_matches_reference_manifest(
        build_manifest(docs.withColumns(clashing_columns)), rows
    )


def test_verifies_documents_against_published_root(spark):
    rows = [(n, f"s{n % 2}", "en", 3, "a\nb") for n in range(7)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    root = manifest.first().root

    # The tampered rows and the forged manifest entry are synthetic test data.
    edited = (1, "s1", "en", 3, "ab")
    forged = (2, "s0", "en", 3, "forged")
    shifted = (3, "s1e", "n", 3, "a\nb")
    tampered_rows = [
        rows[0],
        edited,
        forged,
        shifted,
        rows[4],
        rows[4],
        rows[5],
        (9, "s0", "en", 0, ""),
    ]
    forged_leaf = when(col("doc_id") == 2, leaf_of(forged)).otherwise(col("leaf"))
    docs = spark.createDataFrame(tampered_rows, SCHEMA)
    assert dict(
        verify_documents(docs, manifest.withColumn("leaf", forged_leaf), root).collect()
    ) == {
        **dict.fromkeys([0, 5], "verified"),
        **dict.fromkeys([1, 2, 3, 4], "changed"),
        6: "missing",
        9: "unlisted",
    }


def test_detects_document_dropped_or_duplicated_with_its_manifest_entry(spark):
    rows = [(n, f"s{n % 2}", "en", 1, "a") for n in range(7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = materialize_to_parquet(build_manifest(docs), "manifest")
    root = build_reference_manifest(rows)[0][3]
    assert dict(verify_documents(docs, manifest, root).collect()) == dict.fromkeys(
        range(7), "verified"
    )

    with_missing_row = [df.filter("doc_id != 3") for df in (docs, manifest)]
    with_duplicate_row = [df.union(df.filter("doc_id = 3")) for df in (docs, manifest)]
    for tampered_dfs in (with_missing_row, with_duplicate_row):
        with pytest.raises(IncompleteManifestError):
            verify_documents(*tampered_dfs, root)
    partial_result = verify_documents(*with_missing_row, root, whole=False)
    assert [row.status for row in partial_result.collect()] == ["verified"] * 6
    assert compute_root(hash_leaves(docs.limit(0))) is None


def test_incremental_update_matches_rebuild_and_diff_reports_changes(spread_out):
    def make_df(rows: list[tuple]):
        return with_clashing_columns(spread_out.createDataFrame(rows, SCHEMA))

    unchanged = [(n, f"s{n % 3}", "en", 1, "a") for n in range(10, 30)]
    replaced = [(n, "s0", "en", 1, "a") for n in (None, 1, 1, 2, 3, 4)]
    edited = (None, "s0", "en", 0, None)
    moved = (2, "s1", "en", 1, "a")
    upserts = [edited, replaced[1], moved, replaced[4], (5, None, None, None, "")]
    old_manifest = materialize_to_parquet(
        build_manifest(make_df(unchanged + replaced)), "old"
    )
    new_manifest = materialize_to_parquet(
        update_manifest(old_manifest, make_df(upserts), removed=make_df(replaced[-1:])),
        "new",
    )
    assert_matches_reference_manifest(new_manifest, unchanged + upserts)
    assert dict(compare_manifests(old_manifest, new_manifest).collect()) == {
        **dict.fromkeys([None, 2], "changed"),
        **dict.fromkeys([1, 4], "removed"),
        5: "added",
    }
    assert compare_manifests(new_manifest, new_manifest).collect() == []
