"""Build a Merkle manifest: a root digest for a dataset and an inclusion proof for each document.

Each source has its own tree, whose leaves are its documents ordered by ID. The roots of those
trees, the *subroots*, are the leaves of a top-level tree. Until a level has a single node, each
group of ``fan_out`` consecutive nodes is hashed into a parent, including a partial final group.

Trees are built from aligned blocks, which are fixed-height subtrees. A block stores each level as
one string of concatenated hex digests, so a parent is the hash of a fixed-width substring and a
node's siblings are the substrings on either side of it. Block roots become the leaves of the next
tier of blocks. Proofs are propagated down the tiers by joining one row per block, so a large source
is never grouped or joined in a single task. Texts are hashed map-side and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from loadlens.llm.arrays import bind_once
from loadlens.llm.rows import materialize_to_parquet
from loadlens.operators.ordered import SLICE_COLUMN, OrderedSlices

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
BLOCK_HEIGHT = 5

_DIGEST_HEX_LENGTH = 64
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of ``fields``, each serialized as ``BYTE_LENGTH:TEXT``, or ``-`` if null."""

    def serialize_field(field: Column | str) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        length = octet_length(text).cast("string")
        return coalesce(concat(length, lit(":"), text), lit("-"))

    return _sha256(concat(*map(serialize_field, fields)))


def hash_leaves(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``leaf`` digest, plus ``extra_cols``."""
    return docs.select(
        "doc_id", "source", leaf_digest(fields).alias("leaf"), *extra_cols
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    extra_cols: Sequence[str] = (),
    fan_out: int = FAN_OUT,
    block_height: int = BLOCK_HEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the digest of the row's ``fields``. A proof lists the ``left`` and ``right`` sibling
    digests at each level from the leaf to the root. A source's only leaf is also its subroot, and a
    dataset's only subroot is also its root. ``block_height`` limits block size without affecting
    the result. ``extra_cols`` are passed through to the output; their values should be small and
    their names should not collide with the columns above.

    Sources sort by UTF-8 bytes, nulls first. Null IDs also sort first, and ties on ID are broken by
    leaf digest. Every row becomes a leaf, including duplicates, and null and empty values hash
    differently. Texts are hashed in full regardless of length. Other columns are ignored. Empty
    input returns no rows.
    """
    return _with_proofs(
        hash_leaves(docs, fields, extra_cols),
        extra_cols,
        _BlockTreeBuilder(fan_out, block_height),
    )


def update_manifest(
    manifest: DataFrame,
    changed: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply upserts and deletes to a manifest, reading only the ``changed`` documents.

    The result matches ``build_manifest`` on the updated dataset. Rows in ``changed`` replace all
    entries with the same ID, or are inserted if the ID is new. Existing entries whose ``doc_id`` is
    in ``removed`` are deleted. ID matching is null-safe.
    """
    upserts_df = hash_leaves(changed, fields)
    stale_ids_df = changed.select(col("doc_id").alias("gone"))
    if removed is not None:
        stale_ids_df = stale_ids_df.union(removed.select("doc_id"))
    existing_df = manifest.select(upserts_df.columns)
    is_stale = col("doc_id").eqNullSafe(col("gone"))
    unchanged_df = existing_df.join(stale_ids_df.distinct(), is_stale, "left_anti")
    return _with_proofs(
        unchanged_df.union(upserts_df), (), _BlockTreeBuilder(fan_out, BLOCK_HEIGHT)
    )


def compute_root(leaves: DataFrame, fan_out: int = FAN_OUT) -> str | None:
    """Return the Merkle root of a manifest or ``hash_leaves`` output, or None if it is empty.

    No proofs are generated, so this is the cheapest way to check two datasets for equality.
    """
    _, top_tiers = _build_tree_tiers(
        leaves, (), _BlockTreeBuilder(fan_out, BLOCK_HEIGHT)
    )
    return top_tiers[-1].agg(F.max("top")).first()[0]


def verify_proofs(manifest: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Recompute each row's root from ``leaf`` and its proof, and compare it with ``root``.

    Adds ``folded_root`` and ``verified``. A null leaf has a null ``folded_root`` and fails
    verification.
    """
    computed_root = aggregate(
        "proof",
        leaf,
        lambda node, level: _sha256(concat(level["left"], node, level["right"])),
    )
    matches_root = coalesce(col("folded_root") == col("root"), lit(False))
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", matches_root
    )


def proof_digest() -> Column:
    """Return the SHA-256 of all siblings in a row's ``proof``, bottom-up and left to right."""
    levels = transform("proof", lambda level: concat(level["left"], level["right"]))
    return _sha256(array_join(levels, ""))


def _build_tree_tiers(
    leaves: DataFrame, extra_cols: Sequence[str], builder: _BlockTreeBuilder
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the tiers of the per-source trees and of the top-level tree over their subroots."""
    nodes_df = leaves.select(
        struct("source").alias("tree"),
        col("doc_id").alias("order"),
        col("leaf").alias("node"),
        struct("doc_id", *extra_cols).alias("member"),
    )
    source_tiers = builder.climb(materialize_to_parquet(nodes_df, "manifest-leaves"))
    subroots_df = source_tiers[-1].select(
        lit(True).alias("tree"),
        col("tree.source").alias("order"),
        col("top").alias("node"),
        col("tree").alias("member"),
    )
    return source_tiers, builder.climb(subroots_df)


def _with_proofs(
    leaves: DataFrame, extra_cols: Sequence[str], builder: _BlockTreeBuilder
) -> DataFrame:
    source_tiers, top_tiers = _build_tree_tiers(leaves, extra_cols, builder)
    root_df = top_tiers[-1].select(
        "tree",
        "block",
        col("top").alias("root"),
        array().cast(_PROOF_SCHEMA).alias("proof"),
    )
    source_proofs_df = builder.descend(top_tiers, root_df).select(
        col("member").alias("tree"),
        lit(0).cast("long").alias("block"),
        col("node").alias("subroot"),
        "root",
        "proof",
    )
    return builder.descend(source_tiers, source_proofs_df).select(
        "member.doc_id",
        "tree.source",
        col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *(col("member")[name].alias(name) for name in extra_cols),
    )


@dataclass(frozen=True)
class _BlockTreeBuilder:
    """Builds Merkle trees tier by tier, from blocks of ``height`` levels."""

    fan_out: int
    height: int

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.height < 1:
            raise ValueError("fan_out must be at least 2, and block_height at least 1")

    @property
    def width(self) -> int:
        return self.fan_out**self.height

    def climb(self, leaves: DataFrame) -> list[DataFrame]:
        """Build tiers bottom-up until each tree has a single block.

        ``leaves`` has the columns ``tree``, ``order``, ``node`` and ``member``. Each tier has one
        row per ``tree`` and ``block``, with its ``members``, ``levels`` and root digest ``top``.
        """
        sort_cols = ["tree", "order", "node"]
        sorted_df = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        indexed_df = sorted_df.drop("order").withColumn(
            "position", monotonically_increasing_id()
        )
        slices = OrderedSlices.of_partitions(indexed_df, ["tree"], ["position"])
        nodes_df = slices.renumbered("position").drop(SLICE_COLUMN)
        max_leaf_count = (
            slices.rows.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
        )

        tiers = [self._tier(nodes_df)]
        while self.width ** len(tiers) < max_leaf_count:
            block_roots_df = tiers[-1].select("tree", "block", "top", "block")
            tiers.append(
                self._tier(block_roots_df.toDF("tree", "position", "node", "member"))
            )
        return tiers

    def descend(self, tiers: Sequence[DataFrame], parent_df: DataFrame) -> DataFrame:
        """Extend the ``proof`` of each tree's top ``block`` down to each ``member`` and ``node``.

        Other columns of ``parent_df`` pass through unchanged.
        """
        passthrough_cols = [
            name for name in parent_df.columns if name not in ("block", "proof")
        ]

        def build_entry(member: Column, index: Column) -> Column:
            node = _digests(col("levels")[0], index, lit(1))
            proof = concat(self._siblings(index), "proof")
            return struct(
                member.alias("member"), node.alias("node"), proof.alias("proof")
            )

        for tier in reversed(tiers):
            # Force a sort-merge join: Spark misses the per-tier row growth and might broadcast.
            joined_df = tier.join(parent_df.hint("merge"), ["tree", "block"])
            nodes_df = joined_df.select(
                *passthrough_cols, inline(transform("members", build_entry))
            )
            parent_df = nodes_df.drop("node").withColumnRenamed("member", "block")
        return nodes_df

    def _tier(self, nodes_df: DataFrame) -> DataFrame:
        block = expr(f"position div {self.width}").alias("block")
        entries = sort_array(collect_list(struct("position", "node", "member")))
        initial_levels = array(array_join("entries.node", "").cast("binary"))

        def add_level(levels: Column, _: Column) -> Column:
            # A level with a single node is the tree's root only in the first block.
            needs_parent = (col("block") > 0) | (
                F.length(element_at(levels, -1)) > _DIGEST_HEX_LENGTH
            )
            parents = bind_once(element_at(levels, -1), self._parents)
            return when(needs_parent, array_append(levels, parents)).otherwise(levels)

        levels = aggregate(array_repeat(lit(0), self.height), initial_levels, add_level)
        blocks_df = (
            nodes_df.groupBy("tree", block)
            .agg(entries.alias("entries"))
            .withColumns({"members": col("entries.member"), "levels": levels})
            .withColumn("top", element_at("levels", -1).cast("string"))
            .drop("entries")
        )
        return materialize_to_parquet(blocks_df, "manifest-blocks")

    def _parents(self, level: Column) -> Column:
        group_length = lit(self.fan_out * _DIGEST_HEX_LENGTH)
        starts = sequence(lit(1), F.length(level), group_length)
        parents = transform(
            starts, lambda start: _sha256(substr(level, start, group_length))
        )
        return array_join(parents, "").cast("binary")

    def _siblings(self, leaf_index: Column) -> Column:
        """Return the part of the proof within this block for the leaf at ``leaf_index``."""

        def get_level_siblings(level: Column, height: Column) -> Column:
            node_index = floor(leaf_index / F.pow(self.fan_out, height)).cast("int")
            left_count = node_index % self.fan_out
            return struct(
                _digests(level, node_index - left_count, left_count).alias("left"),
                _digests(level, node_index + 1, self.fan_out - 1 - left_count).alias(
                    "right"
                ),
            )

        return transform(F.slice("levels", 1, size("levels") - 1), get_level_siblings)


def _digests(level: Column, start: Column, count: Column) -> Column:
    """Return ``count`` concatenated digests from ``level``, beginning at index ``start``.

    Levels are stored as binary so that ``substr`` does not have to scan the preceding characters.
    """
    return substr(
        level, start * _DIGEST_HEX_LENGTH + 1, count * _DIGEST_HEX_LENGTH
    ).cast("string")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
