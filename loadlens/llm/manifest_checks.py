"""Verify a dataset against its Merkle manifest, and diff two manifest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, lit, when

from loadlens.llm.merkle import (
    FAN_OUT,
    LEAF_FIELDS,
    verify_proofs,
    leaf_digest,
    compute_root,
)
from loadlens.operators.joins import lookup_join


class IncompleteManifestError(ValueError):
    """Raised when all manifest entries have valid proofs, but some are missing or duplicated."""


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
    whole: bool = True,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Verify a copy of a dataset against its manifest, trusting only the published ``root``.

    Returns each ``doc_id`` with a ``status``: ``verified``, ``changed``, ``missing`` from the copy,
    or ``unlisted`` in the manifest. An ID, including a null ID, is verified only if its rows match
    the manifest entries exactly, including duplicate counts. Only IDs and leaves are shuffled.

    Inclusion proofs cannot detect a document that was dropped along with its manifest entry, so the
    root is also recomputed from the manifest's leaves. If it differs while every proof is valid,
    ``IncompleteManifestError`` is raised. Set ``whole=False`` to verify a subset of a dataset
    against its own entries.
    """
    checked_df = verify_proofs(manifest.withColumn("root", lit(root)))
    if (
        whole
        and compute_root(manifest, fan_out) != root
        and checked_df.filter("NOT verified").isEmpty()
    ):
        raise IncompleteManifestError(
            f"the listed documents are not all those of {root}, once each"
        )
    expected_df = checked_df.select("doc_id", "leaf", lit(0), lit(1), "verified")
    actual_df = docs.select("doc_id", leaf_digest(fields), lit(1), lit(0), lit(True))
    combined_df = expected_df.union(actual_df).toDF(
        "doc_id", "leaf", "held", "listed", "verified"
    )
    counts = [F.sum(name).alias(name) for name in ("held", "listed")]
    is_match = bool_and("verified") & (F.sum("held") == F.sum("listed"))
    leaves_df = combined_df.groupBy("doc_id", "leaf").agg(
        *counts, is_match.alias("agrees")
    )
    status = (
        when(F.sum("held") == 0, "missing")
        .when(F.sum("listed") == 0, "unlisted")
        .when(bool_and("agrees"), "verified")
        .otherwise("changed")
    )
    return leaves_df.groupBy("doc_id").agg(status.alias("status"))


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two manifests, with its ``change`` type.

    An ID, including a null ID, is ``added`` if it only gained rows, ``removed`` if it only lost
    rows, and ``changed`` otherwise. Sources with an unchanged subroot are skipped. No document text
    is read.
    """
    unchanged_subroots_df = (
        old.select("subroot").distinct().intersect(new.select("subroot").distinct())
    )
    old_leaves_df = old.select("doc_id", "leaf", "subroot", lit(-1).alias("gain"))
    combined_df = old_leaves_df.union(new.select("doc_id", "leaf", "subroot", lit(1)))
    candidates_df = lookup_join(
        combined_df, unchanged_subroots_df, ["subroot"], "leaf", "left_anti"
    )
    deltas_df = (
        candidates_df.groupBy("doc_id", "leaf")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    change = (
        when(F.min("gain") > 0, "added")
        .when(F.max("gain") < 0, "removed")
        .otherwise("changed")
    )
    return deltas_df.groupBy("doc_id").agg(change.alias("change"))
