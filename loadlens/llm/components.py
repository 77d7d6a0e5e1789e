"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, when, xxhash64

from loadlens.llm.rows import materialize_to_parquet

_NUM_SALTS = 256


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to its component's minimum, ``root``.

    Alternates large-star and small-star steps, which never increase the edge count, until each
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Each iteration is checkpointed to shared storage, so losing an executor costs at most one
    iteration.
    """
    edges_df = materialize_to_parquet(
        _edges(pairs_df, col("left"), col("right")), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize_to_parquet(_small_star(_large_star(edges_df)), "links")
    roots_df = edges_df.select(
        col("low").alias("node"), col("low").alias("root")
    ).distinct()
    return roots_df.union(edges_df.select("high", "low"))


def with_group_minimum(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum of ``value_col`` in each ``group_col`` group.

    To handle skew, each group is salted by a hash of its values, and the minimum is joined back
    only on the salts that occur. A hot key is spread over many tasks, while a single-row group is
    never replicated.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(value_col), lit(_NUM_SALTS)))
    partial_min_df = salted_df.groupBy(group_col, "salt").agg(
        F.min(value_col).alias("least")
    )
    group_min_df = partial_min_df.withColumn(
        "least", F.min("least").over(Window.partitionBy(group_col))
    )
    return salted_df.join(group_min_df, [group_col, "salt"]).drop("salt")


def spanning_forest_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` in memory to at most one edge per node, preserving connected components."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    return np.column_stack([nodes, nodes[parent]])[parent != np.arange(len(nodes))]


def _edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    canonical_df = df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return canonical_df.filter(col("high") != col("low")).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    forward_df = edges_df.select(
        col("high").alias("node"), col("low").alias("neighbour")
    )
    return forward_df.union(edges_df.select("low", "high"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_minimum(_symmetrize_edges(edges_df), "node", "neighbour")
    larger_neighbours_df = with_min_df.filter(col("neighbour") > col("node"))
    return _edges(larger_neighbours_df, col("neighbour"), least("node", "least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = with_group_minimum(edges_df, "high", "low")
    src = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _edges(with_min_df, src, col("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    nodes_df = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return nodes_df.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
