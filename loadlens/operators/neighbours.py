"""Exact k-nearest-neighbour search in a few dimensions, without comparing all pairs.

Space is recursively split at the centroid until every cell contains only a few points. All queries
then traverse this tree together, one join per level. Each has a search radius (``reach``) that is
guaranteed to contain enough candidates, and prunes the cells outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from loadlens.functions.vectors import distance, l2_norm
from loadlens.operators.ordered import top_n_per_group
from loadlens.storage import checkpoint


def find_nearest_neighbours(
    points: DataFrame, num_dims: int, k: int, leaf_size: int = 32
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in other families, breaking ties by lowest id.

    ``points`` has ``id``, ``family`` and a ``vector`` of length ``num_dims``. Returns
    ``id, other_id, place, distance``.
    """
    points = checkpoint(points.withColumns({"parent": lit(""), "cell": lit("")}))

    # Duplicate vectors cannot be split, but only their lowest ids can ever be returned. Keeping
    # `2 * k` of them, at most `k` per family, is enough whichever family is excluded.
    candidates = top_n_per_group(points, ["vector", "family"], ["id"], k)
    candidates = top_n_per_group(candidates, ["vector"], ["id"], 2 * k).drop("place")
    needs_split = col("points") > max(leaf_size, 2 * k)

    levels = [checkpoint(_compute_cell_stats(candidates, num_dims))]
    while not levels[-1].filter(needs_split).isEmpty():
        candidates = checkpoint(
            _split_cells(candidates, levels[-1].filter(needs_split), num_dims)
        )
        levels.append(checkpoint(_compute_cell_stats(candidates, num_dims)))

    searches = _init_searches(points, candidates, num_dims, k)
    for cells in levels:
        searches = _descend_one_level(searches, cells, num_dims, k)

    pair_distance = distance(col("seeker.vector"), col("vector"), num_dims)
    matches_df = (
        searches.join(candidates, "cell")
        .filter(
            (col("family") != col("seeker.family")) & (pair_distance <= col("reach"))
        )
        .select("seeker", col("id").alias("other_id"), pair_distance.alias("distance"))
    )
    nearest_df = top_n_per_group(matches_df, ["seeker"], ["distance", "other_id"], k)
    queries_df = points.select("id", struct("family", "vector").alias("seeker"))
    return queries_df.join(nearest_df, "seeker").select(
        "id", "other_id", "place", "distance"
    )


def _compute_cell_stats(candidates: DataFrame, num_dims: int) -> DataFrame:
    """Return each cell's point count, largest family, and min, max and sum per axis."""
    agg_fns = {"low": F.min, "high": F.max, "sum": F.sum}
    axis_aggs = [
        (f"{name}{axis}", agg_fns[name], axis)
        for axis in range(num_dims)
        for name in agg_fns
    ]
    return (
        candidates.groupBy("parent", "cell", "family")
        .agg(
            count("*").alias("points"),
            *(
                agg_fn(col("vector")[axis]).alias(name)
                for name, agg_fn, axis in axis_aggs
            ),
        )
        .groupBy("parent", "cell")
        .agg(
            F.sum("points").alias("points"),
            F.max(struct("points", "family")).alias("largest"),
            *(agg_fn(name).alias(name) for name, agg_fn, _ in axis_aggs),
        )
    )


def _split_cells(
    candidates: DataFrame, oversized_cells: DataFrame, num_dims: int
) -> DataFrame:
    """Assign the points of oversized cells to child cells. Any other cell is its own only child."""
    child_bits = []
    for axis in range(num_dims):
        low, high, total = (col(f"{name}{axis}") for name in ("low", "high", "sum"))
        # Rounding can put the mean of close values outside their range, where it would not split them.
        split_point = greatest(
            low, when(total / col("points") < high, total / col("points"))
        )
        child_bits.append(
            (col("vector")[axis] > split_point).cast("int").cast("string")
        )
    return candidates.join(oversized_cells.drop("parent"), "cell", "left").select(
        "id",
        "family",
        "vector",
        col("cell").alias("parent"),
        concat_ws("", "cell", *child_bits).alias("cell"),
    )


def _init_searches(
    points: DataFrame, candidates: DataFrame, num_dims: int, k: int
) -> DataFrame:
    """Start a search at the root per family and vector, with a radius derived from sibling leaves."""
    with_parent_df = candidates.withColumn(
        "home", left("cell", length("cell") - num_dims)
    )
    nearby_df = with_parent_df.groupBy("home").agg(
        collect_list(struct("family", "vector")).alias("nearby")
    )
    eligible_points = F.filter("nearby", lambda other: other.family != col("family"))
    distances = transform(
        eligible_points, lambda other: distance(col("vector"), other.vector, num_dims)
    )
    radius = coalesce(get(sort_array(distances), k - 1), lit(float("inf")))
    return checkpoint(
        points.select("family", "vector", "cell")
        .distinct()
        .join(with_parent_df.select("vector", "home").distinct(), "vector")
        .join(nearby_df, "home")
        .select(
            struct("family", "vector").alias("seeker"), "cell", radius.alias("reach")
        )
    )


def _descend_one_level(
    searches: DataFrame, cells: DataFrame, num_dims: int, k: int
) -> DataFrame:
    """Replace each search's cells with the child cells that may contain a nearest neighbour."""
    min_offsets, max_offsets = [], []
    for axis in range(num_dims):
        coord = col("seeker.vector")[axis]
        low = col(f"low{axis}")
        high = col(f"high{axis}")
        min_offsets.append(greatest(low - coord, coord - high, lit(0.0)))
        max_offsets.append(greatest(coord - low, high - coord))

    # Lower bound on the number of points in the cell that are outside the query's family.
    other_count = col("points") - col("largest.points")
    is_same_family = col("largest.family") == col("seeker.family")
    min_eligible = when(is_same_family, other_count).otherwise(
        greatest(other_count, "largest.points")
    )

    in_radius = col("nearest") <= col("reach")
    query_window = Window.partitionBy("seeker")
    has_k_candidates = F.sum("eligible").over(query_window.orderBy("farthest")) >= k
    return (
        searches.withColumnRenamed("cell", "parent")
        .join(cells, "parent")
        .withColumns(
            {
                "nearest": l2_norm(min_offsets),
                "farthest": l2_norm(max_offsets),
                "eligible": min_eligible,
            }
        )
        .filter((col("eligible") > 0) & in_radius)
        .withColumn("reach", least("reach", when(has_k_candidates, col("farthest"))))
        .withColumn("reach", F.min("reach").over(query_window))
        .filter(in_radius)
        .select("seeker", "cell", "reach")
    )
