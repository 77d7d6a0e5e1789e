"""Mix sources to target weights with Pareto order sampling.

A source upsampled to 2.4 times its size contributes two copies of every document, plus a sample for
the remaining 0.4. Documents are ranked by their random odds divided by their inclusion odds, and
selected in rank order until the sample reaches its fixed size (Rosen, "On Sampling with Probability
Proportional to Size", 1997). If a long document leaves unused capacity at the end of the sample, it
is greedily backfilled with the next documents that fit.

Only ids and sizes are sorted, using range partitioning, to find each source's cutoff rank. The copy
count is then computed per row, so texts are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadlens.llm.texts import word_count
from loadlens.operators.joins import lookup_join
from loadlens.operators.ordered import OrderedSlices
from loadlens.storage import checkpoint

RESULT_COLUMNS = ("size", "source_size", "target", "copies")

# Priorities are bucketed into tiers to bound the table used to solve for inclusion probabilities.
_TIERS_PER_DOUBLING = 8
_PRIORITY_LIMIT = 2.0**20
_RANDOM_RESOLUTION = 1 << 52
# Number of ranks each pass tries after the first one that does not fit. Does not affect results.
_CANDIDATES_PER_PASS = 1024


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    priority: Column | None = None,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` columns added.

    A budget of ``scale`` times the total size is split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed by weight. Each source ends up within half a document of its target; if it is
    below target, no unselected document would still fit.

    ``size`` defaults to the word count. Within a source, the inclusion probability is proportional
    to ``priority``, which defaults to uniform. The result is deterministic for given rows and
    ``seed``, regardless of row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight and documents of
    size 0, such as null texts, get no copies. A null priority is the lowest. Rows with the same id,
    source and size are all counted, and are sampled together or not at all. Other columns pass
    through unless their name collides with a result column. Empty input returns no rows.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    passthrough_cols = docs.drop(*RESULT_COLUMNS).columns
    annotated = docs.select(
        struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("row"),
        "doc_id",
        struct("source").alias("stratum"),
        size.alias("size"),
        _tier(lit(1) if priority is None else priority).alias("tier"),
    )
    sizes = checkpoint(annotated.drop("row"))
    tiers = checkpoint(
        sizes.groupBy("stratum", "tier").agg(F.sum("size").alias("tier_size"))
    )
    targets = _compute_source_targets(tiers, weights, scale, max_copies)
    inclusion_probs = checkpoint(
        _add_inclusion_probabilities(tiers.join(targets, "stratum"))
    )

    def add_rank(df: DataFrame, sampling_plan: DataFrame) -> DataFrame:
        joined = lookup_join(df, sampling_plan, ["stratum", "tier"], "doc_id", "left")
        return joined.withColumn("rank", _pareto_rank(seed))

    cutoffs, backfill_ranks = _select_sample_ranks(add_rank(sizes, inclusion_probs))
    ranked = add_rank(annotated, inclusion_probs.join(cutoffs, "stratum", "left"))
    backfill_flags = backfill_ranks.withColumn("fills", lit(True))
    is_below_cutoff = col("rank") < coalesce("cut_off", lit(math.inf))
    is_sampled = coalesce(is_below_cutoff | col("fills"), lit(False))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    flagged = lookup_join(ranked, backfill_flags, ["stratum", "rank"], "doc_id", "left")
    return flagged.withColumn("copies", copies).select("row.*", *RESULT_COLUMNS)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per copy and drop the result columns.

    Rows are shuffled so that neither copies nor sources stay clustered.
    """
    nested = mixed.select(
        struct("*").dropFields(*RESULT_COLUMNS).alias("row"), "copies"
    )
    exploded = nested.select("row", posexplode(array_repeat(lit(0), col("copies"))))
    return exploded.repartition(xxhash64("row.doc_id", "pos")).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in name order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    numbered = (
        OrderedSlices.by_range(sources, [], ["unnamed", "source"])
        .running(n=(F.sum, lit(1)))
        .rows
    )
    cycle_index = ((col("n") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def _tier(priority: Column) -> Column:
    clamped = least(greatest(priority, lit(1 / _PRIORITY_LIMIT)), lit(_PRIORITY_LIMIT))
    return rint(log2(clamped) * _TIERS_PER_DOUBLING).cast("int")


def _compute_source_targets(
    tiers: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Return each source's size and target, allocating the budget by weighted water-filling."""
    by_source = weights.groupBy(struct("source").alias("stratum"))
    sources = checkpoint(
        tiers.groupBy("stratum")
        .agg(F.sum("tier_size").alias("source_size"))
        .join(
            by_source.agg(F.max("weight").cast("double").alias("weight")),
            "stratum",
            "left",
        )
    )
    weight = greatest("weight", lit(0.0))
    cap = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining = scale * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(cap, level * weight).alias("target")
            return sources.select("stratum", "source_size", target)
        level = next_level


def _add_inclusion_probabilities(tiers: DataFrame) -> DataFrame:
    """Add the ``whole`` copy count, the remaining ``sample_size`` and each tier's ``chance``.

    ``chance`` is the inclusion probability: the priority times a per-source factor, capped at 1,
    such that the expected size is ``sample_size``. Assuming that all higher tiers have probability
    1 gives a lower bound on that factor, and the largest of these bounds is exact.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    with_sample_size = tiers.withColumn("whole", whole_copies).withColumn(
        "sample_size", col("target") - col("whole") * col("source_size")
    )
    priority = F.pow(2.0, col("tier") / _TIERS_PER_DOUBLING)
    cumulative_window = Window.partitionBy("stratum").orderBy("tier")
    higher_tiers_size = col("source_size") - F.sum("tier_size").over(cumulative_window)
    lower_bound = try_divide(
        col("sample_size") - higher_tiers_size,
        F.sum(priority * col("tier_size")).over(cumulative_window),
    )
    factor = greatest(F.max("bound").over(Window.partitionBy("stratum")), lit(0.0))
    with_factor = with_sample_size.withColumn("bound", lower_bound).withColumn(
        "factor", factor
    )
    inclusion_prob = least(col("factor") * priority, lit(1.0))
    return with_factor.withColumn("chance", inclusion_prob).drop(
        "bound", "factor", "tier_size"
    )


def _pareto_rank(seed: int) -> Column:
    """Return random odds over inclusion odds: 0 at inclusion probability 1, and null at 0."""
    row_hash = pmod(
        xxhash64(lit(seed), "doc_id", "stratum", "size"), lit(_RANDOM_RESOLUTION)
    )
    uniform = (row_hash + 0.5) / _RANDOM_RESOLUTION
    inclusion_prob = col("chance")
    return try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _select_sample_ranks(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each source's ``cut_off`` (the first rank to overflow its sample) and backfill ranks.

    The backfill is all later ranks that fit greedily, or the cutoff rank alone if including it gets
    at least as close to the target.
    """
    rank_sizes = (
        ranked.filter(col("rank").isNotNull() & (col("size") > 0))
        .groupBy("stratum", col("sample_size").alias("room"), "rank")
        .agg(F.sum("size").alias("step"))
    )
    totals, fill_state = _greedy_fill_pass(rank_sizes)
    cutoffs, selected_dfs = fill_state, []
    while True:
        selected_dfs.append(fill_state.select("stratum", inline("filled.taken")))
        capacities = fill_state.select("stratum", "filled.room", "last_tried").filter(
            col("room") >= 1
        )
        candidates = lookup_join(
            totals.select("stratum", "rank", "step"), capacities, ["stratum"], "rank"
        )
        candidates = candidates.filter("rank > last_tried AND step <= room").drop(
            "last_tried"
        )
        if candidates.isEmpty():
            break
        totals, fill_state = _greedy_fill_pass(candidates)
        selected_dfs.append(
            totals.filter("total <= room").select("stratum", "rank", "step")
        )

    backfill = reduce(DataFrame.union, selected_dfs)
    backfill_sizes = backfill.groupBy("stratum").agg(F.sum("step").alias("gain"))
    overshoot = col("first.step") - col("room")
    shortfall = col("room") - coalesce("gain", lit(0))
    overfilled = cutoffs.join(backfill_sizes, "stratum", "left").filter(
        overshoot <= shortfall
    )
    backfill_ranks = backfill.join(overfilled, "stratum", "left_anti").select(
        "stratum", "rank"
    )
    return (
        cutoffs.select("stratum", col("first.rank").alias("cut_off")),
        backfill_ranks.union(overfilled.select("stratum", "first.rank")),
    )


def _greedy_fill_pass(rank_sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one greedy pass, fitting each ``rank`` of size ``step`` into its source's ``room``.

    Returns the ranks with their running ``total``, and one row per source that overflows. That row
    holds the ``first`` rank to overflow, the remaining capacity before it (``room``), and the
    result of greedily adding the ranks up to ``last_tried`` (``filled``).
    """

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        remaining = acc["room"] - candidate["step"]
        selected = array_append(acc["taken"], candidate)
        updated = struct(remaining.alias("room"), selected.alias("taken"))
        return when(remaining >= 0, updated).otherwise(acc)

    slices = OrderedSlices.by_range(rank_sizes, ["stratum"], ["rank"])
    totals = slices.running(total=(F.sum, col("step")), place=(F.sum, lit(1))).rows
    overflow = totals.filter(col("total") > col("room"))
    limits = overflow.groupBy("stratum").agg(
        (F.min("place") + _CANDIDATES_PER_PASS).alias("end")
    )
    candidates = lookup_join(overflow, limits, ["stratum"], "rank").filter(
        col("place") < col("end")
    )
    sources = candidates.groupBy("stratum").agg(
        array_sort(collect_list(struct("rank", "step"))).alias("tried"),
        F.max(col("room") - (col("total") - col("step"))).alias("room"),
        F.max("rank").alias("last_tried"),
    )
    empty_ranks = array().cast("array<struct<rank double, step long>>")
    initial_state = struct("room", empty_ranks.alias("taken"))
    fill_cols = {
        "first": col("tried")[0],
        "filled": aggregate("tried", initial_state, add_if_fits),
    }
    return totals, checkpoint(sources.withColumns(fill_cols).drop("tried"))
