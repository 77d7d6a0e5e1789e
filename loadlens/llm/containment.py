"""Exact set containment join of many token sets against a few, using built-in Spark functions.

Uses prefix filtering: with all sets sorted by ascending token frequency, two sets with enough
overlap must share a token in their prefixes. The join runs on those tokens only, and only candidate
pairs that pass the length and positional filters are verified (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). The filters produce no false negatives.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    exists,
    explode,
    from_json,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from loadlens.llm.arrays import literal_array

# Templates are broadcast to every executor, so their total size is capped.
MAX_TEMPLATE_TOKENS = 50_000

_PREFIX_INDEX_SCHEMA = "array<struct<token string, place int, template int, needed int, wanted array<string>>>"


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return every (block, template) pair whose containment is at least ``threshold``.

    Containment is the fraction of the template's distinct tokens found in the block. ``blocks_df``
    must have a ``tokens`` array column and is scanned twice: once to count the blocks containing
    each token, and once for the join. The result has its remaining columns, the ``template`` index
    and ``containment``. Tokens must not contain spaces. Blocks are never shuffled, regardless of
    how often a template matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates hold more than {MAX_TEMPLATE_TOKENS} tokens")
    token_order = _sort_tokens_by_frequency(blocks_df, set().union(*templates))
    index = _build_prefix_index(templates, token_order, threshold)
    prefix_tokens = sorted({entry["token"] for entry in index})

    ordered_df = blocks_df.filter(
        exists("tokens", lambda token: token.isin(prefix_tokens))
    ).select(
        struct("*").dropFields("tokens").alias("block"),
        array_intersect(literal_array(token_order, "string"), "tokens").alias("held"),
    )
    probes_df = ordered_df.select("*", posexplode("held").alias("position", "token"))
    block_remaining = size("held") - col("position")
    template_remaining = size("wanted") - col("place")
    candidates_df = (
        probes_df.join(
            broadcast(_index_to_dataframe(blocks_df.sparkSession, index)), "token"
        )
        .filter(size("held") >= col("needed"))
        .filter(least(block_remaining, template_remaining) >= col("needed"))
    )
    overlap = array_intersect("wanted", "held")
    # A pair may join on several tokens. Keep only the first to deduplicate without a shuffle.
    matches_df = candidates_df.filter(
        (size(overlap) >= col("needed")) & (overlap[0] == col("token"))
    )
    containment = size(overlap) / size("wanted")
    return matches_df.select("block.*", "template", containment.alias("containment"))


def _sort_tokens_by_frequency(blocks_df: DataFrame, vocabulary: set[str]) -> list[str]:
    tokens_df = blocks_df.select(explode("tokens").alias("token"))
    counts_df = (
        tokens_df.filter(col("token").isin(sorted(vocabulary))).groupBy("token").count()
    )
    frequency = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_prefix_index(
    templates: Sequence[Collection[str]], token_order: Sequence[str], threshold: float
) -> list[dict]:
    """Index each template's k + 1 rarest tokens, where a matching block may be missing up to k."""
    rank = {token: pos for pos, token in enumerate(token_order)}
    index = []
    for template_id, tokens in enumerate(templates):
        sorted_tokens = sorted(set(tokens), key=rank.get)
        min_overlap = max(1, math.ceil(round(threshold * len(sorted_tokens), 9)))
        metadata = {
            "template": template_id,
            "needed": min_overlap,
            "wanted": sorted_tokens,
        }
        prefix = sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
        index += [
            {"token": token, "place": pos, **metadata}
            for pos, token in enumerate(prefix)
        ]
    return index


def _index_to_dataframe(spark: SparkSession, index: list[dict]) -> DataFrame:
    entries = from_json(lit(json.dumps(index)), _PREFIX_INDEX_SCHEMA)
    return spark.range(1, numPartitions=1).select(inline(entries))
