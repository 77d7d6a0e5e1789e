"""Log template mining from token statistics, without hand-written patterns for variables.

A message is split into tokens, and its *shape* is the sequence of delimiters between them. Among
messages of the same shape, a token at a given position is a *keyword* if it appears there in
multiple log groups and either occurs in most of those messages or always co-occurs with another
token. Within a single log group, where run-specific names are constant, the rule is stricter:
tokens that always co-occur are keywords if they make up most of their message. Messages with the
same shape and keywords share a template, which shows ``<*>`` wherever their tokens differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from loadlens.functions.messages import normalize_message
from loadlens.operators.joins import lookup_join
from loadlens.storage import checkpoint

WILDCARD = "<*>"

_TOKEN_PATTERN = r"(?U)\w++(?:[.:/-]\w++)*+"
_TOKEN_KEY = ("shape", "position", "word")


def mine_templates(
    events: DataFrame, min_support: int = 3, dominant_share: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Mine templates from deduplicated events with ``event_id, log_group, message``.

    Returns the events with a ``template_id`` in place of their message, and a lookup table of
    ``template_id, template``.
    """
    passthrough_columns = [name for name in events.columns if name != "message"]
    messages = checkpoint(
        events.withColumn("message", normalize_message(col("message"))).select(
            *passthrough_columns,
            regexp_extract_all("message", lit(_TOKEN_PATTERN), 0).alias("words"),
            split("message", _TOKEN_PATTERN).alias("gaps"),
        )
    ).withColumn("shape", xxhash64("gaps"))
    tokens = messages.select(
        "event_id", "log_group", "shape", posexplode("words").alias("position", "word")
    )

    shape_counts = messages.groupBy("shape", size("words").alias("length")).count()
    keywords = _find_keywords(tokens, shape_counts, min_support, dominant_share)
    # Rare tokens may be variables, so use them only when a message has no other keywords.
    keyword_hash = xxhash64("position", "word")
    signature = coalesce(
        bit_xor(when(col("recurs"), keyword_hash)), bit_xor(keyword_hash)
    )
    signatures = (
        lookup_join(tokens, keywords, _TOKEN_KEY, "event_id")
        .groupBy("event_id")
        .agg(signature.alias("signature"))
    )
    labelled = messages.join(checkpoint(signatures), "event_id", "left").withColumn(
        "template_id", xxhash64("shape", "signature")
    )
    return labelled.select(*passthrough_columns, "template_id"), _render_templates(
        labelled
    )


def _find_keywords(
    tokens: DataFrame, shape_counts: DataFrame, min_support: int, dominant_share: float
) -> DataFrame:
    # Tokens that occur in exactly the same events get the same fingerprint.
    cooccurrence_count = count("*").over(Window.partitionBy("shape", "fingerprint"))
    is_candidate = (col("together") > 1) | (
        col("support") >= dominant_share * col("count")
    )
    is_cross_group_keyword = col("widespread") & col("recurs") & is_candidate
    return (
        tokens.groupBy(*_TOKEN_KEY)
        .agg(
            count("*").alias("support"),
            bit_xor(xxhash64("event_id")).alias("fingerprint"),
            (F.min(xxhash64("log_group")) < F.max(xxhash64("log_group"))).alias(
                "widespread"
            ),
        )
        .withColumns(
            {"together": cooccurrence_count, "recurs": col("support") >= min_support}
        )
        .join(shape_counts, "shape")
        .filter(is_cross_group_keyword | (2 * col("together") > col("length")))
        .select(*_TOKEN_KEY, "recurs")
    )


def _render_templates(labelled: DataFrame) -> DataFrame:
    """Render each template, replacing tokens that vary across its messages with a wildcard."""
    token = col("pair.words")
    token_or_wildcard = when(F.min(token) < F.max(token), WILDCARD).otherwise(
        F.min(token)
    )
    sorted_segments = sort_array(collect_list(struct("position", "text")))
    return (
        labelled.select(
            "template_id",
            posexplode(arrays_zip("gaps", "words")).alias("position", "pair"),
        )
        .groupBy("template_id", "position", col("pair.gaps").alias("gap"))
        .agg(concat_ws("", "gap", token_or_wildcard).alias("text"))
        .groupBy("template_id")
        .agg(array_join(sorted_segments["text"], "").alias("template"))
    )
