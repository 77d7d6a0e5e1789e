"""Detect license notices in documents, using only built-in Spark functions."""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from loadlens.llm.arrays import bind_once
from loadlens.llm.containment import containment_join
from loadlens.llm.license_templates import PHRASES, TEMPLATES
from loadlens.llm.rows import materialize_to_parquet
from loadlens.llm.texts import sanitize_text

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BIGRAM_SEPARATOR = "_"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_words``, plus the following license detection columns.

    - ``places``: the zero-based ``word`` offset and ``label`` of each occurrence of ``phrases``.
    - ``matches``: the blocks of words that contain at least ``threshold`` of a template's distinct
      bigrams, each with its starting ``word`` offset, ``label`` and ``containment`` ratio.
    - ``labels``: the sorted, distinct labels from ``places`` and ``matches``.
    - ``score``: 1 if a phrase matched, otherwise the highest containment, or 0 without a match.

    Matching uses word bigrams, so a template needs at least two words and does not match when its
    words are merely scattered across a block. Blocks are twice as long as the longest template and
    overlap by half, so a notice always fits in one block regardless of line wrapping. Only A-Z are
    lowercased. Each text is read once, in full; blocks retain only bigrams found in a template.

    Null or empty text yields zero words, empty arrays and a score of 0. Every input row produces
    one output row, including duplicates and rows with a null ID. Other columns are ignored. Empty
    input returns no rows.
    """
    labels = [
        label for label, template_bigrams in templates.items() for _ in template_bigrams
    ]
    template_bigrams = [
        _to_bigrams(text) for texts in templates.values() for text in texts
    ]
    if not all(template_bigrams):
        raise ValueError("every template must have at least two words")
    stride = 1 + max(map(len, template_bigrams), default=0)
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    features = bind_once(
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _build_bigram_blocks(words, set().union(*template_bigrams), stride).alias(
                "blocks"
            ),
        ),
    )
    features_df = docs.select("doc_id", inline(array(features)))
    scanned_df = materialize_to_parquet(
        features_df.withColumn("row", monotonically_increasing_id()), "license-blocks"
    )

    blocks_df = scanned_df.select("row", posexplode("blocks").alias("number", "tokens"))
    match = struct(
        (col("number").cast("long") * stride).alias("word"),
        get(lit(labels).cast("array<string>"), "template").alias("label"),
        "containment",
    )
    matches_by_row = containment_join(blocks_df, template_bigrams, threshold).groupBy(
        "row"
    )
    matches_df = matches_by_row.agg(array_sort(collect_set(match)).alias("matches"))
    results_df = scanned_df.join(matches_df, "row", "left").withColumn(
        "matches", coalesce("matches", array())
    )
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return results_df.select(
        "doc_id",
        "n_words",
        "places",
        "matches",
        array_sort(array_union("places.label", "matches.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _to_bigrams(text: str) -> list[str]:
    return [_BIGRAM_SEPARATOR.join(pair) for pair in pairwise(_tokenize(text))]


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = [
        (_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    first_words = [tokens[0] for tokens, _ in tokenized_phrases]
    starts = array_compact(
        transform(words, lambda word, i: when(word.isin(first_words), i))
    )

    def find_matches_at(start: Column) -> Column:
        def match_phrase(tokens: list[str], label: str) -> Column:
            conditions = (
                get(words, start + i) == token for i, token in enumerate(tokens)
            )
            return when(reduce(and_, conditions), struct(start, lit(label)))

        matches = array(
            *(match_phrase(tokens, label) for tokens, label in tokenized_phrases)
        )
        return matches.cast("array<struct<word long, label string>>")

    return array_compact(flatten(transform(starts, find_matches_at)))


def _build_bigram_blocks(
    words: Column, vocabulary: Collection[str], stride: int
) -> Column:
    first_words = sorted(
        {bigram.partition(_BIGRAM_SEPARATOR)[0] for bigram in vocabulary}
    )

    def build_bigram(word: Column, index: Column) -> Column:
        return when(
            word.isin(first_words),
            concat(word, lit(_BIGRAM_SEPARATOR), get(words, index + 1)),
        )

    def split_into_blocks(bigrams: Column) -> Column:
        def get_known_bigrams(start: Column) -> Column:
            block = F.slice(bigrams, start + 1, 2 * stride - 1)
            return array_distinct(
                F.filter(block, lambda bigram: bigram.isin(sorted(vocabulary)))
            )

        last_start = greatest(size(words) - stride - 1, lit(0))
        return transform(sequence(lit(0), last_start, lit(stride)), get_known_bigrams)

    return bind_once(transform(words, build_bigram), split_into_blocks)
