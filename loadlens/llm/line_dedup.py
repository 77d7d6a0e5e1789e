"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence.

Only digests are grouped, and partial aggregation reduces each group to its first occurrence before
the shuffle. The positions of those occurrences are joined back to their documents; all other units
are duplicates. Digests are never used as join keys, so even a line shared by a third of all
documents causes no skew. Texts are shuffled once, and only those containing duplicates are sent to
Python a second time to have them removed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadlens.llm.passages import compute_passage_overlap
from loadlens.llm.rows import deduplicate_documents, document_key
from loadlens.llm.texts import map_texts, sanitize_text

# Each unit includes its trailing delimiter.
UNIT_DELIMITERS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}

_SPANS_TYPE = pa.list_(pa.struct(dict.fromkeys(["start", "end", "words"], pa.int64())))
_DEDUP_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": _SPANS_TYPE})


def deduplicate_text_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text`` and record their original spans in ``removed``.

    Units (lines or paragraphs) are compared after normalizing case, whitespace and Unicode
    composition. Symbols are significant, so ``x = a - b`` is not a duplicate of ``x = a + b``. The
    first occurrence by ``rank``, ID and position is always kept; by default all others are removed.

    Consecutive duplicates and adjacent blank units are removed as one span. Each span has a
    ``start`` and exclusive ``end`` offset in code points, and a ``words`` count. Increase
    ``min_words`` to keep shorter spans, such as a standalone "Yes.".

    A passage copied into a larger unit is not removed. If ``passage_words`` is set, documents
    containing such a passage are flagged by a ``copied_share`` above 0; see ``passages``.

    Null text stays null, and text consisting only of duplicates becomes empty. Runtime is linear in
    text length. Null ranks and IDs sort last. Rows with the same ID and text are deduplicated to
    one row. Other columns pass through unless their names collide with an output column. Empty
    input returns no rows.
    """
    delimiter = UNIT_DELIMITERS[unit]

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_duplicates(texts: pa.Array, first_positions: pa.Array) -> pa.Array:
        inputs = zip(texts.to_pylist(), first_positions.to_pylist())
        results = (
            (
                _remove_duplicate_spans(text, delimiter, positions, min_words)
                if text
                else None
            )
            for text, positions in inputs
        )
        return pa.array(results, _DEDUP_RESULT_TYPE)

    df = deduplicate_documents(docs.drop("removed"))
    df = df.join(_find_first_occurrences(docs, delimiter, rank), "key", "left")
    text = coalesce("cut.text", "row.text")
    removed = coalesce("cut.removed", array())
    updated_row = col("row").withField("text", text).withField("removed", removed)
    if passage_words is not None:
        df = df.join(compute_passage_overlap(docs, passage_words), "key", "left")
        updated_row = updated_row.withField(
            "copied_share", coalesce("copied_share", lit(0.0))
        )

    may_have_duplicates = coalesce(size("firsts") < col("units"), lit(True))
    udf_args = (
        when(may_have_duplicates, value)
        for value in (sanitize_text("row.text"), col("firsts"))
    )
    return (
        df.withColumn("cut", remove_duplicates(*udf_args))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _find_first_occurrences(
    docs: DataFrame, delimiter: re.Pattern, rank: Column | None
) -> DataFrame:
    """Return first-occurrence positions (``firsts``) and the non-blank ``units`` count per ``key``.

    Documents without a first occurrence are omitted.
    """

    def hash_units(texts: pa.Array) -> pa.Array:
        digests = (
            [
                _hash_unit(text[start:end])
                for start, end in _iter_unit_spans(text, delimiter)
            ]
            for text in texts.to_pylist()
        )
        return pa.array(digests, pa.list_(pa.binary()))

    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    hashed_df = docs.select(
        *rank_cols,
        document_key().alias("key"),
        map_texts("text", hash_units, "array<binary>").alias("digests"),
    )
    return (
        hashed_df.withColumn("units", size(array_compact("digests")))
        .select("*", posexplode_outer("digests").alias("position", "digest"))
        .where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(struct(*hashed_df.columns[:-1], "position", "units")).alias("first"))
        .groupBy(col("first.key").alias("key"))
        .agg(
            collect_list("first.position").alias("firsts"),
            F.max("first.units").alias("units"),
        )
    )


def _iter_unit_spans(text: str, delimiter: re.Pattern) -> Iterator[tuple[int, int]]:
    return pairwise(
        [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
    )


def _hash_unit(unit: str) -> bytes | None:
    """Hash a normalized unit to 128 bits, so collisions are unlikely even with a trillion units."""
    words = unicodedata.normalize("NFC", unit).casefold().split()
    return xxhash.xxh3_128_digest(" ".join(words).encode()) if words else None


def _remove_duplicate_spans(
    text: str,
    delimiter: re.Pattern,
    first_positions: Collection[int] | None,
    min_words: int,
) -> tuple[str, list[tuple[int, int, int]]]:
    keep_positions = set(first_positions or ())
    kept_segments = []
    removed_spans = []
    for is_first, group in groupby(
        enumerate(_iter_unit_spans(text, delimiter)),
        lambda unit: unit[0] in keep_positions,
    ):
        spans = [span for _, span in group]
        start, end = spans[0][0], spans[-1][1]
        word_count = 0 if is_first else len(text[start:end].split())
        if word_count >= max(min_words, 1):
            removed_spans.append((start, end, word_count))
        else:
            kept_segments.append(text[start:end])
    return "".join(kept_segments), removed_spans
