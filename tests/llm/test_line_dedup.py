"""Tests for line deduplication and duplicate passage detection against Python references."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from loadlens.llm.line_dedup import deduplicate_text_units
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    prose,
    split_words,
)


def collect_texts_by_id(df) -> dict[int, str]:
    return {row.doc_id: row.text for row in df.collect()}


def remove_duplicate_lines(texts: list[str | None]) -> list[str | None]:
    """Remove previously seen lines, and any blank lines adjacent to them, from each text."""
    seen, results = set(), []
    for text in texts:
        lines, flags = re.findall(r"[^\n]*\n|[^\n]+", text or ""), ""
        for line in lines:
            words = tuple(unicodedata.normalize("NFC", line).casefold().split())
            flags += "b" if not words else "r" if words in seen else "k"
            seen.add(words)
        flags = re.sub("b*r[br]*", lambda match: "r" * len(match[0]), flags)
        results.append(
            text and "".join(line for line, flag in zip(lines, flags) if flag != "r")
        )
    return results


def find_docs_with_duplicate_ngrams(texts: dict[int, str], length: int) -> set[int]:
    """Return the IDs of documents sharing an n-gram of ``length`` words with an earlier one."""
    seen, duplicate_ids = set(), set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text.lower())
        ngram_hashes = {
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        }
        if ngram_hashes & seen:
            duplicate_ids.add(doc_id)
        seen |= ngram_hashes
    return duplicate_ids


def assert_spans_match_removed_text(rows, original_texts) -> None:
    for row in rows:
        removed_offsets = {
            i for start, end, _ in row.removed for i in range(start, end)
        }
        remaining = (
            c
            for i, c in enumerate(original_texts[row.doc_id])
            if i not in removed_offsets
        )
        assert "".join(remaining) == row.text


def test_line_dedup_matches_reference(spread_out):
    rng = random.Random(0)
    lines = [*(f"{prose(seed, 5)} 😀\n" for seed in range(149)), " \n"]
    weights = [60] + [1] * 148 + [40]
    texts = ["".join(rng.choices(lines, weights, k=n % 7)) for n in range(90)]
    docs = make_documents_df(spread_out, list(enumerate(texts))[::-1])
    rows = deduplicate_text_units(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == remove_duplicate_lines(texts) != texts
    assert_spans_match_removed_text(rows, texts)


def test_ignores_case_whitespace_and_unicode_form(spark):
    rows = [(1, "Café ﬁve 5"), (2, "own\n  CAFÉ\tfive  5\r\nend"), (3, "Café five 6")]
    result = deduplicate_text_units(make_documents_df(spark, rows))
    assert collect_texts_by_id(result) == {
        1: "Café ﬁve 5",
        2: "own\nend",
        3: "Café five 6",
    }


def test_lines_differing_by_a_symbol_are_not_duplicates(spark):
    rows = [
        (1, "balance: -5\nx = a + b\nC++\nx2"),
        (2, "balance: 5\nx = a - b\nC#\nx²"),
    ]
    assert collect_texts_by_id(
        deduplicate_text_units(make_documents_df(spark, rows))
    ) == dict(rows)


@pytest.mark.parametrize(
    ("min_words", "expected"), [(4, "x\ny\nyes"), (5, "x\na b\n\nc d\ny\nyes")]
)
def test_removes_consecutive_duplicates_only_if_they_total_min_words(
    spark, min_words, expected
):
    rows = [(1, "a b\nc d\nyes"), (2, "x\na b\n\nc d\ny\nyes")]
    result = deduplicate_text_units(make_documents_df(spark, rows), min_words=min_words)
    assert collect_texts_by_id(result) == {1: rows[0][1], 2: expected}


def test_paragraph_dedup_ignores_line_wrapping_and_respects_rank(spark):
    rows = [
        (1, "a b\nc\n\nown", None),
        (2, "a\nb c\n\nmine", "z"),
        (3, "x\n \na b c", "b"),
    ]
    result = deduplicate_text_units(
        make_documents_df(spark, rows), "paragraph", rank=col("source")
    )
    assert collect_texts_by_id(result) == {1: "own", 2: "mine", 3: "x\n \na b c"}


@pytest.mark.parametrize("length", [1, 2, 7, 50])
def test_flags_all_duplicate_passages_but_not_half_length_matches(spread_out, length):
    rng = random.Random(length)
    word_pool = [
        *split_words(prose(0, 300)),
        "😀",
        *["la"] * 60,
        *["tick", "tock"] * 30,
    ]

    def make_passage() -> str:
        start = rng.randrange(len(word_pool))
        size = rng.randrange(3 * length)
        words = [
            *word_pool[start : start + size],
            *split_words(prose(rng.getrandbits(32), length)),
        ]
        return rng.choice([str.lower, str.upper])(rng.choice([" ", " \t"]).join(words))

    texts = {
        n: " ".join([f"#{n}", *(make_passage() for _ in range(n % 4))])
        for n in range(80)
    }
    docs = make_documents_df(spread_out, list(texts.items())[::-1])
    rows = deduplicate_text_units(docs, passage_words=length).collect()
    flagged_ids = {row.doc_id for row in rows if row.copied_share}
    assert (
        set()
        < find_docs_with_duplicate_ngrams(texts, length)
        <= flagged_ids
        <= find_docs_with_duplicate_ngrams(texts, length // 2 + 1)
    )
    assert {row.doc_id: row.text for row in rows} == texts


def test_copied_share_estimates_duplicated_fraction(spark):
    passage = prose(0, 2000)
    short_passage = prose(1, 25)
    unique_text = prose(3, 99)
    texts = [
        f"{passage} {short_passage}",
        f"{prose(2, 2000)} {passage}",
        passage,
        f"{unique_text} {short_passage}",
    ]
    result = deduplicate_text_units(
        make_documents_df(spark, list(enumerate(texts))), passage_words=50
    )
    shares = [row.copied_share for row in result.orderBy("doc_id").collect()]
    assert shares == [0, pytest.approx(0.5, abs=0.08), 1, 0]


def test_returns_each_distinct_edge_case_row_once(odd_docs):
    result = deduplicate_text_units(
        odd_docs.withColumn("removed", lit("old")), passage_words=50
    )
    assert result.columns == [*odd_docs.columns, "removed", "copied_share"]
    ids, texts = zip(
        *sorted(set(EDGE_CASE_ROWS), key=lambda row: (row[0] is None, row[0] or 0))
    )
    rows = result.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        zip(ids, remove_duplicate_lines(texts))
    )
    assert all(row.copied_share == 0 and row.key == {"x": 1} for row in rows)


def test_null_id_ranks_last(spark):
    rows = [(None, prose(0, 30)), (5, prose(0, 30))]
    assert collect_texts_by_id(
        deduplicate_text_units(make_documents_df(spark, rows))
    ) == {None: "", 5: prose(0, 30)}


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_text_units(no_docs, passage_words=50).collect() == []
