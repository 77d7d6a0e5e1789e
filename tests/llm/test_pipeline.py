"""Per-stage and end-to-end tests of the corpus pipeline on synthetic documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from loadlens.llm.rows import materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
    split_words,
)

CLEAN_DOCS = [(n, prose(n, 120), "b" if n % 4 == 0 else "a") for n in range(100, 180)]
# Synthetic test data: deliberately corrupted texts and a fake credential.
LOW_QUALITY_DOCS = [
    (n, prose(n, 120).replace(" ", "### "), "a") for n in range(200, 230)
]
DOC_WITH_SECRET = (
    300,
    f'{prose(300, 200)} token = "k9Xw2Lq8Zr4Tb7Vn" {prose(301, 200)}',
    "a",
)
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1], "a"), (401, CLEAN_DOCS[1][1].lower(), "b")]


def write_input_folder(spark, folder, rows: list[tuple]) -> str:
    docs = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    label_rows = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_chained_stages_produce_expected_outputs(spark, tmp_path):
    folder = write_input_folder(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, DOC_WITH_SECRET, *DUPLICATE_DOCS],
    )
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_to_parquet(stage(spark, stage_dfs[-1], folder), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row[:3] for row in filtered} == {
        *CLEAN_DOCS,
        DOC_WITH_SECRET,
        *DUPLICATE_DOCS,
    }
    assert {row[:3] for row in deduplicated} == {*CLEAN_DOCS, DOC_WITH_SECRET}
    redacted_doc = (
        300,
        DOC_WITH_SECRET[1].replace("k9Xw2Lq8Zr4Tb7Vn", "[SECRET]"),
        "a",
    )
    assert {row[:3] for row in redacted} == {*CLEAN_DOCS, redacted_doc}
    assert all(row.n_chars == len(row.text) for row in redacted)

    total_words = sum(len(split_words(row.text)) for row in redacted)
    for source, share in {"a": 1 / 3, "b": 2 / 3}.items():
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(share * total_words, abs=202)
    packed_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    folder = write_input_folder(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    non_blank_rows = [row for row in EDGE_CASE_ROWS if split_words(row[1])]
    expected = {
        "simhash_near_dedup": {*non_blank_rows, (0, None)},
        "source_mixing": non_blank_rows,
    }
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    actual = Counter(row.doc_id for row in result.collect())
    assert actual == Counter(doc_id for doc_id, _ in expected.get(name, EDGE_CASE_ROWS))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_folder(spark, tmp_path, [])
        ).collect()
        == []
    )
