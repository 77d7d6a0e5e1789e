"""Shared fixtures for the inputs that every operator must handle."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return dict(docs_df.select("doc_id", "text").collect())
