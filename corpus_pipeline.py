"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the
last preserve the columns of ``docs``. Each stage documents how it handles null, empty and duplicate
rows. All stages process text of any length without truncation and accept an empty DataFrame. Extra
columns may have any name: the first four stages pass them through, and the last ignores them.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct

from loadlens.llm.jobs import (
    QUALITY_THRESHOLD,
    quality_model,
    read_documents,
    weighted_mix,
)
from loadlens.llm.markov import fit_randomness_model
from loadlens.llm.mixing import explode_copies
from loadlens.llm.packing import pack_documents
from loadlens.llm.rows import materialize_to_parquet
from loadlens.llm.secret_scan import redact, find_secret_spans
from loadlens.llm.simhash import drop_near_duplicates
from loadlens.llm.texts import word_count
from loadlens.llm.token_samples import generate_labelled_tokens
from loadlens.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in the data directory.

    Each row is scored on its text only. Null text is treated as empty.
    """
    return docs.filter(quality_model(spark, sf_dir).score() >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group.

    Exact duplicates are grouped too. All texts without words, including nulls, form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust ``n_chars`` by the change in length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    spans = find_secret_spans(
        "text", fit_randomness_model(generate_labelled_tokens(docs))
    )
    redacted_df = docs.select(
        struct("*").alias("row"), redact("text", spans).alias("text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("row.text"), lit(0))
        row = row.withField("n_chars", col("row.n_chars") + length_delta)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight.

    Copies keep the original id. Null is treated as its own source. Texts without words are dropped.
    """
    nested_df = docs.select("doc_id", "source", struct("*").alias("row"))
    return explode_copies(weighted_mix(nested_df, word_count("row.text"))).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row into 2048-token sequences, treating each copy separately.

    Null text produces only the end-of-document token.
    """
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_pipeline(build_session("corpus pipeline"), sys.argv[1]).write.parquet(
        sys.argv[2]
    )
