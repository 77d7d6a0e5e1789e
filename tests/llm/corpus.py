"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
FUNCTION_WORDS = "the of and to in is that with".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    row key first firsts size copies target rank tier stratum score spans fingerprint label marks
    position digests cut repeat salt _salt words tokens n_words kept ids length start piece count
""".split()


def prose(seed: int, n_words: int, words_per_line: int = 15) -> str:
    """Generate random text from pseudo-words and function words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  Leading and trailing  \n\n\nblank lines \n",
    "ÄÖÜ İstanbul \u212a no\u00a0break\u2003em\x1cseparator\x85next\u2028line",
    "😀 𝒳 astral 😀😀 \ufeffmark \x00 zero",
    "汉字没有空格。" * 40,
    "a a a a a a a a",
    "same line\nsame line\n\n\nsame line\r\nother",
    "x" * 3000,
    prose(99, 60_000),
]
# Includes a duplicate row, a duplicate ID with different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, prose(4, 70)),
    (None, prose(5, 70)),
    (None, None),
    (-7, prose(6, 70)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source`` (null where a row omits it)."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: create_map(lit("x"), lit(1)) for name in CLASHING_NAMES}
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
