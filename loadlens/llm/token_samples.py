"""Synthetic labelled examples of random strings and ordinary identifiers, for unlabelled corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from loadlens.llm.arrays import literal_array
from loadlens.llm.samples import sample_by_id
from loadlens.llm.texts import sanitize_text

# Words commonly used in identifiers and paths.
IDENTIFIER_WORDS = """
    abstract access account adapter address application archive async attribute authentication
    background backup balance binary buffer builder button cache callback category channel check
    class client column command component configuration connection context controller count create
    current customer database default delete dependency description development directory document
    download element employee enable engine environment error event example exception execute
    export extension factory feature field file filter format framework function gateway get global
    graph group handler header height helper history image implementation index information
    initialize input instance interface international item java job json key language layout length
    library limit list listener load local logger manager mapping maximum memory message method
    minimum model module name network next node notification number object offset option output
    package page parameter password path payment platform policy pool private process product
    profile project property provider proxy public python query question queue read record release
    report repository request resource response result retry review schedule search security server
    service session settings size snapshot source static status storage stream string subscription
    support switch system table target template test thread timeout token transaction type update
    user utility validate value version view weight width window worker workflow wrapper write zone
""".split()

_CORPUS_WORD = r"(?<![\w+/=-])[A-Za-z][a-z]{1,14}(?![\w+/=-])"
_NAMES_PER_DOCUMENT = 16
_BUILT_IN_SAMPLES = 16_000


def generate_labelled_tokens(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate ``token``, ``is_random`` rows for training a randomness model.

    Non-random tokens combine three words in a common naming convention. The words come from
    ``IDENTIFIER_WORDS`` and from at most ``max_documents`` of ``docs``, so that long words in the
    corpus's languages are not misclassified as secrets. Random tokens are hashes in common
    encodings.
    """
    sample_df = sample_by_id(docs.select("doc_id", "text"), max_documents)
    words_df = sample_df.withColumn(
        "words", regexp_extract_all(sanitize_text(), lit(_CORPUS_WORD), 0)
    )
    corpus_triples = transform(
        sequence(lit(1), lit(_NAMES_PER_DOCUMENT)),
        lambda i: _pick_three_words(col("words"), xxhash64(i, size("words"))),
    )
    seeds_df = docs.sparkSession.range(_BUILT_IN_SAMPLES, numPartitions=2)
    built_in_triple = _pick_three_words(
        literal_array(IDENTIFIER_WORDS, "string"), col("id")
    )
    parts_df = words_df.select(explode(corpus_triples).alias("parts")).union(
        seeds_df.select(built_in_triple)
    )
    identifiers_df = parts_df.filter(col("parts")[0].isNotNull()).select(
        _build_identifier(col("parts")).alias("token"), lit(False).alias("is_random")
    )
    return identifiers_df.union(
        seeds_df.select(_build_random_string(col("id")), lit(True))
    )


def _pick_one(choices: Column, seed: Column) -> Column:
    return get(choices, pmod(seed, greatest(size(choices), lit(1))).cast("int"))


def _pick_three_words(words: Column, seed: Column) -> Column:
    return array(*(lower(_pick_one(words, xxhash64(seed, lit(i)))) for i in range(3)))


def _build_identifier(parts: Column) -> Column:
    capitalized = transform(parts, lambda part: initcap(part))
    number = pmod(F.hash(parts), lit(3000)).cast("string")
    styles = array(
        *(array_join(parts, sep) for sep in ("", "_", "-", "/")),
        *(upper(array_join(parts, sep)) for sep in ("", "_")),
        array_join(capitalized, ""),
        concat(parts[0], capitalized[1], capitalized[2]),
        concat_ws("_", parts[0], number, parts[1]),
        concat_ws("-", capitalized[0], capitalized[1], number),
    )
    return _pick_one(styles, xxhash64(parts))


def _build_random_string(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = substring(F.base64(unhex(hex_digest)), 1, 40)
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        substring(hex_digest, 1, 24),
        upper(substring(hex_digest, 1, 24)),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return _pick_one(encodings, seed)
