"""Test BPE encoding and decoding against the tokenizers library, and each step by brute force."""

from __future__ import annotations

import hashlib
import json
import os
import random
import subprocess
import sys
from collections import Counter
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import AddedToken, Tokenizer

from loadlens.llm import bpe
from loadlens.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    read_tokenizer,
)
from loadlens.llm.merges import NO_TOKEN
from loadlens.llm.tokenising import TextEncoder, pack_token_ids
from loadlens.llm.vocabulary import Vocabulary
from loadlens.llm.word_memo import WordCache
from tests.llm.corpus import EDGE_CASE_ROWS, get_executed_plan, prose, split_words

TOKENIZER_DEFINITION = read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
CODEC = BytePairCodec(TOKENIZER_DEFINITION)
FRAGMENTS = [
    *" \n\t\r.,!#'9é×ß汉😀²\x00\x1c\x85\xa0\u0301\u1680\u2003\u3000srelSt",
    *("  ", "'s", "'ll", "'re", "the", "Ab", "<|endoftext|>", "<|endof", "text|>"),
]
# The byte-level BPE pre-tokenisation regex, in the form tiktoken expects.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def generate_random_texts(*extra_fragments: str) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices([*FRAGMENTS, *extra_fragments], k=size % 40))
        for size in range(600)
    ]


def encode_token_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_tokenizer_definition(
    merges: list[list[str]], unmerged: tuple[str, ...] = ()
) -> str:
    """Build tokenizer JSON from all byte tokens, ``merges``, and tokens that no merge produces."""
    definition = json.loads(TOKENIZER_DEFINITION)
    tokens = [
        *list(definition["model"]["vocab"])[:256],
        *map("".join, merges),
        *unmerged,
    ]
    vocab = {token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))}
    definition["model"] |= {"vocab": vocab, "merges": merges}
    return json.dumps(definition | {"added_tokens": []})


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_encode_matches_reference_and_round_trips(texts):
    ids = CODEC.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == [encode_token_ids(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "alphabet", ["x", " ", "\n", "=-", "01", "etaoinshr", "汉字没有空格"]
)
def test_encode_matches_reference_for_any_word_length(alphabet):
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=size)) for size in [*range(300), 20_001]]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 6, 20])
def test_cache_hits_and_evictions_do_not_change_token_ids(monkeypatch, bits):
    cache = WordCache(bits)
    monkeypatch.setattr(bpe, "_worker_memo", lambda _: cache)
    similar_words = " ".join(
        part * size for part in ("q", "\x00", "the") for size in range(20)
    )
    for text in (
        f"{prose(seed % 7, 300)} {similar_words}<|endoftext|>" for seed in range(20)
    ):
        assert CODEC.encode(pa.array([text])).to_pylist() == [encode_token_ids(text)]


def test_cached_words_are_not_reencoded(monkeypatch):
    cache = WordCache()
    original_encode = CODEC.merges.encode
    encoded_inputs = []

    def spy_encode(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        encoded_inputs.append(bytes(data))
        return original_encode(data, bounds)

    monkeypatch.setattr(bpe, "_worker_memo", lambda _: cache)
    monkeypatch.setattr(CODEC.merges, "encode", spy_encode)
    for text in ("one two two", "one two three", "one three"):
        CODEC.encode(pa.array([text]))
    assert encoded_inputs == [b"one two", b" three", b""]


def test_pickled_codec_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(partial(CODEC.encode, pa.array(["Hello there"])))
    worker_script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)().to_pylist())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-Ic", worker_script], input=pickled_task, cwd=tmp_path
    )
    assert json.loads(stdout) == [encode_token_ids("Hello there")]


@pytest.mark.parametrize("seed", range(8))
def test_token_pairs_are_compatible_iff_they_encode_to_themselves(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    definition = build_tokenizer_definition(merges, unmerged=("abababab",))
    reference = Tokenizer.from_str(definition)
    codec = BytePairCodec(definition)

    reachable = {
        token: ids[0]
        for token in tokens
        if len(ids := encode_token_ids(token, reference)) == 1
    }
    left, right = np.array(list(product(reachable.values(), repeat=2))).T
    expected = [
        encode_token_ids(a + b, reference) == [reachable[a], reachable[b]]
        for a, b in product(reachable, repeat=2)
    ]
    assert codec.merges.compatible(left, right).tolist() == expected

    words = [
        "".join(word) for size in range(1, 11) for word in product("ab", repeat=size)
    ]
    assert codec.encode(pa.array(words)).to_pylist() == [
        encode_token_ids(word, reference) for word in words
    ]


def test_proposes_longest_matches_and_falls_back_to_merging_only_on_mismatch(
    monkeypatch,
):
    vocabulary = TOKENIZER.get_vocab()

    def encode_greedy(word: str) -> list[int]:
        size = max(
            size
            for size in range(len(word) + 1)
            if word[:size] in vocabulary or not size
        )
        return [vocabulary[word[:size]], *encode_greedy(word[size:])] if word else []

    words = sorted({word for word in split_words(prose(1, 800)) if word.isalpha()})
    data = np.frombuffer("".join(words).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, words)])
    proposed = CODEC.merges.propose(data, bounds)
    assert proposed[proposed != NO_TOKEN].tolist() == [
        n for word in words for n in encode_greedy(word)
    ]

    merged_starts = []
    monkeypatch.setattr(
        CODEC.merges, "merge", lambda _, starts, *__: merged_starts.extend(starts)
    )
    CODEC.merges.encode(data, bounds)
    mismatched_starts = [
        start
        for start, word in zip(bounds, words)
        if encode_greedy(word) != encode_token_ids(word)
    ]
    assert merged_starts == mismatched_starts and 0 < len(mismatched_starts) < len(
        words
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(94, 255) | st.integers(0, 50_300)), min_size=1))
def test_decode_matches_reference_for_arbitrary_ids(id_lists):
    expected = [TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        CODEC.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            read_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
    with pytest.raises(ValueError, match="one merge"):
        BytePairCodec(
            build_tokenizer_definition(
                [["a", "b"], ["b", "c"], ["ab", "c"], ["a", "bc"]]
            )
        )


def test_unsupported_vocabulary_falls_back_to_tokenizers_library():
    definition = build_tokenizer_definition(
        [["a", "b"], ["b", "c"], ["ab", "c"], ["a", "bc"]]
    )
    expected = pack_token_ids(
        encode_token_ids("abc bca", Tokenizer.from_str(definition))
    )
    assert TextEncoder(definition).encode(pa.array(["abc bca"])) == [expected]


@pytest.mark.parametrize("as_text", [False, True])
def test_added_tokens_and_offsets_match_reference(as_text):
    definition = json.loads(TOKENIZER_DEFINITION)
    special_tokens = ["<｜end▁of turn｜>", "<é>"]
    definition["model"]["vocab"][special_tokens[0]] = TOKENIZER.get_vocab_size()
    reference = Tokenizer.from_str(json.dumps(definition))
    reference.add_special_tokens(special_tokens)
    reference.add_tokens([AddedToken("@@", normalized=False)])
    codec, reference.encode_special_tokens = (
        BytePairCodec(reference.to_str(), as_text),
        as_text,
    )

    texts = generate_random_texts(*special_tokens, "@", "@@")
    expected = [reference.encode(text, add_special_tokens=False) for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert codec.offsets(pa.array(texts), ids).to_pylist() == [
        [{"start": start, "end": end} for start, end in encoding.offsets]
        for encoding in expected
    ]
    for keep_special in (True, False):
        decoded = [
            reference.decode(encoding.ids, skip_special_tokens=not keep_special)
            for encoding in expected
        ]
        assert codec.decode(ids, keep_special).to_pylist() == decoded


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_rank_file_encoding_matches_tiktoken(name):
    ranks = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    vocabulary = Vocabulary.of_ranks(ranks, special_tokens := {"<|endoftext|>": 50_256})
    reference = tiktoken.Encoding(
        name,
        pat_str=WORD_PATTERN,
        mergeable_ranks=vocabulary.ids,
        special_tokens=special_tokens,
    )
    tokens = [token.decode(errors="ignore") for token in vocabulary.ids]
    codec = BytePairCodec(vocabulary)
    texts = [*generate_random_texts(), *generate_random_texts(*tokens), prose(1, 2000)]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, allowed_special="all") for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_edge_case_offsets_match_reference(odd_docs):
    rows = encode_documents(odd_docs, CODEC, offsets=True).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        expected = TOKENIZER.encode(row.text or "", add_special_tokens=False)
        assert (row.ids, row.offsets) == (expected.ids, expected.offsets)


def test_edge_case_rows_round_trip_exactly(odd_docs):
    rows = decode_documents(encode_documents(odd_docs, CODEC), CODEC).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.ids, row.decoded, row.key) == (
            encode_token_ids(row.text),
            row.text or "",
            {"x": 1},
        )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**9],)], "ids array<long>"
    )
    assert [row.decoded for row in decode_documents(ids_df, CODEC).collect()] == [
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert decode_documents(encode_documents(no_docs, CODEC), CODEC).collect() == []
