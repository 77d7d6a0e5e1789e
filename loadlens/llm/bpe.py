"""Encode text to token ids with a byte-level BPE tokenizer, and decode ids back to text.

The ids match the output of the ``tokenizers`` library for the same tokenizer file. Each task splits
a few megabytes of text into words, batch-encodes the distinct words missing from the worker's cache
(see ``merges`` and ``word_memo``), and concatenates their ids per text. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
import threading
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from loadlens.llm.merges import NO_TOKEN, MergeTable
from loadlens.llm.texts import as_bytes, map_texts
from loadlens.llm.vocabulary import Vocabulary
from loadlens.llm.word_memo import WordCache, build_cache_keys
from loadlens.llm.word_split import find_word_starts
from loadlens.operators.columns import compute_once

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches contain a higher share of repeated words, which are encoded only once.
BATCH_BYTES = 4 << 20

_MAX_TOKENIZER_BYTES = 64 << 20
_IDS_WITH_OFFSETS_SCHEMA = (
    "struct<ids: array<int>, offsets: array<struct<start: int, end: int>>>"
)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, offsets: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without extra tokens, truncation or padding.

    Null or empty text yields no ids. A special token spelled out in the text is encoded as that
    token. Rows are encoded independently, so duplicate rows and null ids need no special handling,
    and time and memory are linear in text length. Other columns pass through, but an existing
    ``ids`` column is overwritten. Empty input yields empty output.

    If ``offsets`` is true, also add an ``offsets`` column with each token's ``start`` and ``end``
    in the text, which can be used to mask spans such as secrets.
    """
    if not offsets:
        return compute_once(
            docs, "ids", map_texts("text", codec.encode, "array<int>", BATCH_BYTES)
        )

    def encode_with_offsets(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.offsets(texts, ids)], ["ids", "offsets"]
        )

    encoded_df = compute_once(
        docs,
        "ids",
        map_texts("text", encode_with_offsets, _IDS_WITH_OFFSETS_SCHEMA, BATCH_BYTES),
    )
    return encoded_df.withColumns(
        {"ids": col("ids.ids"), "offsets": col("ids.offsets")}
    )


def decode_documents(
    docs: DataFrame, codec: BytePairCodec, special: bool = True
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens if ``special`` is true.

    Null ids, unknown ids and null lists decode to the empty string. Invalid UTF-8, such as from ids
    truncated mid-character, becomes replacement characters. Other columns pass through, but an
    existing ``decoded`` column is overwritten.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids, special)

    return docs.withColumn("decoded", decode("ids"))


def map_round_trip(
    codec: BytePairCodec,
    summarize: Callable[[pa.ListArray, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Encode and decode ``text`` in one UDF, then apply ``summarize`` to the ids and decoded text.

    Rows are handled as in ``encode_documents``. Chaining that with ``decode_documents`` needs two
    Python workers per task and sends every id to the JVM and back; this returns only the summary.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return summarize(ids, codec.decode(ids))

    return map_texts("text", round_trip, result_type, BATCH_BYTES)


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver; its lookup tables are serialized with the tasks.
    """
    if not (tokenizer_file or "TOKENIZER_DIR" in os.environ):
        raise ValueError("Name a tokenizer_file, or set TOKENIZER_DIR")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return path.read_text(encoding="utf-8")


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays, built from a ``Vocabulary`` or ``tokenizers`` JSON.

    With ``special_as_text``, special tokens spelled out in a text are encoded as ordinary words,
    so a document cannot inject a control token such as the end-of-document marker.
    """

    def __init__(
        self, vocabulary: Vocabulary | str, special_as_text: bool = False
    ) -> None:
        if isinstance(vocabulary, str):
            vocabulary = Vocabulary.of_json(vocabulary)
        excluded_ids = vocabulary.special if special_as_text else ()
        self._added = {
            token: n for token, n in vocabulary.added.items() if n not in excluded_ids
        }
        self._special_ids = sorted(vocabulary.special)
        self.merges = MergeTable(vocabulary.ids, vocabulary.pairs)
        encoding_rules = (vocabulary.ids, vocabulary.pairs, self._added)
        self._identity = hashlib.sha256(pickle.dumps(encoding_rules)).digest()
        # Append one empty entry as the fallback for all unknown ids.
        token_bytes = [
            vocabulary.spellings.get(n, b"")
            for n in range(max(vocabulary.spellings) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._widths = np.array(list(map(len, token_bytes)), np.int32)
        self._widths[list(self._added.values())] = list(map(len, self._added))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, text_bounds = _to_byte_buffer(texts)
        added_spans = self._added_spans(data, text_bounds)
        is_start = find_word_starts(data, np.append(text_bounds, added_spans))
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        word_starts = np.flatnonzero(is_start)
        words = _from_byte_buffer(data, word_starts).dictionary_encode()
        packed_ids, word_bounds = _to_byte_buffer(self._packed_ids(words))
        id_bounds = word_bounds[np.searchsorted(word_starts, text_bounds)] // 4
        return pa.ListArray.from_arrays(id_bounds, packed_ids.view(np.int32))

    def offsets(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Return each token's start and end in code points, given ``ids`` from ``encode(texts)``.

        If a multi-byte character is split across tokens, each token's span includes that character.
        """
        (data, text_bounds), counts = (
            _to_byte_buffer(texts),
            ids.value_lengths().to_numpy(),
        )
        widths = self._widths[ids.flatten().to_numpy()]
        byte_ends = np.cumsum(widths)
        char_offsets = np.append(0, np.cumsum(data & 0xC0 != 0x80))
        spans = np.array(
            [char_offsets[byte_ends - widths + 1] - 1, char_offsets[byte_ends]]
        )
        spans -= np.repeat(char_offsets[text_bounds[:-1]], counts)
        span_structs = pa.StructArray.from_arrays(
            list(spans.astype(np.int32)), ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), span_structs)

    def decode(self, ids: pa.ListArray, special: bool = True) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens if ``special`` is true."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        is_valid = (flat_ids >= 0) & (flat_ids < unknown_id)
        if not special:
            is_valid &= ~np.isin(flat_ids, self._special_ids)
        data, token_bounds = _to_byte_buffer(
            self._spellings.take(np.where(is_valid, flat_ids, unknown_id))
        )
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = as_bytes(
            _from_byte_buffer(data, token_bounds[np.append(0, np.cumsum(counts))])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _added_spans(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        longest_first = sorted(self._added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_ranges = pairwise(text_bounds.tolist()) if longest_first else ()
        spans = [
            match.span()
            for bounds in text_ranges
            for match in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _packed_ids(self, words: pa.DictionaryArray) -> pa.Array:
        """Return each word's ids packed as bytes, which Arrow gathers much faster than lists."""
        cache = _worker_memo(self._identity)
        keys = build_cache_keys(*_to_byte_buffer(words.dictionary))
        is_cached, cached_ids, cached_bounds = cache.recall(keys)
        new_ids, new_bounds = self._encode_words(words.dictionary.filter(~is_cached))
        cache.remember(keys[~is_cached], new_ids, new_bounds)

        bounds = np.append(cached_bounds, cached_bounds[-1] + new_bounds[1:])
        positions = (
            np.where(
                is_cached, np.cumsum(is_cached), is_cached.sum() + np.cumsum(~is_cached)
            )
            - 1
        )
        return (
            _from_byte_buffer(np.append(cached_ids, new_ids), 4 * bounds)
            .take(positions)
            .take(words.indices)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, returning their concatenated ids and the boundary offsets."""
        data, bounds = _to_byte_buffer(words)
        tokens = self.merges.encode(data, bounds)
        is_added = pc.is_in(words, pa.array(self._added, pa.large_binary()))
        for word_idx in np.flatnonzero(is_added):
            tokens[bounds[word_idx] : bounds[word_idx + 1]] = NO_TOKEN
            tokens[bounds[word_idx]] = self._added[words[word_idx].as_py()]
        token_starts = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[token_starts].astype(np.int32), np.searchsorted(
            token_starts, bounds
        )


def _worker_memo(tokenizer_hash: bytes) -> WordCache:
    """Return this worker's word cache for the given tokenizer, shared across tasks.

    This module is serialized with each task, so the cache is stored on the thread, which outlives
    individual tasks.
    """
    caches = vars(threading.current_thread()).setdefault("word_memos", {})
    if tokenizer_hash not in caches:
        caches.clear()
        caches[tokenizer_hash] = WordCache()
    return caches[tokenizer_hash]


def _to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and its boundary offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
