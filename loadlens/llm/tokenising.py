"""Encode text with any ``tokenizers`` file, using the fastest backend that gives identical ids."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import pyarrow as pa
from tokenizers import Tokenizer

from loadlens.llm.bpe import BytePairCodec
from loadlens.llm.vocabulary import UnsupportedTokenizerError

ID_BYTES = 4


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with the tokenizer in a JSON ``definition``, without adding special tokens.

    Plain byte-level BPE uses the vectorized ``bpe`` encoder. Other tokenizers fall back to encoding
    one text at a time.
    """

    def __init__(self, definition: str) -> None:
        try:
            self._coder = BytePairCodec(definition)
        except UnsupportedTokenizerError:
            self._coder = Tokenizer.from_str(definition)
            self._coder.no_truncation()
            self._coder.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        if isinstance(self._coder, BytePairCodec):
            return [
                ids.values.to_numpy().tobytes() for ids in self._coder.encode(texts)
            ]
        # Avoid the batch methods, which would start one thread per CPU core in every task.
        encodings = (
            self._coder.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return [pack_token_ids(encoding.ids) for encoding in encodings]
