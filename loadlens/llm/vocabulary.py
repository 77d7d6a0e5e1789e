"""Byte-level BPE vocabularies loaded from a ``tokenizers`` file or a ``tiktoken`` ranks file."""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

# A tokenizers file maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CHAR_TO_BYTE = {
    **{chr(byte): byte for byte in range(256) if byte not in _NON_PRINTABLE_BYTES},
    **{chr(0x100 + offset): byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)},
}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer is not plain byte-level BPE."""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ids`` and merge ``pairs`` ordered by rank.

    ``added`` tokens are matched before pre-tokenization, and ``special`` holds the ids of those
    that are control tokens rather than text. ``spellings`` maps each id to its decoded bytes.
    """

    ids: Mapping[bytes, int]
    pairs: Sequence[tuple[bytes, bytes]]
    added: Mapping[bytes, int]
    special: frozenset[int]
    spellings: Mapping[int, bytes]

    @classmethod
    def of_json(cls, tokenizer_json: str) -> Vocabulary:
        """Parse the contents of a ``tokenizers`` file, ignoring truncation and padding settings."""
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise UnsupportedTokenizerError(
                "only byte-level BPE without a normaliser is supported"
            )
        model = config["model"]
        added = config["added_tokens"]
        all_ids = model["vocab"] | {token["content"]: token["id"] for token in added}
        raw = {token: _token_to_bytes(token) for token in all_ids}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            ids={
                raw[token]: token_id
                for token, token_id in model["vocab"].items()
                if raw[token]
            },
            pairs=[
                (raw[left], raw[right])
                for left, right in pairs
                if raw[left] and raw[right]
            ],
            added={token["content"].encode(): token["id"] for token in added},
            special=frozenset(token["id"] for token in added if token["special"]),
            spellings={
                token_id: raw[token] or token.encode()
                for token, token_id in all_ids.items()
            },
        )

    @classmethod
    def of_ranks(
        cls, ranks_text: str, special_tokens: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Parse the contents of a ``tiktoken`` file and add the ``special_tokens`` that it omits.

        The format does not define pre-tokenization, so the file must be built for ``word_split``.
        """
        entries = (line.split() for line in ranks_text.splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in entries}
        pairs = [
            _find_last_merge(token, ids)
            for token in sorted(ids, key=ids.get)
            if len(token) > 1
        ]
        added = {
            token.encode(): token_id
            for token, token_id in (special_tokens or {}).items()
        }
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *added.items()]
        }
        return cls(ids, pairs, added, frozenset(added.values()), id_to_token)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config["added_tokens"]
    return (
        model.get("type", "BPE") == "BPE"
        and not any(
            model.get(option)
            for option in (*_UNSUPPORTED_MODEL_OPTIONS, "ignore_merges")
        )
        and not any(
            token.get(option)
            for token in added
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _token_to_bytes(token: str) -> bytes | None:
    """Return the token's bytes, or None if a character is unmapped (possible in special tokens)."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return None


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Return the pair that merges into ``token``, by applying the earlier merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = (left + right for left, right in pairwise(parts))
        rank, idx = min(
            (ranks.get(pair, math.inf), idx) for idx, pair in enumerate(candidates)
        )
        if rank > ranks[token]:
            raise UnsupportedTokenizerError(
                f"no merge of two earlier tokens makes {token!r}"
            )
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts[0], parts[1]
