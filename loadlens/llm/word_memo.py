"""A fixed-size, direct-mapped cache from words to token ids, with vectorised lookups.

Keys contain the whole word, so there are no false hits. Each word hashes to one slot and evicts
any previous entry. Frequent words tend to stay cached, and no clearing or rehashing is needed.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_WORD_BYTES = 15
MAX_IDS_PER_WORD = 7

_KEY_BYTES = MAX_WORD_BYTES + 1
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Bitmasks, indexed by word length, that select the word's bytes within a key.
_MASKS = (255 * np.tri(_KEY_BYTES, k=-1, dtype=np.uint8)).view(np.uint64)


class WordCache:
    """A cache of ``2 ** bits`` 48-byte slots. Words over the byte or id limit are not cached."""

    def __init__(self, bits: int = 20) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((1 << bits, 2), np.uint64)
        # Each entry holds the word's token count followed by its token ids.
        self._entries = np.zeros((1 << bits, 1 + MAX_IDS_PER_WORD), np.int32)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``build_cache_keys`` keys; return a hit mask, the hits' flat ids and offsets."""
        slots = self._slots(keys)
        stored_keys = self._keys.take(slots, axis=0)
        is_hit = (
            (stored_keys[:, 0] == keys[:, 0])
            & (stored_keys[:, 1] == keys[:, 1])
            & (keys[:, 1] != 0)
        )
        entries = self._entries.take(slots[is_hit], axis=0)
        ids = entries[:, 1:][np.arange(MAX_IDS_PER_WORD) < entries[:, :1]]
        return is_hit, ids, np.append(0, np.cumsum(entries[:, 0]))

    def remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache token ids under ``keys``. ``ids`` and ``offsets`` use the format of ``recall``."""
        counts = np.diff(offsets)
        cacheable = np.flatnonzero((keys[:, 1] != 0) & (counts <= MAX_IDS_PER_WORD))
        slots, first_idx = np.unique(self._slots(keys[cacheable]), return_index=True)
        word_idx = cacheable[first_idx]
        id_rows = sliding_window_view(
            np.pad(ids, (0, MAX_IDS_PER_WORD)), MAX_IDS_PER_WORD
        )[offsets[word_idx]]
        self._keys[slots] = keys[word_idx]
        self._entries[slots] = np.column_stack([counts[word_idx], id_rows])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1]
        return (
            (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIERS[0] >> self._shift
        ).astype(np.intp)


def build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word's bytes and length into two uint64s; both are 0 if the word is too long."""
    lengths = np.diff(offsets)
    lengths[lengths > MAX_WORD_BYTES] = 0
    windows = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
        offsets[:-1]
    ]
    keys = windows.view(np.uint64) & _MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
