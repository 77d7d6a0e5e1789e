"""Hashing of word shingles (n-grams of consecutive words)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

HASH_SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each space-joined shingle of ``shingle_words`` words, duplicates included.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words yields
    one shingle containing all of them, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8")
