"""Vectorised pre-tokenization for byte-level BPE: find word boundaries in a batch of texts.

A word is an English contraction; a run of letters, numbers or other symbols with its leading
space; or a run of whitespace, excluding the character that precedes the next word.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a contraction after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}


def find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word starts for each byte offset in UTF-8 ``data``, including the end.

    ``text_offsets`` are the byte offsets where the individual texts begin and end.
    """
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
    is_start = is_boundary.copy()
    is_start[1:-1] |= class_changes

    last_space = np.flatnonzero(class_changes & (classes[:-1] == _SPACE))
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _EXAMPLES.items()
        if len(split(example + character)) == 1
    )
    return next(matches, _OTHER)


_ASCII_CHAR_CLASSES = bytes(
    _classify_char(chr(byte)) if byte < 0x80 else _OTHER for byte in range(256)
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii_idx]
    code_points = np.frombuffer(
        encoded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    unique_classes = np.array(
        [_classify_char(chr(point)) for point in unique_points.tolist()], np.uint8
    )
    classes[non_ascii_idx] = unique_classes[inverse][np.cumsum(encoded >= 0xC0) - 1]
    return classes
