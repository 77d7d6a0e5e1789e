"""Word and line statistics used by the text quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from loadlens.llm.texts import TokenBatch, map_texts

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_other_chars": "ASCII characters in words that are no letters",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters with no more punctuation than prose puts around one",
    "n_capital_words": "words all in capitals",
    "n_loud_words": "words that end in several marks or symbols",
    "n_stop_words": "function words",
    "n_top_word": "occurrences of the most frequent word",
}

# Common function words of English, French, German and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec dans de des du en est et la le les ne par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
""".split()

_PLAIN_WORD = r"""^[("'“‘«¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*[.,;:!?]?[)"'”’»]?[.,;:]?$"""
_REPEAT_NGRAM_SIZE = 3


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of ``STATISTICS``, all 0 for null or blank text. Lines are split on LF."""
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    return map_texts(text, _compute_statistics, f"struct<{fields}>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenBatch(pc.ascii_split_whitespace(texts))
    lines = TokenBatch(pc.split_pattern(texts, "\n"))
    vocab, n_texts = words.vocabulary, len(texts)

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(vocab, pattern))

    text_word_ids = _factorize_pairs(words.owner, words.ids)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        top_word_counts, words.owner, np.bincount(text_word_ids)[text_word_ids]
    )
    _, unique_line_idx = np.unique(
        _factorize_pairs(lines.owner, lines.ids), return_index=True
    )
    normalized_vocab = pc.utf8_lower(pc.ascii_rtrim(vocab, ".,"))
    stats = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocab)),
        "n_symbols": words.total(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_dup_lines": lines.counts
        - np.bincount(lines.owner[unique_line_idx], minlength=n_texts),
        "n_repeat_words": np.bincount(
            words.owner[_repeated_ngram_mask(words, text_word_ids)], minlength=n_texts
        ),
        "n_lines": lines.counts,
        "n_ended_lines": lines.total(
            pc.match_substring_regex(lines.vocabulary, r'[.!?"”。]\s*$')
        ),
        "n_other_chars": words.total(pc.count_substring_regex(vocab, r"[!-@\[-`{-~]")),
        "n_letter_words": count_matching_words(r"\pL"),
        "n_plain_words": count_matching_words(_PLAIN_WORD),
        "n_capital_words": words.total(pc.utf8_is_upper(vocab)),
        "n_loud_words": count_matching_words(r"[!?#*$%&|<>~=]{2}$"),
        "n_stop_words": words.total(pc.is_in(normalized_vocab, pa.array(STOP_WORDS))),
        "n_top_word": top_word_counts,
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTICS], list(STATISTICS)
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct ``(first, second)`` pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_ngram_mask(words: TokenBatch, text_word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    end_offset = _REPEAT_NGRAM_SIZE - 1
    starts = np.flatnonzero(words.owner[:-end_offset] == words.owner[end_offset:])
    ngram_ids = text_word_ids[starts]
    for offset in range(1, _REPEAT_NGRAM_SIZE):
        ngram_ids = _factorize_pairs(ngram_ids, words.ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return mask
