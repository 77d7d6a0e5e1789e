"""Find and redact credentials in texts, using built-in Spark functions only.

Regexes match well-known credential formats. Any other long token is flagged if it is more likely
under a Markov model of random strings than under one of ordinary identifiers. Everything is a
single per-row expression, so there is no shuffle, and duplicate rows, other columns and empty
tables need no special handling.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from loadlens.llm.arrays import bind_once, running
from loadlens.llm.markov import RandomnessModel
from loadlens.llm.texts import sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose capture ``group`` holds a secret of at least ``min_length`` characters.

    The group must end where the full match ends.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_CANDIDATE_PATTERN = SecretPattern(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
)

_BYTES_PER_CODE_POINT = 4


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    min_log_ratio: float = 0.4,
    whole_matches: bool = False,
) -> Column:
    """Return an array of (``start``, ``end``, ``kind``) spans, sorted by start then pattern order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Matches of one kind are
    leftmost and non-overlapping, but spans of different kinds may overlap. Spans of kind "random"
    are tokens of at least 16 characters that score at least ``min_log_ratio``. A null or empty text
    has no spans.

    By default a span covers only the secret, which is the part to redact. With ``whole_matches`` it
    covers the full regex match, so the span of an assignment starts at the keyword.
    """

    def find_all_spans(sanitized: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(sanitized, pattern, order, whole_matches=whole_matches)
            for order, pattern in enumerate(SECRET_PATTERNS)
        ]
        random_spans = _find_pattern_spans(
            sanitized,
            RANDOM_CANDIDATE_PATTERN,
            len(SECRET_PATTERNS),
            lambda token: model.score(token) >= min_log_ratio,
        )
        return sort_array(concat(*pattern_spans, random_spans))

    sorted_spans = bind_once(sanitize_text(text), find_all_spans)
    return transform(sorted_spans, lambda span: span.dropFields("order"))


def redact(text: Column | str, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each contiguous region covered by the sorted ``spans`` with one ``placeholder``.

    A text without spans, including a null text, is returned unchanged.
    """

    def replace_spans(secret_spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so seeking to an offset needs no scan from the start.
            byte_offset, byte_length = (
                n * _BYTES_PER_CODE_POINT for n in (start, end - start)
            )
            segment = substring(utf32_text, byte_offset + 1, byte_length)
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        gap_starts = array_prepend(running(secret_spans["end"], greatest), 0)
        gap_ends = array_append(secret_spans["start"], length(sanitize_text(text)))
        gaps = zip_with(gap_starts, gap_ends, slice_text)
        # Drop empty gaps to merge adjacent or overlapping spans, but always keep the first and last.
        segments = F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == size(secret_spans))
        )
        return array_join(segments, placeholder)

    def apply_redaction(secret_spans: Column) -> Column:
        redacted = bind_once(
            encode(sanitize_text(text), "UTF-32"),
            lambda utf32: replace_spans(secret_spans, utf32),
        )
        return coalesce(when(size(secret_spans) > 0, redacted), text)

    return bind_once(spans, apply_redaction)


def _find_pattern_spans(
    text: Column,
    pattern: SecretPattern,
    order: int,
    predicate: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Return one pattern's secret spans, with offsets from cumulative match and gap lengths."""

    def build_span(end: Column, secret: Column) -> Column:
        span = struct(
            (end - length(secret)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(pattern.kind).alias("kind"),
        )
        return when(secret.isNotNull(), span)

    def nullify_invalid(secret: Column) -> Column:
        long_enough = length(secret) >= pattern.min_length
        return when(
            long_enough if predicate is None else long_enough & predicate(secret),
            secret,
        )

    def locate_secrets(secrets: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern.regex), 0)
        gaps = F.slice(split(text, pattern.regex), 1, size(secrets))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        valid_matches = zip_with(
            secrets, matches, lambda secret, match: when(secret.isNotNull(), match)
        )
        spans = array_compact(
            zip_with(ends, valid_matches if whole_matches else secrets, build_span)
        )
        return when(exists(secrets, isnotnull), spans).otherwise(array())

    candidates = regexp_extract_all(text, lit(pattern.regex), pattern.group)
    return bind_once(transform(candidates, nullify_invalid), locate_secrets)
