"""Column expressions for parsing and normalizing log messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

# Progress line that a load task logs every few seconds. Captures commands per second and latency.
PROGRESS_LINE_PATTERN = (
    r"\Aprogress rate=(\d{1,15}) latency_us=(\d{1,15}) elapsed_s=\d{1,15}[\r\n]*+\z"
)

_TOKEN_WITH_DIGIT = r"(?<![A-Za-z0-9.-])[A-Za-z.-]*+[0-9][A-Za-z0-9.-]*+"
_REPEATED_WORD = r"(?<!\S)(\S++)(?: \1(?!\S))++"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_line(message: Column) -> Column:
    """Return the text before the first line feed or carriage return."""
    return substring_index(substring_index(message, "\n", 1), "\r", 1)


def normalize_message(message: Column) -> Column:
    """Trim surrounding whitespace and collapse consecutive duplicate words."""
    return regexp_replace(trim(message, lit(" \t\r\n")), _REPEATED_WORD, "$1")


def mask_numbers(text: Column) -> Column:
    """Replace every token that contains a digit, such as counts, ids and hosts, with ``#``."""
    return regexp_replace(text, _TOKEN_WITH_DIGIT, "#")


def parse_json_object(
    message: Column, **field_parsers: Callable[[Column], Column]
) -> Column:
    """Parse the named fields into a struct; null unless ``message`` is exactly one JSON object.

    Each keyword maps a field name to its parser: ``json_string``, ``parse_json_number`` or
    ``parse_json_count``.

    Spark's parser returns partial results for a truncated object and ignores trailing text after
    a complete one. To detect both, the message is parsed as the first of two array elements. The
    second is a sentinel holding the message's checksum, and is only parsed at that index if the
    message is properly terminated.
    """
    checksum = F.hex(xxhash64(message))
    wrapped = concat(lit("["), message, lit(',{"_end":"'), checksum, lit('"}]'))
    ddl = ", ".join(f"`{name}`: variant" for name in field_parsers)
    parsed = from_json(
        wrapped, f"array<struct<{ddl}, _end: string>>", _STRICT_JSON_OPTIONS
    )

    def extract_if_complete(objects: Column) -> Column:
        values = (
            parse(get(objects, 0)[name]).alias(name)
            for name, parse in field_parsers.items()
        )
        return when(get(objects, 1)["_end"] == checksum, struct(*values))

    return get(transform(array(parsed), extract_if_complete), 0)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON object."""
    return text.rlike(r"\A\s*\{") & parse_json_object(text, _any=isnull).isNotNull()


def json_string(field: Column) -> Column:
    """Parse a JSON string field, decoding escapes; null for any other JSON type."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def parse_json_number(field: Column) -> Column:
    """Parse a JSON number field as a double; null for any other JSON type."""
    is_number = schema_of_variant(field).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return when(is_number, field.try_cast("double"))


def parse_json_count(field: Column) -> Column:
    """Parse a JSON field as a long; null unless it is a non-negative integer of 1 to 15 digits."""
    number = field.try_cast("long")
    return when(
        (schema_of_variant(field) == "BIGINT") & number.between(0, 10**15 - 1), number
    )
