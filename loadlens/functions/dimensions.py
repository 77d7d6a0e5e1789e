"""Column expressions to look up, normalize and format the dimensions of a metric series.

Samples have an unordered ``dimensions`` map. ``dims`` is its canonical form: an array of key-value
pairs sorted by name, which can be compared, sorted and used as a join key. Throughout this module,
a null map is treated as empty and a null value as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_values,
    replace,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)

DIMS_TYPE = "array<struct<key:string,value:string>>"


def get_dimension(name: str) -> Column:
    """Return the value of the named dimension, or null if the series does not have it."""
    dimensions = col("dimensions")
    return coalesce(dimensions[name], when(map_contains_key(dimensions, name), ""))


def get_first_dimension() -> Column:
    """Return the first dimension's value; faster than a key lookup when there is only one."""
    return coalesce(get(map_values("dimensions"), 0), lit(""))


def has_only_dimensions(*names: str) -> Column:
    """Return whether a series has exactly these dimensions, all with the same value."""
    first_name, *other_names = names
    condition = (size("dimensions") == len(names)) & map_contains_key(
        "dimensions", first_name
    )
    for name in other_names:
        condition &= get_dimension(name) == get_dimension(first_name)
    return condition


def sorted_dims(dimensions: Column) -> Column:
    """Convert a dimension map to its canonical form, a sorted array of key-value pairs."""
    filled = transform_values(dimensions, lambda _, value: coalesce(value, lit("")))
    # Higher-order functions are slow, so only use the filled map if a value is '' or null.
    has_no_blanks = ~array_contains(map_values(dimensions), "")
    pairs = map_entries(when(has_no_blanks, dimensions).otherwise(filled))
    return coalesce(sort_array(pairs), array().cast(DIMS_TYPE))


def contains_dims(dims: Column, required_dims: Column) -> Column:
    """Return whether ``dims`` contains every pair in ``required_dims``."""
    return size(array_except(required_dims, dims)) == 0


def dims_label(dims: Column | str) -> Column:
    """Format ``dims`` as ``a=1;b=2`` for display. Nothing is escaped, so labels can collide."""
    return array_join(
        transform(dims, lambda pair: concat_ws("=", pair.key, pair.value)), ";"
    )


def dims_key(dims: Column | str) -> Column:
    """Build a unique key for ``dims``: its label with backslash, ``;`` and ``=`` escaped."""
    pairs = transform(
        dims, lambda pair: concat_ws("=", _escape(pair.key), _escape(pair.value))
    )
    return array_join(pairs, ";")


def dims_level(dims: Column) -> Column:
    """Return the aggregation level as comma-separated dimension names.

    A metric is often reported at several levels.
    """
    return array_join(dims["key"], ",")


def _escape(text: Column) -> Column:
    for character in ("\\", ";", "="):
        text = replace(text, lit(character), lit("\\" + character))
    return text
