"""Built-in array expressions that stay cheap on the long arrays of very long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, such as running sums or maxima.

    The reach doubles in each pass, so this takes n log n steps. Appending in a fold takes n².
    """

    def widen(partial: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            partial,
            lambda value, at: when(at < reach, value).otherwise(
                combine(get(partial, at - reach), value)
            ),
        )

    def passes(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return bind_once(values, lambda array: aggregate(passes(array), array, widen))


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """A long literal array of numbers or words, made with one call to the JVM."""
    listed = " ".join(map(str, values))
    return (split(lit(listed), " ") if listed else F.array()).cast(
        f"array<{element_type}>"
    )
