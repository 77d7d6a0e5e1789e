"""Vector operations on short arrays of doubles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import sqrt


def l2_norm(components: Iterable[Column]) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(sum(component * component for component in components))


def distance(left: Column, right: Column, size: int) -> Column:
    """Compute the Euclidean distance between two arrays of length ``size``."""
    return l2_norm(left[i] - right[i] for i in range(size))
