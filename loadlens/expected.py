"""Naive DuckDB SQL reference implementations, used to compute each job's expected test result.

A job's query is the ``.sql`` file of the same name in the job's package. It reads the input
tables as views and may use the common table expressions (CTEs) in ``plans/terms.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_expected_sql(job: Callable) -> bool:
    """Return whether the job has a reference query that defines its exact result."""
    return _get_sql_path(job).is_file()


def load_expected_sql(job: Callable) -> str:
    """Load the job's reference query, including the shared CTEs."""
    return with_shared_ctes(_get_sql_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    ctes = (resources.files("loadlens.plans") / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"


def _get_sql_path(job: Callable) -> Traversable:
    return resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
