"""Helpers for comparing job output with independently computed results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadlens.expected import load_expected_sql, with_shared_ctes


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir, statement: str) -> list[dict]:
    """Run a statement that may reference the shared CTEs and return its rows as dicts."""
    return run_sql(data_dir, with_shared_ctes(statement)).to_pylist()


def assert_matches_expected_sql(result_df: DataFrame, job, data_dir) -> None:
    """Assert that ``result_df`` has the same schema and rows as the job's reference SQL."""
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, load_expected_sql(job)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order. Floats use a tolerance, as summation order can vary."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema.equals(
        expected.schema
    ), f"{actual.schema}\n---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            equal = pc.less_equal(
                pc.abs(pc.subtract(left, right)),
                pc.add(pc.multiply(pc.abs(right), 1e-9), 1e-9),
            )
        else:
            equal = pc.equal(left, right)
        null_safe_equal = pc.coalesce(
            equal, pc.and_(left.is_null(), right.is_null())
        ).to_numpy()
        mismatches = np.flatnonzero(~null_safe_equal)[:3]
        assert not len(
            mismatches
        ), f"{name} differs:\n{actual.take(mismatches).to_pylist()}\n{expected.take(mismatches).to_pylist()}"


def _normalise_table(table: pa.Table) -> pa.Table:
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
