"""Tests that compare scaling curves with a reference orthogonal least-squares solver."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from loadlens import jobs
from loadlens.operators.least_squares import fit_nonnegative_least_squares
from tests.comparing import query_rows

POINTS_SQL = """
    SELECT run_id, node_type, data_size, throughput / shards AS ops,
           task_count::DOUBLE * thread_count * client_count * request_depth / shards AS load
    FROM measured_run WHERE least(shards, task_count, thread_count, client_count, request_depth) > 0
"""


def best_fit(design_matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by taking the best feasible OLS fit over all column subsets."""
    fits = [np.zeros(3)]
    scale = np.linalg.norm(design_matrix, axis=0)
    for subset in (
        list(indices) for size in (1, 2, 3) for indices in combinations(range(3), size)
    ):
        fits.append(np.zeros(3))
        fits[-1][subset] = (
            np.linalg.lstsq((design_matrix / scale)[:, subset], target)[0]
            / scale[subset]
        )
    feasible_fits = (fit for fit in fits if (fit >= 0).all())
    return min(
        feasible_fits, key=lambda fit: np.linalg.norm(design_matrix @ fit - target)
    )


def test_fits_are_optimal_including_underdetermined_and_ill_conditioned_groups(
    spread_out,
):
    rng = np.random.default_rng(0)
    loads = [
        [5.0],
        [5.0, 5.0],
        [1.0, 9.0],
        [1e3, 1e3 + 1, 1e3 + 2],
        [1e-2, 1.0, 1e6, 1e9],
    ]
    loads += [rng.uniform(0.1, 300, size).tolist() for size in range(3, 40)]
    rows = [
        (n, load, rng.uniform(1, 1e5))
        for n, group_loads in enumerate(loads)
        for load in group_loads
    ]
    df = spread_out.createDataFrame(rows, "peers int, n double, x double")
    terms = [expr("x / n"), col("x"), expr("x * n")]
    for group_id, coefficients in fit_nonnegative_least_squares(
        df, ["peers"], terms, lit(1.0)
    ).collect():
        matrix = np.array(
            [[x / n, x, x * n] for group, n, x in rows if group == group_id]
        )
        assert min(coefficients) >= 0
        assert matrix @ coefficients == pytest.approx(
            matrix @ best_fit(matrix, np.ones(len(matrix)))
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_scaling_curve_matches_per_group_reference_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    expected = {}
    for row in query_rows(data_dir, POINTS_SQL):
        groups[row["node_type"], row["data_size"]].append(
            (row["run_id"], row["load"], row["ops"])
        )
    for points in groups.values():
        run_ids, n, x = map(np.array, zip(*points))
        a, b, c = best_fit(np.column_stack([x / n, x, x * n]), np.ones(len(n)))
        min_time_per_op = b + 2 * np.sqrt(a * c)
        peak_ops = (
            1 / min_time_per_op
            if len(set(n)) >= 3 and 10 * x.max() * min_time_per_op >= 1
            else None
        )
        for run_id, *values in zip(run_ids, n, x, 1 / (a / n + b + c * n)):
            expected[run_id] = pytest.approx((*values, peak_ops))
    actual = jobs.scaling_curve(spark, data_dir).collect()
    assert actual and {row.run_id: row[3:] for row in actual} == expected


def test_scaling_curve_is_empty_without_runs(spark, make_data):
    assert jobs.scaling_curve(spark, make_data()).collect() == []
