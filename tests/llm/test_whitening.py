"""Test whitening against NumPy's eigensolver and exact integer arithmetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from loadlens.llm.moments import Moments
from loadlens.llm.rows import materialize_to_parquet
from loadlens.llm.spectrum import leading_eigenpairs
from loadlens.llm.tridiagonal import Tridiagonal
from loadlens.llm.whitening import WhiteningModel, fit_whitening
from tests.llm.corpus import get_executed_plan, with_clashing_columns

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": 10.0 ** -np.arange(11),
    "tied": [5, 5, 5, 2, 2, 1],
    "all_equal": [3] * 20,
    "nearly_tied": [1, 1 + 1e-9, 1 + 2e-13, 1 + 1e-15, 0.5],
    "singular": [4, 1, 0, 0, 0],
    "single": [7],
    "huge": [1e200, 3e199],
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_eigenvalues(eigenvalues, seed: int) -> np.ndarray:
    """Return a symmetric matrix with the given eigenvalues (diagonal if ``seed`` is 0)."""
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    return (
        eigenvectors * eigenvalues @ eigenvectors.T
        if seed
        else np.diag(np.array(eigenvalues, float))
    )


def make_embeddings_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df).withColumnsRenamed(
        {"row": "point", "key": "vector"}
    )


def assert_matches_numpy(
    actual_rows: list, input_rows: list[tuple], components: int
) -> None:
    points = {
        n: tuple(math.floor(64 * entry) + 10**6 for entry in vector)
        for n, vector in input_rows
    }
    distinct_points = np.array(sorted(set(points.values())))
    count = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    assert Counter((row.vec_id, row.component) for row in actual_rows) == Counter(
        (n, component) for n, _ in input_rows for component in range(1, components + 1)
    )
    for component in range(1, components + 1):
        component_rows = [row for row in actual_rows if row.component == component]
        scaled_deviations = (
            count * np.array([points[row.vec_id] for row in component_rows]) - sums
        )
        expected = (
            scaled_deviations
            / count
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row.whitened for row in component_rows])
        assert whitened == pytest.approx(
            expected * np.sign(whitened @ expected), abs=1e-8
        )
        assert [row.deviation for row in component_rows] == (
            scaled_deviations**2
        ).sum(axis=1).tolist()
        [(n, explained, error)] = {
            (row.n, row.explained, row.identity_error) for row in component_rows
        }
        assert (n, explained) == (
            count,
            pytest.approx(eigenvalues[-component] / eigenvalues.sum()),
        )
        assert error < 1e-10


@pytest.mark.parametrize("seed", range(5))
def test_count_above_counts_eigenvalues_greater_than_shift(seed):
    eigenvalues = np.arange(-6, 7)
    tridiagonal = Tridiagonal(make_matrix_with_eigenvalues(eigenvalues, seed))
    assert [tridiagonal.count_above(value - 0.5) for value in eigenvalues] == list(
        range(13, 0, -1)
    )
    assert Tridiagonal(np.array([[0.0, 1.0], [1.0, 0.0]])).count_above(0) == 1


@pytest.mark.parametrize("size", [1, 2, 63, 64, 65, 200])
def test_tridiagonal_multiply_and_solve_match_dense_matrix(size):
    matrix = make_matrix_with_eigenvalues(np.arange(size) - size // 2, seed=1)
    vector = np.cos(np.arange(size))
    tridiagonal = Tridiagonal(matrix)
    basis = tridiagonal.reflected_back(np.eye(size))
    similar_matrix = basis @ matrix @ basis.T
    assert np.abs(basis @ basis.T - np.eye(size)).max() < 1e-13
    assert tridiagonal.times(vector) == pytest.approx(
        similar_matrix @ vector, abs=1e-10
    )
    solution = np.linalg.solve(similar_matrix - 0.5 * np.eye(size), vector)
    assert tridiagonal.solve_shifted(0.5, vector, 1e-16) == pytest.approx(
        solution, abs=1e-10
    )


@pytest.mark.parametrize(
    "values",
    [1 / np.arange(1, 513), [9.0] * 10 + [1.0] * 200, [3.0, 2.0] + [0.0] * 300],
    ids=["decaying", "tied", "of_low_rank"],
)
def test_high_dimensional_eigenpairs_are_accurate_to_double_precision(values):
    matrix = make_matrix_with_eigenvalues(values, seed=2)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    assert eigenvalues == pytest.approx(
        [value for value in values[:32] if value], rel=1e-12
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-13
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_sorted_and_accurate_to_double_precision(name):
    expected = sorted((value for value in SPECTRA[name] if value), reverse=True)[:16]
    for seed in range(25):
        matrix = make_matrix_with_eigenvalues(SPECTRA[name], seed)
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
        assert eigenvalues == pytest.approx(expected, rel=0, abs=1e-13 * expected[0])
        assert (
            np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvectors))).max()
            < 1e-14
        )
        assert (
            np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            < 1e-13 * expected[0]
        )
        assert (np.diff(eigenvalues) <= 0).all()


def test_whitening_is_accurate_with_large_offset_and_detects_drift(spread_out):
    vectors = np.random.default_rng(0).normal(
        size=(400, 6)
    ) @ make_matrix_with_eigenvalues([9, 5, 3, 2, 1, 0.1], 1)
    df = make_embeddings_df(spread_out, list(enumerate((vectors + 1e9).tolist())))
    model = fit_whitening(df, components=4)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert model.variances == pytest.approx(expected[:4], rel=1e-6)

    whitened = np.array([row[0] for row in df.select(model.whiten()).collect()])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-10
    drifted_df = make_embeddings_df(
        spread_out, list(enumerate((2 * vectors + 1e9).tolist()))
    )
    assert model.identity_error(drifted_df) == pytest.approx(3)


def test_merging_stored_and_new_moments_matches_full_fit(spark):
    def compute_moments(points: np.ndarray) -> Moments:
        return Moments.of(
            spark.createDataFrame(zip(points.tolist()), "embedding array<long>")
        )

    def round_trip(moments: Moments) -> Moments:
        return Moments.from_frame(
            materialize_to_parquet(moments.to_frame(spark), "moments")
        )

    vectors = (
        np.random.default_rng(2).integers(-50, 50, (90, 4)) + np.arange(90)[:, None]
    )
    earlier, later, empty = (
        compute_moments(batch + 10**12) for batch in np.split(vectors, [23, 90])
    )
    assert (round_trip(earlier).covariance == earlier.covariance).all()
    merged = round_trip(empty) + round_trip(earlier) + later + empty
    assert (merged.count, merged.sums.tolist()) == (
        90,
        (vectors + 10**12).sum(axis=0).tolist(),
    )
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert WhiteningModel.of(merged).variances == pytest.approx(expected, rel=1e-12)
    with pytest.raises(ValueError, match="4 and 1 entries"):
        merged + Moments(1, np.zeros(1), np.zeros((1, 1)))


@pytest.mark.parametrize("components", [2, 4])
def test_reconstruction_error_equals_variance_of_dropped_components(spark, components):
    vectors = np.random.default_rng(3).normal(
        7, 1, (60, 4)
    ) @ make_matrix_with_eigenvalues([9, 5, 2, 1], 1)
    df = make_embeddings_df(spark, list(enumerate([*vectors.tolist(), None]))).coalesce(
        1
    )
    model = fit_whitening(df, components=components)
    restored_df = df.select(model.restore(model.whiten()))
    *restored, restored_null = (row[0] for row in restored_df.collect())
    reconstruction_error = ((np.array(restored) - vectors) ** 2).sum(axis=1).mean()
    assert reconstruction_error == pytest.approx(
        model.total_variance - model.variances.sum(), abs=1e-9
    )
    assert restored_null is None


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid_vectors = [[0.0, 1.0, 1.0], [0.0, 1.0, 1.0], [4.0, 1.0, 1.0], [4.0, 1.0, 1.0]]
    df = make_embeddings_df(
        spark, list(enumerate([*INVALID_VECTORS, *valid_vectors]))
    ).coalesce(1)
    model = fit_whitening(df)
    assert (model.count, model.explained.tolist()) == (4, [1.0])
    actual = [row[0] for row in df.select(model.whiten()).collect()]
    assert actual == [*[None] * len(INVALID_VECTORS), [-1.0], [-1.0], [1.0], [1.0]]
