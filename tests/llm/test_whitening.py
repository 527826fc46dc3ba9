"""Test the factorisation against its definition and exact arithmetic, and whitening against NumPy."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows, query_duckdb
from tests.llm.made_up import (
    preserves_clashing_columns,
    with_clashing_columns,
    write_corpus,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs_sql, model_jobs
from tillworth.llm.eigen import eigenpairs, pivoted_cholesky
from tillworth.llm.tables import EMBEDDINGS
from tillworth.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    with_whitened,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1e300, 0.0, 0.0],
]


def _embeddings(spark, vectors):
    return literal_table(spark, enumerate(vectors), EMBEDDINGS.schema).repartition(3)


@settings(deadline=None)
@given(st.integers(1, 12), st.integers(0, 14), st.integers(0, 10**6))
def test_cholesky_factor_is_triangular_and_eigenpairs_reconstruct_matrix(
    size, n_rows, seed
):
    rows = np.random.default_rng(seed).integers(-2, 3, (n_rows, size)).astype(float)
    scatter = rows.T @ rows
    rank = np.linalg.matrix_rank(rows.T @ rows)
    order, factor = pivoted_cholesky(scatter, size)
    assert (
        factor.shape == (size, rank)
        and not np.triu(factor, 1).any()
        and (np.diff(factor.diagonal()) < 1e-9).all()
    )
    assert factor @ factor.T == pytest.approx(scatter[np.ix_(order, order)], abs=1e-9)
    eigenvalues, eigenvectors = eigenpairs(scatter, size)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:rank])
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert eigenvectors * eigenvalues @ eigenvectors.T == pytest.approx(
        scatter, abs=1e-9
    )


def test_tiny_eigenvalues_have_high_relative_accuracy():
    rows = np.random.default_rng(1).normal(size=(40, 6)) * [
        1e-9,
        1,
        1e6,
        1e-15,
        1e3,
        1e-4,
    ]
    scatter = rows.T @ rows

    def count_below(threshold):
        """Count eigenvalues below the threshold as negative pivots in exact arithmetic (Sylvester's law of inertia)."""
        shifted = np.vectorize(Fraction)(scatter) - np.diag([Fraction(threshold)] * 6)
        for k in range(5):
            shifted[k + 1 :] -= np.outer(
                shifted[k + 1 :, k] / shifted[k, k], shifted[k]
            )
        return sum(shifted.diagonal() < 0)

    ascending_eigenvalues = eigenpairs(scatter, 6)[0][::-1]
    brackets = [
        (count_below(value * (1 - 1e-13)), count_below(value * (1 + 1e-13)))
        for value in ascending_eigenvalues
    ]
    assert brackets == [(n, n + 1) for n in range(6)]


def test_whitens_vectors_with_large_offset_and_returns_null_for_invalid_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    points = np.rint(rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * 50)[
        [*range(300), 0, 0]
    ]
    df = with_clashing_columns(
        _embeddings(spark, [*(points + 1e14).tolist(), *INVALID_VECTORS])
    )
    save_whitening(spark, path := str(tmp_path / "model.json"), fit_whitening(df))
    model = load_whitening(spark, path)
    rows = sorted(with_whitened(df, model).collect())
    assert preserves_clashing_columns(rows, but="whitened")
    assert [row.whitened for row in rows[302:]] == [None] * len(INVALID_VECTORS)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, ::-1
    ]
    actual = np.array([row.whitened for row in rows[:302]])
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    assert model.n == 302 and model.explained == pytest.approx(
        eigenvalues[::-1] / eigenvalues.sum()
    )
    assert identity_error(df, model) < 1e-12
    assert identity_error(
        _embeddings(spark, (2 * points + 1e14).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        ([[], []], []),
        ([[0.1, 0.7]] * 7, []),
        ([[0.1, 0.0, 0.0], [0.1, 3.0, 4.0], [0.1, 6.0, 8.0]], [50 / 3]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
    ],
    ids=["no rows", "no dimensions", "one point", "a line", "equal variances"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, variances):
    df = _embeddings(spark, vectors)
    save_whitening(spark, path := str(tmp_path / "model.json"), fit_whitening(df))
    model = load_whitening(spark, path)
    assert (
        model.variances.tolist() == pytest.approx(variances)
        and identity_error(df, model) < 1e-12
    )
    assert [len(row.whitened) for row in with_whitened(df, model).collect()] == [
        len(variances)
    ] * len(vectors)


def test_report_matches_numpy_components_and_sql_deviations(spark, corpus):
    report = model_jobs.whitening_report(spark, corpus)
    assert_matches_sql(
        report.select("vec_id", "n", "deviation").distinct(),
        corpus,
        jobs_sql.GRID_DEVIATIONS,
    )
    vectors = [
        vector
        for (vector,) in query_duckdb(
            corpus, "SELECT embedding FROM embeddings ORDER BY vec_id"
        ).fetchall()
    ]
    points = np.floor(64 * np.array(vectors))
    unique_points = np.unique(points, axis=0)
    eigenvalues, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (
        (points - unique_points.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :16]
    rows = report.toPandas().sort_values(["vec_id", "component"])
    actual = rows.whitened.to_numpy().reshape(-1, 16)
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    assert rows.explained[:16].tolist() == pytest.approx(
        eigenvalues[:16] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        rows.component[:16].tolist() == list(range(1, 17))
        and rows.identity_error.max() < 1e-12
    )


def test_report_fits_distinct_grid_points_and_excludes_invalid_vectors(spark, tmp_path):
    vectors = [
        [0.0, 0.0, 0.0],
        [0.001, 0.0, 0.01],
        [0.0, 0.0, 0.0],
        [3 / 64, 4 / 64, 0.0],
        *INVALID_VECTORS,
    ]
    report = model_jobs.whitening_report(
        spark, write_corpus(spark, tmp_path, embeddings=list(enumerate(vectors)))
    )
    assert_rows(
        report, [(n, 1, 2, 25, 1.0 if n == 3 else -1.0, 1.0, 0.0) for n in range(4)]
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    report = model_jobs.whitening_report(
        spark, write_corpus(spark, tmp_path, embeddings=[(1, [1e17]), (2, [-1e17])])
    )
    assert_rows(
        report.select("vec_id", "deviation", "whitened"),
        [(1, None, 1.0), (2, None, -1.0)],
    )
