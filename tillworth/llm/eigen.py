"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari 1989).

The matrix is factored as ``L Lᵀ``. Rotating pairs of columns of ``L`` preserves that product, so once all
columns are orthogonal they are the eigenvectors, and their squared norms are the eigenvalues. Unlike methods based on
tridiagonalization, this computes small eigenvalues to high relative accuracy even when the dimensions have very
different scales (Demmel and Veselić 1992). That matters because whitening divides by them.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60


def eigenpairs(scatter: np.ndarray, max_rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues, descending, and unit eigenvectors as columns, largest-magnitude entry positive."""
    perm, factor = pivoted_cholesky(scatter, max_rank)
    rotated = orthogonalize_columns(factor)[np.argsort(perm)]
    eigenvalues = np.sum(rotated**2, axis=0)
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in rotated.T])
    descending = np.argsort(-eigenvalues, kind="stable")
    return (
        eigenvalues[descending],
        (rotated * signs / np.sqrt(eigenvalues))[:, descending],
    )


def pivoted_cholesky(
    matrix: np.ndarray, max_rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivot permutation and the lower-triangular factor of the permuted positive semidefinite matrix.

    Each step pivots on the largest residual variance. A dimension whose residual is within rounding error, relative to
    its initial variance, is treated as linearly dependent, so the factor's column count equals the numerical rank.
    """
    size = len(matrix)
    perm = np.arange(size)
    factor = np.zeros((size, min(size, max_rank)))
    residual = matrix.diagonal().copy()
    tolerance = 64 * size * _EPSILON * residual
    for rank in range(factor.shape[1]):
        candidate_variances = np.where(residual > tolerance, residual, 0)[perm[rank:]]
        if not candidate_variances.any():
            return perm, factor[:, :rank]
        swap = [rank, rank + candidate_variances.argmax()]
        perm[swap], factor[swap] = perm[swap[::-1]], factor[swap[::-1]]
        pivot, rest = perm[rank], perm[rank:]
        factor[rank:, rank] = (
            matrix[rest, pivot] - factor[rank:, :rank] @ factor[rank, :rank]
        ) / np.sqrt(residual[pivot])
        residual[rest] -= factor[rank:, rank] ** 2
    return perm, factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all columns are orthogonal, batching the disjoint pairs of each round-robin step."""
    n_columns = factor.shape[1]
    columns = np.pad(factor.T, ((0, n_columns % 2), (0, 0))).copy()
    indices = np.arange(len(columns))
    half = len(columns) // 2
    tolerance = 4 * _EPSILON * np.sqrt(len(factor))
    for _ in range(_MAX_SWEEPS):
        n_rotated = 0
        for _ in range(len(indices) - 1):
            n_rotated += _rotate(
                columns, indices[:half], indices[::-1][:half], tolerance
            )
            indices[1:] = np.roll(indices[1:], 1)
        if not n_rotated:
            return columns[:n_columns].T
    raise ArithmeticError(f"The columns are not orthogonal after {_MAX_SWEEPS} sweeps.")


def _rotate(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each column pair in place using the smaller rotation angle, and return the number rotated."""
    x, y = columns[left_idx], columns[right_idx]
    xx = np.vecdot(x, x)
    yy = np.vecdot(y, y)
    xy = np.vecdot(x, y)
    active = np.flatnonzero(np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy))
    cotangent = ((yy - xx)[active] / (2 * xy[active]))[:, None]
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    cosine = 1 / np.hypot(1, tangent)
    x = x[active]
    y = y[active]
    columns[left_idx[active]], columns[right_idx[active]] = cosine * (
        x - tangent * y
    ), cosine * (y + tangent * x)
    return len(active)
