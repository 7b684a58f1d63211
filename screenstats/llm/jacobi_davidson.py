"""Leading eigenpairs of a symmetric operator that is only known by its products.

Jacobi-Davidson keeps a small orthonormal subspace.  Rayleigh-Ritz takes the
best eigenvectors from it, and for each one that is not exact yet a few steps of
MINRES solve the projected correction equation, whose solution widens the
subspace.  Pairs are locked from the largest on, once their residual is at
rounding level.  All corrections advance together, so a step costs one product
with a few columns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Steps of MINRES for each correction.
INNER = 5
#: Products with the subspace before giving up.
OUTER = 200
#: Vectors kept when a full subspace starts again, for each wanted one.
KEPT = 3

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns ``against``."""
    for _ in range(2):  # the second pass removes what rounding left
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
        vectors = vectors - against @ (against.T @ vectors)
        basis, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = basis[:, size > 1e-10]
    return vectors


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one for each column, after ``steps`` products."""
    solution = np.zeros_like(right)
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    before, current = np.zeros_like(right), right / np.maximum(beta, tiny)
    # directions of the last two steps, and their Givens rotations
    older, old = np.zeros_like(right), np.zeros_like(right)
    cos_older, sin_older, cos_old, sin_old = 1.0, 0.0, np.ones_like(beta), np.zeros_like(beta)
    rest, coupling = beta, np.zeros_like(beta)
    for _ in range(steps):
        image = product(current) - coupling * before
        alpha = np.sum(current * image, axis=0)
        image = image - alpha * current
        following = np.linalg.norm(image, axis=0)
        far = sin_older * coupling
        near = cos_old * cos_older * coupling + sin_old * alpha
        diagonal = cos_old * alpha - sin_old * cos_older * coupling
        length = np.maximum(np.hypot(diagonal, following), tiny)
        direction = (current - near * old - far * older) / length
        cos_older, sin_older = cos_old, sin_old
        cos_old, sin_old = diagonal / length, following / length
        solution = solution + cos_old * rest * direction
        rest = -sin_old * rest
        older, old = old, direction
        before, current, coupling = current, image / np.maximum(following, tiny), following
    return solution


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric positive semidefinite matrix of ``size``
    rows with a matrix of columns.  With fewer than ``count`` dimensions, all
    pairs are returned.  Raises if the residuals do not reach rounding level.
    """
    count = min(count, size)
    most = min(size, 12 * count)
    start = np.random.default_rng(0).standard_normal((size, min(size, 2 * count)))
    basis = _orthonormal(start, np.zeros((size, 0)))
    images = product(basis)
    for _ in range(OUTER):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :count]
        residuals = images @ turn[:, :count] - vectors * values[:count]
        exact = np.linalg.norm(residuals, axis=0) <= 4 * np.finfo(float).eps * np.sqrt(size) * values[0]
        if exact.all() or basis.shape[1] == size:
            return values[:count], vectors
        locked = int(np.argmin(exact))  # the leading pairs that are exact take no more corrections
        if basis.shape[1] + count - locked > most:
            basis, images = basis @ turn[:, : KEPT * count], images @ turn[:, : KEPT * count]

        shifts, own = values[locked:count], vectors[:, locked:]

        def away(x: np.ndarray, own=own, done=vectors[:, :locked]) -> np.ndarray:
            """Remove from each column its own Ritz vector and the locked ones."""
            x = x - done @ (done.T @ x)
            return x - own * np.sum(own * x, axis=0)

        corrections = minres(
            lambda x, shifts=shifts, away=away: away(product(away(x)) - shifts * away(x)), -away(residuals[:, locked:]), INNER
        )
        added = _orthonormal(corrections, basis)
        if not added.shape[1]:
            return values[:count], vectors
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise RuntimeError("the eigenvectors did not converge")
