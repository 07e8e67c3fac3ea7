"""Leading eigenpairs of a symmetric matrix by contour integration.

The spectrum is cut into intervals with few eigenvalues each.  Integrating
solutions of (z I - A) X = Y around an interval filters everything else out of
Y; a Rayleigh-Ritz step in what is left gives the interval's eigenpairs.  How
many there must be is known from the inertia of A shifted to the interval's
ends, so a missed one is noticed.  Intervals do not depend on each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Eigenvalues of an interval, unless they lie closer together than ``NARROW`` of the spectrum.
INTERVAL_PAIRS = 8
NARROW = 1e-3
#: Points on the upper half of a contour.
QUADRATURE_POINTS = 12
#: Largest residual of an eigenpair, as a share of the matrix's norm.
TOLERANCE = 1e-13
MOST_ROUNDS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix congruent and similar to ``matrix``."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        v = x / norm
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[k:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues larger than ``shift``: positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny * max(1.0, (beside**2).max(initial=0))
    above, pivot = 0, 1.0
    for k, entry in enumerate(diagonal):
        pivot = entry - shift - (beside[k - 1] ** 2 / pivot if k else 0)
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """``low, high, eigenvalues`` of intervals that hold the ``wanted`` largest positive eigenvalues.

    Eigenvalues that are zero up to rounding are left out, so the intervals can hold fewer.
    """
    diagonal, beside = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, beside, shift)
    top = np.abs(matrix).sum(axis=1).max(initial=0) * (1 + 1e-9)
    if top == 0:
        return []
    low = top * len(matrix) * 1e-14
    open_, found, have = [(low, top, above(low))], [], 0
    while open_ and have < wanted:
        low, high, count = open_.pop()
        if count > INTERVAL_PAIRS and high - low > NARROW * top:
            width = high - low
            for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):  # not beside an eigenvalue
                cut = low + share * width
                if above(cut - 1e-4 * width) == above(cut + 1e-4 * width):
                    break
            upper = above(cut) - above(high)
            open_ += [(low, cut, count - upper), (cut, high, upper)]
        elif count:
            found.append((float(low), float(high), int(count)))
            have += count
    return found


def interval_pairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``matrix`` between ``low`` and ``high``, and their vectors as columns."""
    size = len(matrix)
    columns = min(size, 2 * count + INTERVAL_PAIRS)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(QUADRATURE_POINTS) + 0.5) / QUADRATURE_POINTS
    steps = radius * np.exp(1j * angles)
    norm = np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).normal(size=(size, columns))
    for _ in range(MOST_ROUNDS):
        filtered = sum((step * np.linalg.solve((centre + step) * np.eye(size) - matrix, vectors)).real for step in steps)
        basis = np.linalg.qr(filtered)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turns
        inside = (values > low) & (values <= high)
        residual = np.linalg.norm(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside], axis=0)
        if inside.sum() == count and residual.max(initial=0) <= TOLERANCE * size * norm:
            return values[inside], vectors[:, inside]
    raise ArithmeticError(f"{int(inside.sum())} of {count} eigenvalues between {low} and {high} converged")


def leading_pairs(matrix: np.ndarray, wanted: int, solve: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and unit eigenvectors as columns.

    ``solve(intervals)`` returns the result of ``interval_pairs`` for each
    interval; by default they are solved here one after another.  There are
    fewer pairs when the matrix has a lower rank.
    """
    intervals = leading_intervals(matrix, wanted)
    if not intervals:
        return np.zeros(0), np.zeros((len(matrix), 0))
    solved = solve(intervals) if solve else [interval_pairs(matrix, *x) for x in intervals]
    basis = np.linalg.qr(np.hstack([vectors for _, vectors in solved]))[0]
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ turns)[:, ::-1][:, :wanted]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[::-1][:wanted], vectors
