"""Leading eigenpairs of a symmetric matrix by contour integration.

The largest eigenvalues are enclosed in intervals whose ends lie in gaps of the spectrum. For
each interval a circle through its ends is integrated numerically: solves with complex shifts
project a random block onto the eigenvectors inside, and a Rayleigh-Ritz step extracts them.
The inertia of the matrix shifted to both ends tells how many eigenvalues there must be, so a
missed one is noticed and the block enlarged.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on half a circle; the other half is their mirror image.
POINTS = 12
#: Most eigenvalues sought by one contour.
INTERVAL_SIZE = 12


class Inertia:
    """Counts eigenvalues above a shift by the signs of an LDL' factorisation.

    The matrix is first brought to tridiagonal form by reflections, which keep its inertia, so
    each count takes time linear in its size.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        a = np.array(matrix, float)
        size = len(a)
        for k in range(size - 2):
            x = a[k + 1:, k].copy()
            x[0] += np.copysign(np.linalg.norm(x), x[0])
            norm = np.linalg.norm(x)
            if norm > 0:
                x /= norm
                a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
        self.diagonal = np.diag(a).copy()
        self.squares = np.append(0.0, np.diag(a, 1) ** 2)
        self.tiny = np.finfo(float).tiny ** 0.5

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for d, s in zip(self.diagonal.tolist(), self.squares.tolist(), strict=True):
            pivot = d - shift - s / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count


def _intervals(inertia: Inertia, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues between) for intervals that hold the ``wanted`` largest, from the top.

    Ends lie amid gaps, each of a thousandth of its interval at least, and the eigenvalues of one
    interval are of like size: a contour close to an eigenvalue parts badly. If the last ones wanted
    belong to a cluster, all of that is taken in.
    """
    def nth(k: int) -> float:
        if k > len(inertia.diagonal):
            return -1.0
        upper, lower = 1.01, -1.01
        while upper - lower > 1e-15 + 1e-9 * abs(upper):
            middle = (upper + lower) / 2
            upper, lower = (upper, middle) if inertia.above(middle) >= k else (middle, lower)
        return lower

    found, before, ceiling = [], 0, 2.0
    while before < wanted:
        first = nth(before + 1)
        high = min(ceiling, 1.5 * first)
        k = max(before + 1, min(before + INTERVAL_SIZE, wanted, inertia.above(first / 8)))
        value, following = nth(k), nth(k + 1)
        while value - following <= (high - value) / 1000 + 1e-12:
            k, value, following = k + 1, following, nth(k + 2)
        low = max((value + following) / 2, value - first / 2)
        found.append((low, high, k - before))
        before, ceiling = k, low
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``.

    ``matrix`` is scaled so that no eigenvalue is above 1.
    """
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    width = min(size, count + count // 2 + 4)
    block, alone = rng.standard_normal((size, width)), False
    for _ in range(60):
        projected = sum(w / 2 * radius * np.real(t * (inverse @ block))
                        for w, t, inverse in zip(weights, turns, inverses, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ small
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        inner = np.flatnonzero((values > low) & (values < high))
        # directions left over from outside can have values inside by chance, but large errors
        found = inner[np.argsort(errors[inner])[:count]]
        if len(found) == count and errors[found].max() <= 1e-7:
            if alone and errors[found].max() <= 1e-12:
                return block[:, found]
            block, alone = block[:, found], True  # the rest would only add rounding errors
            continue
        if len(found) < count and width < size:
            width = min(size, width + 4)
            block = np.hstack([block, rng.standard_normal((size, width - block.shape[1]))])
    raise ArithmeticError(f"no {count} eigenvectors between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is a covariance. Eigenvalues that are zero but for rounding are left out. Signs are
    fixed: a vector's largest entry is positive.
    """
    scale = np.abs(matrix).sum(1).max(initial=0.0)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = (matrix + matrix.T) / 2 / scale
    inertia = Inertia(matrix)
    nothing = 1e-13 * len(matrix)
    wanted = min(wanted, inertia.above(nothing))
    if wanted == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    rng = np.random.default_rng(0)
    parts = [_inside(matrix, low, high, count, rng) for low, high, count in _intervals(inertia, wanted)]
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    vectors = basis @ small[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return values[order] * scale, vectors * signs
