"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

An integral of (z - A)^-1 along a curve around an interval projects onto the eigenvectors whose values lie
in it. A few points on the curve stand for the integral, so every one costs a complex solve. Within the
projected space a small eigenproblem is left. Counting signs says how many values an interval holds, so none
is missed.
"""

from __future__ import annotations

import numpy as np

#: Points on the upper half of the curve; the lower half mirrors them.
POINTS = 8
#: Values below this share of the largest count as zero.
ZERO = 1e-11


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1:, :] -= 2 * np.outer(mirror, mirror @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, limit: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are above a limit: as many as positive pivots."""
    pivot, above = diagonal[0] - limit, 0
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - limit - beside[k - 1] ** 2 / pivot
        if pivot == 0:
            pivot = -1e-300
        above += pivot > 0
    return above


def _value(form: tuple[np.ndarray, np.ndarray], rank: int) -> float:
    """The eigenvalue with this rank, the largest first, of a matrix with values between -1 and 1."""
    low, high = -1.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(*form, middle) >= rank else (low, middle)
    return low


def _intervals(form: tuple[np.ndarray, np.ndarray], wanted: int) -> list[tuple[float, float, int]]:
    """Bounds and counts of intervals that hold the wanted values; bounds lie in gaps, and no interval spans very unequal values."""
    intervals, high, first, rank, value = [], 1.01, 1, 1, _value(form, 1)
    largest = value
    while True:
        after = _value(form, rank + 1) if rank < len(form[0]) else -1.0
        if value - after > 1e-13 and (rank >= wanted or after < largest / 4):
            low = max((value + after) / 2, value / 2)
            intervals.append((low, min(high, 2 * largest), rank - first + 1))
            if rank >= wanted:
                return intervals
            high, first, largest = low, rank + 1, after
        rank, value = rank + 1, after


def _within(a: np.ndarray, low: float, high: float, inside: int, known: np.ndarray) -> np.ndarray:
    """The eigenvectors whose values lie in the interval, largest first; ``known`` ones are kept out."""
    rng = np.random.default_rng(0)
    space, steps, before = rng.normal(size=(len(a), min(len(a), 2 * inside + 8))), 0, np.inf
    points = (high - low) / 2 * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    while True:
        projected = sum((step * np.linalg.solve(((low + high) / 2 + step) * np.eye(len(a)) - a, space)).real for step in points)
        basis = projected
        for _ in range(2):
            basis = np.linalg.qr(basis - known @ (known.T @ basis))[0]
        values, inner = np.linalg.eigh(basis.T @ a @ basis)
        space, steps = basis @ inner, steps + 1
        here = np.flatnonzero((values > low) & (values < high))[::-1]
        found = space[:, here]
        rest = np.linalg.norm(a @ found - found * values[here], axis=0).max(initial=0)
        # Go on until the interval's values are all found and further steps don't make them more exact.
        if len(here) == inside and rest < 1e-12 and rest >= before / 2:
            return found
        if steps % 20 == 0 and space.shape[1] < len(a):
            space = np.concatenate([space, rng.normal(size=(len(a), min(space.shape[1], len(a) - space.shape[1])))], axis=1)
        if steps == 1000:
            raise ArithmeticError(f"{inside} eigenvalues between {low} and {high}, {len(here)} found")
        before = rest


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` positive eigenvalues in falling order, and their unit vectors as columns."""
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    vectors = np.zeros((len(matrix), 0))
    if scale:
        a = (matrix + matrix.T) / (2 * scale)
        form = tridiagonal(a)
        for low, high, inside in _intervals(form, min(wanted, count_above(*form, ZERO * _value(form, 1)))):
            vectors = np.concatenate([vectors, _within(a, low, high, inside, vectors)], axis=1)
    vectors = vectors[:, :wanted]
    return (vectors * (matrix @ vectors)).sum(axis=0), vectors
