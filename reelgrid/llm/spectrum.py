"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The signs in an LDL' factorisation of a shifted matrix count the eigenvalues above the shift.  Such
counts close in on each leading eigenvalue; Rayleigh quotient iteration then finds it and its vector
in a few steps, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

_GROWTH = (1 + 17 ** 0.5) / 8  # pivots at least this share of their column keep the factors bounded


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`, with pivots of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        column = np.abs(a[1:, 0])
        far = int(column.argmax()) + 1 if len(column) else 0
        most = column[far - 1] if far else 0.0
        pair = False
        if abs(a[0, 0]) < _GROWTH * most:
            row = np.abs(a[far])
            row[far] = 0
            if abs(a[0, 0]) * row.max() < _GROWTH * most ** 2:
                pair = abs(a[far, far]) < _GROWTH * row.max()
                swap = int(pair)
                a[[swap, far]] = a[[far, swap]]
                a[:, [swap, far]] = a[:, [far, swap]]
        if pair:
            above += 1  # such a pivot has one eigenvalue of each sign
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            above += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else a[1:, 1:]
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near `shift` and its vector, orthogonal to the rows of `found`."""
    size = len(matrix)
    vector = np.random.default_rng(len(found)).normal(size=size)
    value = shift
    for step in range(20):
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, to settle on the nearest eigenvalue
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * scale * size ** 0.5:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(size), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int, smallest: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` eigenvalues in falling order, and their unit vectors as rows.

    Eigenvalues below `smallest` times the matrix's norm are left out.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = np.zeros(0), np.zeros((0, size))
    if not scale:
        return values, vectors
    counts = {smallest * scale: count_above(matrix, smallest * scale), 1.01 * scale: 0}
    for number in range(1, min(most, counts[smallest * scale]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            narrow = high - low <= 1e-13 * scale  # equal eigenvalues cannot be told apart
            if narrow or counts[low] - counts[high] == 1:
                value, vector = _refined(matrix, (low + high) / 2, vectors, scale)
                slack = 1e-13 * scale
                if narrow or low - slack <= value <= high + slack and (
                        count_above(matrix, value + slack) < number <= count_above(matrix, value - slack)):
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
