"""Products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

# Matrices with a side of at most this many rows or columns are multiplied directly.
LEAF = 32


def _even(x: np.ndarray) -> np.ndarray:
    """``x`` with a row and a column of zeros added where their number is odd."""
    odd = [(0, n % 2) for n in x.shape]
    return np.pad(x, odd) if x.shape[0] % 2 or x.shape[1] % 2 else x


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product itself, in double precision where its 53 bits are sure to hold every sum."""
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if min(largest) >= 0 and largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, exact whenever the result fits in 64 bits.

    Seven products of quarters replace eight.  Sums on the way may wrap around 2**64; as only
    additions, subtractions and multiplications follow, the result is still right.
    """
    rows, columns = len(a), b.shape[1]
    if min(rows, columns, a.shape[1]) <= LEAF:
        return _direct(a, b)
    a, b = _even(a), _even(b)
    (i, k), j = (n // 2 for n in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)
    p = product(a11 + a22, b11 + b22)
    out[:i, :j], out[i:, j:] = p, p
    p = product(a21 + a22, b11)
    out[i:, :j] = p
    out[i:, j:] -= p
    p = product(a11, b12 - b22)
    out[:i, j:] = p
    out[i:, j:] += p
    p = product(a22, b21 - b11)
    out[:i, :j] += p
    out[i:, :j] += p
    p = product(a11 + a12, b22)
    out[:i, :j] -= p
    out[:i, j:] += p
    out[i:, j:] += product(a21 - a11, b11 + b12)
    out[:i, :j] += product(a12 - a22, b21 + b22)
    return out[:rows, :columns]
