"""Positions of points along a Hilbert curve of any dimension."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of every row of ``cells``, whose coordinates are integers of ``bits`` bits.

    Works from the coarsest bit down: where a coordinate's bit is set, the
    first coordinate is reflected below that bit, else the two are swapped
    there; a Gray code over all coordinates then gives the order.  The number
    of coordinates times ``bits`` must be at most 63.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for i in range(n):
            is_set = (x[i] & high) != 0
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(is_set, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> level) & 1
    return keys
