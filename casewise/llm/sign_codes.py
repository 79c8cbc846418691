"""Sign codes of vectors: a few bits per dimension that bound any inner product from both sides.

A vector is rotated, and its signs are kept as bits.  The stored alignment says
how far the vector reaches along its sign vector; what is left over is rotated
and coded again in the same way.  A product with a query is then estimated by counting
common bits, and by the Cauchy-Schwarz inequality it can differ from that
estimate by no more than the lengths of both remainders allow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 8
PLANES = 8


_rotations: dict[int, np.ndarray] = {}


def rotated(values: np.ndarray) -> np.ndarray:
    """Turn vectors by a fixed random rotation of a multiple of 64 dimensions; lengths and products stay."""
    used, width = values.shape[1], -(-values.shape[1] // 64) * 64
    if width not in _rotations:
        _rotations[width] = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    return values @ _rotations[width][:used]


@dataclass
class Level:
    """Signs as 64-bit words, the reach along them, and the length of what they leave over."""
    words: np.ndarray
    ones: np.ndarray
    along: np.ndarray
    rest: np.ndarray


def encode(values: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """Length and sign codes of every vector."""
    left, length, levels = values, np.linalg.norm(values, axis=1), []
    for _ in range(LEVELS):
        left = rotated(left)
        root = np.sqrt(left.shape[1])
        along = np.abs(left).sum(axis=1) / root
        words = np.packbits(left > 0, axis=1, bitorder="little").view(np.uint64)
        left = left - np.where(left > 0, 1, -1) * (along / root)[:, None]
        levels.append(Level(words, np.bitwise_count(words).sum(axis=1, dtype=np.int64), along, np.linalg.norm(left, axis=1)))
    return length, levels


class Rounded:
    """A query in whole steps of equal width, stored as one word of bits per binary digit."""

    def __init__(self, values: np.ndarray):
        self.low, self.width = values.min(), len(values)
        self.step = (values.max() - self.low) / (2**PLANES - 1) or 1.0
        steps = np.rint((values - self.low) / self.step).astype(np.int64)
        digits = steps >> np.arange(PLANES)[:, None] & 1
        self.planes = np.packbits(digits.astype(bool), axis=1, bitorder="little").view(np.uint64)
        self.total = steps.sum()
        self.error = np.linalg.norm(values - self.low - self.step * steps)

    def along(self, level: Level, rows: np.ndarray) -> np.ndarray:
        """Products with the unit sign vectors of ``rows``, from the number of common bits."""
        common = np.bitwise_count(self.planes[:, None, :] & level.words[rows]).sum(axis=2, dtype=np.int64)
        steps = (1 << np.arange(PLANES)) @ common
        return (self.low * (2 * level.ones[rows] - self.width) + self.step * (2 * steps - self.total)) / np.sqrt(self.width)


def sieve(length: np.ndarray, levels: list[Level], rows: np.ndarray, query: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
    """Those of ``rows`` that may have one of the k largest products with ``query`` within any range ``least`` to ``most``."""
    square, turned = float(query @ query), query[None]
    estimate, error = np.zeros(len(rows)), 1e-6 + 1e-9 * np.sqrt(square) * length[rows]
    for level in levels:
        if len(rows) <= k:
            break
        turned = rotated(turned)
        rounded = Rounded(turned[0])
        along = rounded.along(level, rows)
        estimate, error = estimate + level.along[rows] * along, error + level.along[rows] * rounded.error
        # What a vector has left is at right angles to its signs, so only the rest of the query can add to the product.
        spread = error + level.rest[rows] * np.sqrt(np.maximum(square - np.maximum(np.abs(along) - rounded.error, 0)**2, 0))
        low, high = estimate - spread, estimate + spread
        bars = []
        for floor, top in zip(least, most):
            sure = low[(low >= floor) & (high <= top)]
            bars.append(max(floor, np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) >= k else floor)
        keep = (high >= min(bars)) & (low <= most.max())
        rows, estimate, error = rows[keep], estimate[keep], error[keep]
    return rows
