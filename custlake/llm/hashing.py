"""Vectorised 64-bit hashes of many pieces of a byte array at once.

A piece's hash is a polynomial of its bytes, taken from prefix sums, so that
pieces may overlap and each costs the same whatever its length.  All sums wrap
at 2**64.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finisher of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64) + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 .. 2**bits - 1."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Pieces:
    """Hashes of pieces of ``data``: an array of bytes, or of other numbers that ``value`` turns into 64 bits."""

    def __init__(self, data: np.ndarray, value: Callable[[np.ndarray], np.ndarray] = lambda data: BYTE_VALUES[data]):
        powers, self.inverse = _powers(max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(value(data) * powers[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every piece of ``length`` bytes, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)
