"""Hashes of any part of a byte array from one pass over it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 .. size - 1, modulo 2^64."""

    def powers(of: int) -> np.ndarray:
        out = np.ones(size, np.uint64)
        done, step = 1, of
        while done < size:
            more = min(done, size - done)
            out[done : done + more] = out[:more] * np.uint64(step)
            done, step = done * 2, step * step & MASK
        return out

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


BYTE_VALUES = np.random.default_rng(20).integers(1, MASK, 256, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """The same hashes with all bits stirred."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(32)


class PartHashes:
    """64-bit hashes of parts of `data`, equal for equal bytes wherever they are."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of the parts of `length` bytes at every position."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + n] - self.sums[:n]) * self.inverse[:n])
