"""Word shingles of a text as sets of 64-bit hashes, and their min-wise samples."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

HASH_SEED = 20_240_607
SPACE_BYTES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole word; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value per byte, the same for A-Z and a-z, and which bytes are spaces."""
    values = np.random.default_rng(HASH_SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    spaces = np.zeros(256, dtype=bool)
    spaces[SPACE_BYTES] = True
    return values, spaces


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, as many as asked for."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(self.BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, dtype=np.uint64)], dtype=np.uint64)
                for base in (self.BASE, inverse)
            )
        return self.up, self.down


POWERS = Powers()


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, A-Z lower-cased; words are runs of anything but white space."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    values, spaces = byte_tables()
    inside = np.r_[False, ~spaces[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = POWERS.upto(len(data))
    total = np.r_[np.uint64(0), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)]
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A text with fewer
    words has one shingle, all of its words; without words the set is empty."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    runs = words[: len(words) - width + 1]
    for i in range(1, width):
        runs = mix(runs + np.uint64(i)) + words[i : len(words) - width + 1 + i]
    return np.unique(runs)


@lru_cache(maxsize=4)
def sample_factors(count: int) -> np.ndarray:
    rng = np.random.default_rng(HASH_SEED + count)
    return rng.integers(1, 2**63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` symbols of eight bits, each from the shingle that one random
    order puts first. Two sets agree in a symbol with the probability of their
    Jaccard similarity, and by chance once in 256."""
    factors = sample_factors(count)
    least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    mixed = mix(shingles)
    for at in range(0, len(mixed), 4096):
        np.minimum(least, (mixed[at : at + 4096] * factors).min(axis=1), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8)
