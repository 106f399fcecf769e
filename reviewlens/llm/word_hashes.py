"""Hashes of all words of a batch of texts, in numpy.

A word is a stretch of ASCII letters, digits and bytes of non-ASCII
characters.  Its hash is a polynomial in fixed random values of its bytes,
modulo 2**64, so one pass over the batch's bytes hashes every word.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
SEED = 20_211_101


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    word = np.zeros(256, bool)
    word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return np.where(word, values, np.uint64(0))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def rising(base):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return rising(np.uint64(BASE)), rising(np.uint64(pow(BASE, -1, 1 << 64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, the offsets of the texts in them, and the words' first bytes' positions."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    values = _byte_values()[data]
    inside = values != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    start[first] = inside[first]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    values *= power[:len(data)]
    return mixed(np.add.reduceat(values, starts) * inverse[starts]), np.searchsorted(starts, offsets), starts
