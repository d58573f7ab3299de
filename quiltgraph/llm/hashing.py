"""Hashes of words and byte strings, computed for a whole text at once in numpy."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20_240_229)
#: A random number for each byte, and random odd multipliers.
BYTE = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
ODD = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = ODD[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finish of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(4095, BASE)]), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """BASE to the power 0, 1, ..., n - 1."""
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, BASE)]),
                             dtype=np.uint64)
    return _powers[:n]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word (split at ASCII white space, with A-Z in lower case), in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    starts, ends = starts - starts[0], ends - starts[0]
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int((ends - starts).max())
    values = np.where(inside, BYTE[lower], np.uint64(0))
    values *= powers(longest)[np.minimum(place, longest - 1)]
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
