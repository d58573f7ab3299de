"""Positions of points on a Hilbert curve, for whole arrays in numpy."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers below ``2**bits``) along the curve.

    Uses the bit transposition of J. Skilling, "Programming the Hilbert curve" (2004). Neighbours
    on the curve are neighbours in space. A place is a row of bytes, highest first, so places
    compare like byte strings. ``bits`` may be 62 at most.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for step in range(bits - 1, 0, -1):
        bit, low = 1 << step, (1 << step) - 1
        for i in range(n):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for step in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << step), (1 << step) - 1, 0)
    x ^= flip
    planes = [x[i] >> step & 1 for step in range(bits - 1, -1, -1) for i in range(n)]
    return np.packbits(np.array(planes, dtype=np.uint8), axis=0).T
