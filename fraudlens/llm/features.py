"""Hashed features of one text, computed with numpy inside Spark tasks.

Every function takes a whole text of any length; cost and memory are linear in
it. Hashes are 64-bit and depend on the text alone, so any task on any machine
computes the same ones.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0x100000001B3)
ONE = np.uint64(1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without a space or a control character from tab to return."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes > 32) | (codes < 9) | ((codes > 13) & (codes < 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP^i and its inverse modulo 2^64, for i below n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((int(STEP), pow(int(STEP), -1, 1 << 64))):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order: differences of one running sum over the text."""
    starts, ends = word_bounds(codes)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + ONE) * up, out=total[1:])
    return scramble((total[ends] - total[starts]) * down[starts])


def gram_buckets(codes: np.ndarray, sizes: range, bits: int) -> np.ndarray:
    """Bucket (0 to 2^bits - 1) of every run of n characters, for each n in ``sizes``."""
    out, h = [], np.zeros(len(codes), np.uint64)
    for n in range(1, sizes.stop):
        if len(codes) < n:
            break
        h = h[: len(codes) - n + 1] * STEP + codes[n - 1 :] + ONE
        if n in sizes:
            out.append((h * MIX) >> np.uint64(64 - bits))
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)
