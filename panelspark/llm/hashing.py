"""Vectorised 64-bit hashes of words and of word sequences.

A word is a run of bytes other than space and the control characters 9 to 13.
Its hash is a polynomial over its bytes, taken from running sums, so a whole
buffer is hashed with a few array operations.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
BYTE_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
WORD_BASES = (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)
SEGMENT_BYTES = 1 << 20

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64, for i below `n` or more."""
    if base not in _powers or len(_powers[base][0]) < n:
        factors = np.empty((2, max(n, SEGMENT_BYTES + 4096)), np.uint64)
        factors[0], factors[1], factors[:, 0] = base, pow(base, -1, 1 << 64), 1
        _powers[base] = tuple(np.cumprod(factors, axis=1))
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a byte array."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: list[bytes], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    base = BYTE_BASES[seed]
    joined = b"\n".join(texts)
    data, at, firsts, found = np.frombuffer(joined, np.uint8), 0, [], []
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        while end < len(data) and joined[end] != 32 and not 9 <= joined[end] <= 13:
            end += 1
        part = data[at:end]
        start, stop = spans(part)
        up, down = powers(base, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        found.append(mix((total[stop] - total[start]) * down[start]))
        firsts.append(start + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    borders = np.concatenate([[0], np.cumsum(lengths + 1)])
    return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(firsts), borders))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of `size` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, factor, base = np.zeros(n, np.uint64), 1, WORD_BASES[seed]
    for i in range(size):
        out += words[i : i + n] * np.uint64(factor)
        factor = factor * base & MASK
    return mix(out)
