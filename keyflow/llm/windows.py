"""Hashes of word windows, computed for all positions of a text at once."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to exponent ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        table = np.ones((2, 2 * n + 1), np.uint64)
        table[0, 1:] = _BASE
        table[1, 1:] = pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 128-bit hash of each word, as two rows of unsigned 64-bit numbers."""
    digests = b"".join(map(xxhash.xxh3_128_digest, words))
    return np.ascontiguousarray(np.frombuffer(digests, "<u8").reshape(-1, 2).T)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words from rows of word hashes; equal runs hash alike.

    Each row is a polynomial in the word hashes modulo 2**64, taken from prefix sums and
    scaled back to exponent zero, so the place of a window in its text doesn't matter.
    """
    n = hashes.shape[1]
    if n < width:
        return np.empty((hashes.shape[0], 0), np.uint64)
    powers = _powers_to(n)
    sums = np.zeros((hashes.shape[0], n + 1), np.uint64)
    np.cumsum(hashes * powers[0, :n], axis=1, out=sums[:, 1:])
    return (sums[:, width:] - sums[:, :-width]) * powers[1, : n - width + 1]
