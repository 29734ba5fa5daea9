"""Words and hashed word windows of one text, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit ``values``."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` consecutive words; a shorter, non-empty text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashed = word_hashes(words)
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _STEP + hashed[i : i + n]
    return scrambled(out)
