"""64-bit hash functions for words and sliding windows of symbols."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd number closest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with a nonlinear bijection."""
    product = values * _MULTIPLIER
    product ^= product >> np.uint64(29)
    return product


def rolling_hashes(
    symbols: np.ndarray, window_size: int, covered: int = 1
) -> np.ndarray:
    """Hash every window of ``window_size`` positions, where each input symbol spans ``covered``."""
    while covered < window_size:
        step = min(covered, window_size - covered)
        symbols = mix64(symbols[:-step] + np.uint64(covered)) + symbols[step:]
        covered += step
    return mix64(symbols)
