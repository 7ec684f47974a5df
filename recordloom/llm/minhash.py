"""Shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from recordloom.llm.hashing import rolling_hashes, hash_words

MINHASH_DTYPE = np.dtype("<u2")

_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate texts, with a configurable threshold and false negative rate.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. The number of bands is chosen so that banding misses a pair
    exactly at the threshold with at most ``miss_probability``; Bayesian pruning misses about as
    many. More similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-4
    band_size: int = 5
    batch_size: int = 32
    n_batches: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")
        if self.n_bands * self.band_size > self.n_hashes:
            raise ValueError(
                f"{self.n_bands} bands need more batches or a smaller band_size"
            )

    @property
    def n_hashes(self) -> int:
        return self.batch_size * self.n_batches

    @property
    def n_bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** self.band_size
        return math.ceil(math.log(self.miss_probability, band_miss_probability))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle is hashed whole."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping 16 bits of each hash function's minimum."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        minima = np.full(self.n_hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = values[start : start + _SHINGLES_PER_STEP] * self._multipliers
            np.minimum(minima, permuted.min(axis=0), out=minima)
        return (minima >> np.uint32(1)).astype(MINHASH_DTYPE).tobytes()

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= ``percent``) given the observed matches and a uniform prior."""
        return self._posteriors(n_compared)[n_matches]

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare signatures batch by batch, pruning pairs as soon as their posterior is too low."""
        matches = np.zeros(len(pairs), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.n_batches), self._matches_needed
        ):
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each pair of rows."""
        banded = signatures[:, : self.n_bands * self.band_size]
        equal = banded[pairs[:, 0]] == banded[pairs[:, 1]]
        return (
            equal.reshape(-1, self.n_bands, self.band_size).all(axis=2).argmax(axis=1)
        )

    def links(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(shingles, other_shingles, assume_unique=True))
        return 100 * n_shared >= self.percent * (
            len(shingles) + len(other_shingles) - n_shared
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = hash_words([str(n).encode() for n in range(self.n_hashes)])
        return seeds.astype(np.uint32) | np.uint32(1)

    @cached_property
    def _matches_needed(self) -> list[int]:
        """The minimum cumulative match count needed to keep a pair after each batch.

        ``miss_probability`` is split evenly across the batches.
        """
        min_posterior = self.miss_probability / self.n_batches
        sample_sizes = range(self.batch_size, self.n_hashes + 1, self.batch_size)
        return [
            sum(posterior < min_posterior for posterior in self._posteriors(n))
            for n in sample_sizes
        ]

    def _posteriors(self, n: int) -> list[float]:
        """Compute the upper tail of each Beta posterior as the equivalent binomial CDF."""
        p = self.percent / 100
        log_coeffs = (math.log(math.comb(n + 1, k)) for k in range(n + 1))
        log_pmf = (
            c + k * math.log(p) + (n + 1 - k) * math.log(1 - p)
            for k, c in enumerate(log_coeffs)
        )
        return list(accumulate(map(math.exp, log_pmf)))
