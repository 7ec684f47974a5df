"""Multiprobe cross-polytope hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector's hash is its nearest signed coordinate axis after a pseudo-random rotation. The rotation
consists of three rounds of random sign flips, each followed by a fast Hadamard transform.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np

from recordloom.llm.hashing import mix64

_ROTATION_STEPS = 3
# Shorter vectors are zero-padded because the rotation is not random enough in fewer dimensions.
_MIN_DIMENSIONS = 64
_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class CrossPolytope:
    """Cross-polytope LSH with ``n_hashes`` hashes per bucket id and ``n_probes`` probes per vector.

    Each additional hash shrinks buckets by a factor of about twice the dimension, and requires more
    tables.
    """

    n_hashes: int = 3
    n_probes: int = 5

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary bucket, then the buckets most likely to hold neighbours."""
        codes, costs = np.zeros((len(vectors), 1), np.uint64), np.zeros(
            (len(vectors), 1)
        )
        for hash_index in range(self.n_hashes):
            rotated = rotate(vectors, f"{table}/{hash_index}")
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
            gaps = np.square(np.abs(top_coords[:, :1]) - np.abs(top_coords))
            codes = mix64(codes[:, :, None] + vertices[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(vectors), -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(x, best_probes, axis=1) for x in (codes, costs)
            )
        return (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def tables_needed(self, n_dimensions: int, cosine: float, recall: float) -> int:
        """Estimate the number of tables needed to reach ``recall`` at this cosine similarity.

        The per-table collision probability is measured on random pairs, which the random rotation
        makes representative of any pair.
        """
        shape = (2, _TRIAL_PAIRS, max(2, n_dimensions))
        first, ortho = np.random.default_rng(0).standard_normal(shape)
        first = normalize_vectors(first)
        ortho = normalize_vectors(
            ortho - first * (ortho * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * ortho
        hits, _ = find_first_collision(self.probes(first, 0), self.probes(second, 0))
        return max(
            1,
            math.ceil(math.log(1 - recall, 1 - (hits.sum() + 1) / (_TRIAL_PAIRS + 2))),
        )


def find_first_collision(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check whether either vector in each pair probes the other's primary bucket.

    Returns a collision mask and the smallest such bucket id for each colliding pair.
    """
    left_bucket = left[:, 0]
    right_bucket = right[:, 0]
    left_hit = (right == left_bucket[:, None]).any(axis=1)
    right_hit = (left == right_bucket[:, None]).any(axis=1)
    use_left = left_hit & (~right_hit | (left_bucket < right_bucket))
    return left_hit | right_hit, np.where(use_left, left_bucket, right_bucket)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(vectors: np.ndarray, seed: str) -> np.ndarray:
    """Pad the vectors to a power-of-two dimension and apply the rotation determined by ``seed``."""
    size = max(_MIN_DIMENSIONS, 1 << (vectors.shape[1] - 1).bit_length())
    draws = np.frombuffer(
        hashlib.shake_128(seed.encode()).digest(_ROTATION_STEPS * size), np.uint8
    )
    sign_flips = (np.where(draws & 1, 1, -1) / math.sqrt(size)).astype(np.float32)
    # Store one row per coordinate, so that each butterfly operates on long contiguous blocks.
    columns = np.zeros((size, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for signs in sign_flips.reshape(_ROTATION_STEPS, size, 1):
        columns *= signs
        for bit in range(size.bit_length() - 1):
            halves = columns.reshape(1 << bit, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(columns.T)
