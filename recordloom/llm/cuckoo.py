"""Cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over well-mixed 64-bit keys.

A filter has a power-of-two number of buckets, each with four 16-bit fingerprints. It has no false
negatives and a false positive rate of about 1 in 10,000.
"""

from __future__ import annotations

import random
from collections.abc import Mapping

import numpy as np

_FINGERPRINT = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.75
_MAX_KICKS = 500
# An odd constant that spreads fingerprints across bucket indices.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter that supports insertion and deletion."""

    def __init__(self, table: bytes) -> None:
        self._buckets = (
            np.frombuffer(table, _FINGERPRINT).reshape(-1, _SLOTS_PER_BUCKET).tolist()
        )

    @classmethod
    def holding(cls, keys: list[int]) -> CuckooFilter:
        """Build a filter from the given keys, with spare capacity for later insertions."""
        n_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while True:
            cuckoo_filter = cls(
                bytes(n_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT.itemsize)
            )
            if all(map(cuckoo_filter.insert, keys)):
                return cuckoo_filter
            n_buckets *= 2

    def insert(self, key: int) -> bool:
        """Insert a key. Return False if the filter is full, has lost a key and must be rebuilt."""
        fingerprint, *indices = _fingerprint_and_buckets(key, len(self._buckets))
        index = max(indices, key=lambda i: self._buckets[i].count(0))
        rng = None
        for _ in range(_MAX_KICKS):
            bucket = self._buckets[index]
            if 0 in bucket:
                bucket[bucket.index(0)] = fingerprint
                return True
            rng = rng or random.Random(key)
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, bucket[slot] = bucket[slot], fingerprint
            index = _alternate_bucket(index, fingerprint, len(self._buckets))
        return False

    def delete(self, key: int) -> None:
        """Delete a key, which must have been inserted previously."""
        fingerprint, primary, alternate = _fingerprint_and_buckets(
            key, len(self._buckets)
        )
        bucket = self._buckets[
            primary if fingerprint in self._buckets[primary] else alternate
        ]
        bucket[bucket.index(fingerprint)] = 0

    def to_bytes(self) -> bytes:
        return np.array(self._buckets, _FINGERPRINT).tobytes()


def concat_filters(
    tables: Mapping[int, bytes], n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-shard filters, returning one bucket array and the shard offsets into it."""
    empty = CuckooFilter.holding([]).to_bytes()
    parts = [tables.get(shard, empty) for shard in range(n_shards)]
    offsets = np.cumsum([0, *(len(part) // len(empty) for part in parts)])
    return (
        np.frombuffer(b"".join(parts), _FINGERPRINT).reshape(-1, _SLOTS_PER_BUCKET),
        offsets,
    )


def might_contain(
    buckets: np.ndarray, offsets: np.ndarray, shards: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Test each key against its shard's filter in the output of :func:`concat_filters`."""
    fingerprints, *indices = _fingerprint_and_buckets(
        keys, offsets[shards + 1] - offsets[shards]
    )
    return (buckets[offsets[shards] + indices] == fingerprints[:, None]).any(
        axis=(0, 2)
    )


def _fingerprint_and_buckets(key, n_buckets):
    """Return the non-zero fingerprint and both bucket indices for a key or an array of keys."""
    fingerprint = (key >> 32) % 0xFFFF + 1
    primary = key & (n_buckets - 1)
    return fingerprint, primary, _alternate_bucket(primary, fingerprint, n_buckets)


def _alternate_bucket(index, fingerprint, n_buckets):
    return (index ^ fingerprint * _HASH_MULTIPLIER) & (n_buckets - 1)
