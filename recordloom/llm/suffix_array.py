"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Suffixes are ordered by their first ``depth`` bytes only, which is sufficient to find repeats of
that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, in ascending order of their first ``depth`` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(data)
    # Padding ties with real zero bytes; the sort is stable, so shorter suffixes must come first.
    starts = np.flatnonzero(is_s_type)[::-1]
    keys = pa.py_buffer(_extract_prefixes(data, starts, depth))
    order = pc.sort_indices(
        pa.Array.from_buffers(pa.binary(depth), len(starts), [None, keys])
    )
    return _induced_sort(data, is_s_type, starts[order.to_numpy()])


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    prefixes = _extract_prefixes(data, suffixes, depth + 1)
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, depth] = True
    return np.minimum(
        mismatches.argmax(axis=1), len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the suffix at the next position.

    A suffix is S-type if its leading run of identical bytes is followed by a greater byte.
    """
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _extract_prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        starts
    ]


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, inserting each suffix's L-type predecessor into its own bucket.

    A bucket holds suffixes with the same first byte: induced L-type first, then presorted S-type.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    n_induced = bucket_sizes - np.bincount(data[sorted_s_type], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    next_free = bucket_ends - bucket_sizes
    s_type_slots = np.cumsum(n_induced)[data[sorted_s_type]] + np.arange(
        len(sorted_s_type)
    )
    suffixes[s_type_slots] = sorted_s_type
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(starts: np.ndarray) -> None:
        l_type = starts[follows_l_type[starts]] - 1
        if len(l_type):
            l_type = l_type[np.argsort(data[l_type], kind="stable")]
            counts = np.bincount(data[l_type], minlength=256)
            next_free[:] += counts
            offsets = next_free - np.cumsum(counts)
            suffixes[offsets[data[l_type]] + np.arange(len(l_type))] = l_type

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of this byte append to the bucket while it is being scanned.
        while cursor < (filled_end := next_free[byte]):
            induce_predecessors(suffixes[cursor:filled_end])
            cursor = filled_end
        induce_predecessors(suffixes[cursor : bucket_ends[byte]])
    return suffixes
