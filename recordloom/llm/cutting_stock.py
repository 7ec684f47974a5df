"""Solve the cutting-stock problem over a histogram of lengths (Gilmore and Gomory, 1961).

The problem size depends only on the capacity, not on the number of pieces. A pattern is a vector
giving the number of pieces of each length packed into one sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_UPDATE = 48
# The number of pricing iterations over which progress is measured.
_MAX_STALLED_ITERATIONS = 30


@dataclass(frozen=True)
class CuttingPlan:
    """Patterns with their usage counts, and a lower bound on the sequences any plan needs."""

    patterns: list[tuple[np.ndarray, int]]
    lower_bound: float

    @property
    def n_sequences(self) -> int:
        return sum(uses for _, uses in self.patterns)


def solve_cutting_stock(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, tolerance: float
) -> CuttingPlan:
    """Find patterns that pack exactly ``counts`` pieces of ``lengths``, which must be ascending.

    Column generation runs until the linear program is provably within ``tolerance`` of its optimum
    (as a fraction of the sequence count, but at least one sequence), or improves by less than that
    over many iterations. Usage counts are then rounded down, and the few remaining pieces are
    packed greedily.
    """
    if not len(lengths):
        return CuttingPlan([], 0.0)
    master = _MasterProblem(lengths, counts, capacity)
    bound = _volume_lower_bound(lengths, counts, capacity)
    history = deque([np.inf] * _MAX_STALLED_ITERATIONS, maxlen=_MAX_STALLED_ITERATIONS)
    while True:
        history.append(master.n_sequences)
        columns = _find_best_patterns(lengths, master.prices, capacity)
        # Dividing the prices by the maximum pattern value makes them dual feasible.
        bound = max(
            bound, float(master.prices @ counts / (columns @ master.prices).max())
        )
        is_optimal = not master.improve(columns)
        potential_gain = min(
            master.n_sequences - bound, history[0] - master.n_sequences
        )
        if is_optimal or potential_gain < max(1.0, tolerance * bound):
            break

    remaining, patterns = counts.copy(), []
    for pattern, uses in zip(master.patterns, master.uses):
        used = pattern > 0
        if (
            uses := min(int(uses + 1e-6), int((remaining[used] // pattern[used]).min()))
        ) > 0:
            patterns.append((pattern, uses))
            remaining -= uses * pattern
    return CuttingPlan(
        [*patterns, *_pack_greedily(lengths, remaining, capacity)], bound
    )


class _MasterProblem:
    """The restricted master problem over the patterns found so far, stored as a simplex basis."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> None:
        """Initialize with greedy patterns. Each exhausts one length, so they form a basis."""
        remaining = counts.astype(float)
        available = np.full(len(lengths), capacity)
        self.patterns = np.zeros((len(lengths), len(lengths)), np.int64)
        self.uses = np.zeros(len(lengths))
        for i in range(len(lengths)):
            pattern = _build_greedy_pattern(lengths, available, remaining, capacity)
            used = np.flatnonzero(pattern)
            bottleneck = used[np.argmin(remaining[used] / pattern[used])]
            self.patterns[i], self.uses[i] = (
                pattern,
                remaining[bottleneck] / pattern[bottleneck],
            )
            remaining = np.maximum(remaining - self.uses[i] * pattern, 0)
            available[bottleneck] = 0
        # Perturb the solution to break ties in the ratio test, which could make the simplex cycle.
        self.uses += np.random.default_rng(0).uniform(1e-8, 1e-7, len(lengths))
        self._inverse = np.linalg.inv(self.patterns)
        self.prices = self._inverse.sum(axis=1)
        # Buffer rank-one updates to the inverse so they can be applied as one matrix product.
        self._rows, self._directions = np.zeros((2, _PIVOTS_PER_UPDATE, len(lengths)))
        self._n_waiting = 0

    @property
    def n_sequences(self) -> float:
        return float(self.uses.sum())

    def improve(self, columns: np.ndarray) -> bool:
        """Pivot in each column whose reduced cost is still negative; return whether any entered."""
        gains = columns @ self.prices - 1
        candidates = np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains > _EPSILON)
        ]
        improved = False
        for column in columns[candidates]:
            if (gain := column @ self.prices - 1) > _EPSILON:
                self._pivot(column, gain)
                improved = True
        return improved

    def _pivot(self, column: np.ndarray, gain: float) -> None:
        used = np.flatnonzero(column)
        rows = self._rows[: self._n_waiting]
        directions = self._directions[: self._n_waiting]
        direction = (
            column[used] @ self._inverse[used]
            - (rows[:, used] @ column[used]) @ directions
        )
        decreasing = np.flatnonzero(direction > _EPSILON)
        leaving = decreasing[np.argmin(self.uses[decreasing] / direction[decreasing])]
        step = max(self.uses[leaving], 0) / direction[leaving]
        row = (self._inverse[:, leaving] - directions[:, leaving] @ rows) / direction[
            leaving
        ]

        self.uses -= step * direction
        self.patterns[leaving], self.uses[leaving] = column, step
        self.prices -= gain * row
        direction[leaving] -= 1
        self._rows[self._n_waiting], self._directions[self._n_waiting] = row, direction
        self._n_waiting = (self._n_waiting + 1) % _PIVOTS_PER_UPDATE
        if not self._n_waiting:
            self._inverse -= self._rows.T @ self._directions


def _volume_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> float:
    """Bound the sequence count by total piece length plus unavoidable waste next to long pieces."""
    histogram = np.bincount(lengths, counts, capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    waste = np.cumsum(gaps * (histogram[capacity - gaps] - histogram[gaps]))
    return float(histogram @ np.arange(capacity + 1) + waste.max()) / capacity


def _find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length by solving one unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(lengths[0], capacity + 1):
        longest_first = slice(n_fitting[space] - 1, None, -1)
        values = best_value[space - lengths[longest_first]] + prices[longest_first]
        if values[best := values.argmax()] > 0:
            best_value[space], last_piece[space] = (
                values[best],
                n_fitting[space] - 1 - best,
            )

    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(unfilled := np.flatnonzero(last_piece[free_space] >= 0)):
        added = last_piece[free_space[unfilled]]
        patterns[unfilled, added] += 1
        free_space[unfilled] -= lengths[added]
    return patterns


def _pack_greedily(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while counts.any():
        pattern = _build_greedy_pattern(lengths, counts, counts, capacity)
        uses = int((counts[pattern > 0] // pattern[pattern > 0]).min())
        counts = counts - uses * pattern
        yield pattern, uses


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, remaining: np.ndarray, space: int
) -> np.ndarray:
    """Pack the longest pieces that fit, preferring a pair that exactly fills the final gap."""
    pattern = np.zeros(len(lengths), np.int64)
    while len(fitting := np.flatnonzero((pattern < available) & (lengths <= space))):
        selected = fitting[-1]
        if pattern.any() and lengths[selected] < space:
            histogram = np.zeros(space + 1)
            histogram[lengths[fitting]] = remaining[fitting]
            if (
                pairs := np.minimum(
                    remaining[fitting], histogram[space - lengths[fitting]]
                )
            ).any():
                selected = fitting[pairs.argmax()]
        pattern[selected] += 1
        space -= lengths[selected]
    return pattern
