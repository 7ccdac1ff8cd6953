"""Compute a sequence packing plan using only a histogram of piece lengths.

This is histogram packing by non-negative least squares (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). A *pattern* is up to three lengths that fill a sequence exactly. Pattern repeat counts are
fitted to the histogram and rounded, and the residual pieces are packed with best-fit decreasing.

Time, memory and plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Number of passes over all patterns, and gradient steps per pass. Pieces not covered by the fit become residuals.
SWEEPS, STEPS_PER_SWEEP = 12, 150


class PlacementRun(NamedTuple):
    """Placement of the pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    Each consecutive sequence from ``first_sequence`` receives ``copies`` pieces, placed contiguously from ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    offset: int
    copies: int
    by_pattern: bool


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(histogram: np.ndarray) -> list[PlacementRun]:
    """Return placement runs that cover every piece.

    ``histogram[n]`` is the number of pieces of length n, for n from 0 to the capacity. ``histogram[0]`` must be 0.
    """
    plan = _PackingPlan(histogram)
    patterns, repeats = fit_patterns(histogram)
    # Apply the integer repeat counts first, then round up fractions of at least 0.5, largest first, while pieces remain.
    integer_parts, fractional_parts = np.divmod(repeats, 1)
    for index in np.argsort(-integer_parts, kind="stable"):
        plan.repeat_pattern(patterns[index].tolist(), int(integer_parts[index]))
    for index in np.argsort(-fractional_parts, kind="stable")[
        : np.count_nonzero(fractional_parts >= 0.5)
    ]:
        plan.repeat_pattern(patterns[index].tolist(), 1)
    plan.pack_residuals()
    return plan.runs


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (zero-padded rows of three lengths) and repeat counts that best fit the histogram.

    The error at each length is measured in tokens, since long pieces are harder to place later. Only a few patterns can
    be active at once, so each sweep evaluates the gradient of every pattern but fits only the promising ones.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(SWEEPS):
        gains = np.where(
            histogram > 0,
            weights
            * (histogram - _count_pieces_by_length(patterns, repeats, len(histogram))),
            -np.inf,
        )
        gains[0] = 0
        new_patterns = sorted(
            _find_steepest_patterns(gains) - set(map(tuple, patterns.tolist()))
        )
        if not new_patterns:
            break
        patterns = np.vstack([patterns, new_patterns])
        repeats = np.append(repeats, np.zeros(len(new_patterns)))
        repeats = _solve_least_squares(patterns, repeats, histogram, weights)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_bins)


def _find_steepest_patterns(gains: np.ndarray) -> set[tuple[int, ...]]:
    """For each length with a positive gain, return the highest-gain pattern containing it, if its total is positive."""
    capacity, best_patterns = len(gains) - 1, set()
    for length in np.flatnonzero(gains > 0).tolist():
        remaining = capacity - length
        pair_gains = (
            gains[: remaining // 2 + 1] + gains[remaining::-1][: remaining // 2 + 1]
        )
        if gains[length] + pair_gains[shorter_length := int(pair_gains.argmax())] > 0:
            best_patterns.add(
                tuple(
                    sorted(
                        (length, remaining - shorter_length, shorter_length),
                        reverse=True,
                    )
                )
            )
    return best_patterns


def _solve_least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit non-negative repeat counts using projected gradient descent with momentum.

    Row sums of the normal matrix give a safe step size for each pattern.
    """
    first, second, third = patterns.T.copy()

    def sum_per_pattern(by_length: np.ndarray) -> np.ndarray:
        return by_length[first] + by_length[second] + by_length[third]

    step_sizes = 1 / sum_per_pattern(
        weights
        * _count_pieces_by_length(patterns, np.ones(len(patterns)), len(histogram))
    )
    lookahead = repeats
    for iteration in range(STEPS_PER_SWEEP):
        residual = histogram - _count_pieces_by_length(
            patterns, lookahead, len(histogram)
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + step_sizes * sum_per_pattern(weights * residual), 0
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


class _PackingPlan:
    """Accumulate placement runs, tracking the number of unplaced pieces of each length in ``left``."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.left = histogram.tolist()
        self.sequences = 0
        self.runs: list[PlacementRun] = []

    def repeat_pattern(self, pattern: list[int], repeats: int) -> None:
        """Fill up to ``repeats`` new sequences with a pattern, capped by the available pieces so none needs padding."""
        copies = {length: pattern.count(length) for length in pattern if length}
        if repeats := min(
            repeats, *(self.left[length] // count for length, count in copies.items())
        ):
            group = self._open(repeats)
            for length, count in copies.items():
                group = self._put(group, length, count, by_pattern=True)

    def pack_residuals(self) -> None:
        """Pack the remaining pieces with best-fit decreasing, placing pieces of equal length in bulk."""
        groups: list[_SequenceGroup] = []
        for length in range(self.capacity, 0, -1):
            while remaining := self.left[length]:
                index = bisect_left(groups, (length,))
                group = (
                    groups.pop(index)
                    if index < len(groups)
                    else self._open(max(remaining // (self.capacity // length), 1))
                )
                copies = min(group.room // length, remaining)
                num_used = min(group.count, remaining // copies)
                insort(
                    groups,
                    self._put(
                        group._replace(count=num_used), length, copies, by_pattern=False
                    ),
                )
                if num_used < group.count:
                    insort(
                        groups,
                        _SequenceGroup(
                            group.room, group.first + num_used, group.count - num_used
                        ),
                    )

    def _open(self, count: int) -> _SequenceGroup:
        self.sequences += count
        return _SequenceGroup(self.capacity, self.sequences - count, count)

    def _put(
        self, group: _SequenceGroup, length: int, copies: int, by_pattern: bool
    ) -> _SequenceGroup:
        end_rank = self.left[length]
        offset = self.capacity - group.room
        self.left[length] -= copies * group.count
        self.runs.append(
            PlacementRun(
                length,
                self.left[length],
                end_rank,
                group.first,
                offset,
                copies,
                by_pattern,
            )
        )
        return group._replace(room=group.room - copies * length)
