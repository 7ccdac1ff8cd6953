"""Align two tokenizations of the same bytes using a galloping search along diagonals.

Each tokenization is an ascending array of token end offsets. While tokens match one to one, token ``i`` of A ends at
the same offset as token ``i + shift`` of B. These runs are skipped by comparing the arrays at that shift in blocks that
double in size. At a mismatch, the irregular (not one-to-one) group is scanned token by token until the end offsets
match again, which gives the next shift.

The bytes are split into independent segments at token boundaries known to be shared by both tokenizations. Each step is
vectorized across all segments.
"""

from typing import NamedTuple

import numpy as np


class Links(NamedTuple):
    """Pairs of overlapping tokens, stored as parallel index arrays ``a`` and ``b``."""

    a: np.ndarray
    b: np.ndarray


def align_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, segment_starts: Links
) -> tuple[Links, Links]:
    """Return all links in two sets: the final link of each group, in order, and the inner links of irregular groups."""
    positions, shifts = segment_starts.a, segment_starts.b - segment_starts.a
    stops, inner_links = np.append(positions[1:], len(ends_a))[: len(positions)], [
        Links(positions[:0], positions[:0])
    ]
    while len(positions):
        positions = _skip_matches(ends_a, ends_b, positions, shifts, stops)
        positions, shifts, stops = (
            values[positions < stops] for values in (positions, shifts, stops)
        )
        positions, shifts = _align_irregular_groups(
            ends_a, ends_b, positions, shifts, inner_links
        )

    inner_links = Links(*map(np.concatenate, zip(*inner_links)))
    a_ends_first = ends_a[inner_links.a] < ends_b[inner_links.b]
    final_links = Links(
        _complement_indices(inner_links.a[a_ends_first], len(ends_a)),
        _complement_indices(inner_links.b[~a_ends_first], len(ends_b)),
    )
    return final_links, inner_links


def _skip_matches(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the index in A of each segment's next mismatch, or an index at or past its stop if there is none.

    Whole blocks are compared because the last end offsets alone could match again after an irregular group.
    """
    positions, active, block_size = (
        positions.copy(),
        np.flatnonzero(positions < stops),
        1,
    )
    while len(active):
        block = positions[active] + np.arange(block_size)[:, None]
        is_match = ends_a.take(block, mode="clip") == ends_b.take(
            block + shifts[active], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(is_match).sum(axis=0)
        positions[active] += match_lengths
        active = active[
            (match_lengths == block_size) & (positions[active] < stops[active])
        ]
        block_size = 2 * block_size
    return positions


def _align_irregular_groups(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    inner_links: list[Links],
) -> tuple[np.ndarray, np.ndarray]:
    """Align one irregular group per segment, appending to ``inner_links``. Return the next positions and shifts."""
    final_links = Links(positions.copy(), positions + shifts)
    active = np.arange(len(positions))
    a, b = positions, positions + shifts
    while len(active):
        inner_links.append(Links(a, b))
        a_ends_first = ends_a[a] < ends_b[b]
        a, b = a + a_ends_first, b + ~a_ends_first
        final_links.a[active], final_links.b[active] = a, b
        unaligned = np.flatnonzero(ends_a[a] != ends_b[b])
        active = active[unaligned]
        a = a[unaligned]
        b = b[unaligned]
    return final_links.a + 1, final_links.b - final_links.a


def _complement_indices(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.ones(size, bool)
    mask[indices] = False
    return np.flatnonzero(mask)
