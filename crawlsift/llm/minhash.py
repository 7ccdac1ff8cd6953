"""Executor-side routines for shingling, MinHash signatures and exact blockwise set comparison.

A shingle is represented by a 64-bit hash of its words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crawlsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_chunk_bounds,
    hash_words,
    sizes_to_offsets,
    lookup_indices,
    splitmix64,
    split_words,
)

# Number of shingles min-hashed per block, small enough to fit in the CPU cache.
SHINGLE_BLOCK_SIZE = 1 << 15
# Number of shared shingles per matrix multiplication.
MATMUL_BLOCK_COLUMNS = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection with MinHash LSH.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no band with probability (1 - s ** rows) ** bands. With the defaults, this false
    negative rate is 3e-6 at 0.8 and 2e-9 at 0.85. Lower thresholds need more bands or fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles, bands and rows must be positive, and the percentage from 1 to 100"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values required to keep a candidate pair.

        The cutoff is five standard deviations below the expected count for a pair at the similarity threshold.
        """
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        return math.floor(
            num_hashes * threshold
            - 5 * math.sqrt(num_hashes * threshold * (1 - threshold))
        )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated into one array, and the size of each set.

    A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
    """
    words, doc_indices = split_words(texts)
    hashes = hash_words(words)
    offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        np.copyto(
            shingles[:-step],
            splitmix64(shingles[:-step]) + hashes[step:],
            where=doc_indices[:-step] == doc_indices[step:],
        )
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        sorted_shingles = np.sort(
            shingles[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )
        )
    return np.concatenate(shingle_sets), np.array(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def compute_sketches(
    texts: pa.Array, config: MinHashConfig
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's shingle count, 128-bit shingle set ``digest``, LSH band hashes and ``signature``.

    The signature stores the low byte of each MinHash value.
    """
    shingles, sizes = build_shingle_sets(texts, config.shingle_words)
    non_empty = sizes > 0
    num_hashes = config.bands * config.rows
    min_hashes = np.zeros((len(sizes), num_hashes), np.uint32)
    digests = np.zeros((len(sizes), 2), np.uint64)
    if non_empty.any():
        starts = sizes_to_offsets(sizes[non_empty])[:-1]
        min_hashes[non_empty] = _compute_min_hashes(
            shingles, sizes[non_empty], num_hashes, config.seed
        )
        digests[non_empty] = np.stack(
            [
                np.add.reduceat(splitmix64(keys), starts)
                for keys in (shingles, ~shingles)
            ],
            axis=1,
        )
    band_hashes = np.tile(
        splitmix64(np.arange(config.bands, dtype=np.uint64)), (len(sizes), 1)
    )
    for row in range(config.rows):
        band_hashes = splitmix64(band_hashes + min_hashes[:, row :: config.rows])
    return {
        "n_shingles": sizes,
        "digest": to_binary_array(digests, np.ones_like(sizes)),
        "bands": to_list_array(
            band_hashes.view(np.int64).ravel(), np.full(len(sizes), config.bands)
        ),
        "signature": to_binary_array(min_hashes.astype(np.uint8), np.ones_like(sizes)),
    }


def _compute_min_hashes(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash values using the universal hash functions (a * x + b) mod 2 ** 32, with odd a."""
    multipliers, increments = np.random.default_rng(seed).integers(
        0, 2**32, (2, num_hashes), np.uint32
    )
    keys = (splitmix64(shingles) >> 32).astype(np.uint32)
    offsets = sizes_to_offsets(sizes)
    min_hashes = np.empty((num_hashes, len(sizes)), np.uint32)
    for start, end in iter_chunk_bounds(sizes, SHINGLE_BLOCK_SIZE):
        block_keys = keys[offsets[start] : offsets[end]]
        set_starts = offsets[start:end] - offsets[start]
        hashes = np.empty_like(block_keys)
        for block_min_hashes, multiplier, increment in zip(
            min_hashes[:, start:end], multipliers | 1, increments
        ):
            np.multiply(block_keys, multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, set_starts, out=block_min_hashes)
    return min_hashes.T


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Count the matching MinHash values in each pair of signatures."""
    left_bytes, right_bytes = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint8) for side in (left, right)
    )
    return pa.array(
        (left_bytes == right_bytes).reshape(len(left), -1).sum(axis=1), pa.int32()
    )


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left set with every right set by multiplying indicator matrices."""
    elements = [side.flatten().to_numpy() for side in (left, right)]
    row_indices = [side.value_parent_indices().to_numpy() for side in (left, right)]
    shared, first_indices, _ = np.intersect1d(*elements, return_indices=True)
    sizes = np.zeros((len(left), len(right)), np.int32)
    if not len(shared):
        return sizes

    # Order columns by first occurrence so that adjacent columns belong to the same few sets.
    column_indices = [
        lookup_indices(values, shared[np.argsort(first_indices)]) for values in elements
    ]
    blocks = [
        _iter_dense_blocks(rows, columns, len(shared))
        for rows, columns in zip(row_indices, column_indices)
    ]
    for (left_rows, left_block), (right_rows, right_block) in zip(*blocks):
        sizes[np.ix_(left_rows, right_rows)] += (left_block @ right_block.T).astype(
            np.int32
        )
    return sizes


def _iter_dense_blocks(
    rows: np.ndarray, columns: np.ndarray, num_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the non-empty row indices and dense values of each column block of a sparse 0/1 matrix.

    Entries with column index -1 are skipped.
    """
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    offsets = np.searchsorted(
        columns, range(0, num_columns + MATMUL_BLOCK_COLUMNS, MATMUL_BLOCK_COLUMNS)
    )
    for start, end in pairwise(offsets):
        non_empty_rows, local_rows = np.unique(rows[start:end], return_inverse=True)
        block = np.zeros((len(non_empty_rows), MATMUL_BLOCK_COLUMNS), np.float32)
        block[local_rows, columns[start:end] % MATMUL_BLOCK_COLUMNS] = 1
        yield non_empty_rows, block


def find_spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components with union-find and return one edge from each non-root label to its root.

    ``adjacency[i, j]`` marks an edge between labels ``left[i]`` and ``right[j]``.
    """
    labels, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    src = node_ids[rows]
    dst = node_ids[len(left) + columns]
    roots = np.arange(len(labels))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    non_root = labels != labels[roots]
    return labels[non_root], labels[roots][non_root]
