"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 * 1024 * 1024


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, end) ranges. A range exceeds ``limit`` by at most its last item's size."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return zip(starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``size`` bytes of ``text`` each, to bound task memory."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return all words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive matrix rows into binary values, with ``sizes`` giving the number of rows per value."""
    offsets = (sizes_to_offsets(sizes) * rows.shape[1] * rows.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())],
    )


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    values, value_set = (
        pa.array(arr) if isinstance(arr, np.ndarray) else arr
        for arr in (values, value_set)
    )
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word. Words must not be empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    padded = words.buffers()[2].to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    # Read each word in 8-byte blocks, mix each block with its distance from the end of the word, and sum the results.
    block_counts = (np.diff(offsets) + 7) // 8
    block_offsets = sizes_to_offsets(block_counts)[:-1]
    starts = np.repeat(offsets[:-1] - 8 * block_offsets, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining = (np.repeat(offsets[1:], block_counts) - starts).astype(np.uint64)
    blocks = uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(splitmix64(blocks ^ splitmix64(remaining)), block_offsets)


class WordIndex:
    """Vocabulary lookup like :func:`lookup_indices`, with a hash table built once and reused across chunks."""

    def __init__(self, vocabulary: pa.Array):
        self.known = vocabulary
        self.hashes = pd.Index(hash_words(vocabulary))

    def positions(self, words: pa.Array) -> np.ndarray:
        if self.hashes.empty or not self.hashes.is_unique:
            return lookup_indices(words, self.known)
        encoded = words.dictionary_encode()
        indices = self.hashes.get_indexer(hash_words(encoded.dictionary))
        is_match = pc.equal(self.known.take(np.maximum(indices, 0)), encoded.dictionary)
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)[
            encoded.indices.to_numpy()
        ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array. Values must not be null."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split an array into binary values at the given element offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of the integers or booleans between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])
