"""Executor-side helpers for representing ragged data as flat NumPy arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose ``sizes`` sum to at most ``limit`` plus one item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def batch_texts(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about ``batch_bytes``, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[batch_slice]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and each text's boundary offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(text) for text in texts])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one value to it."""
    mixed = (hashes + values + np.uint64(1)) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


class SortedLookupTable:
    """A read-only map from 64-bit keys to numbers, with vectorized lookups.

    A bitmap indexed by the keys' low bits filters out most missing keys before the binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]
        self.missing = missing
        self._in_use = np.zeros(8 << len(keys).bit_length(), bool)
        self._in_use[self._low_bits(keys)] = True

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        result = np.full(keys.size, self.missing, self.values.dtype)
        candidate_indices = np.flatnonzero(self._in_use[self._low_bits(keys)])
        candidate_keys = keys.ravel()[candidate_indices]
        positions = np.minimum(
            np.searchsorted(self.keys, candidate_keys), len(self.keys) - 1
        )
        result[candidate_indices] = np.where(
            self.keys[positions] == candidate_keys, self.values[positions], self.missing
        )
        return result.reshape(keys.shape)

    def _low_bits(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & len(self._in_use) - 1
