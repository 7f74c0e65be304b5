"""Utilities for ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Empty rows sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array containing the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    strings: pa.Array, dtype: str | np.dtype = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array with no nulls. Inverse of ``to_binary``."""
    strings = strings.cast(pa.large_binary())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )
    raw_bytes = np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    return (
        raw_bytes.view(dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
