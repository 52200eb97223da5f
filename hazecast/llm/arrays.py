"""Flat NumPy views of Arrow string and list arrays, for vectorized batch processing.

Ragged data is stored as flat values plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets (prefix sums starting at 0)."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, stop)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_utf8_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each item's values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return to_binary_array(data, offsets).view(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_list_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating null lists as empty. Inverse of :func:`to_list_array`."""
    sizes = pc.list_value_length(values).fill_null(0)
    return np.asarray(pc.list_flatten(values)), sizes_to_offsets(np.asarray(sizes))
