"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets (``bounds``).

List ``i`` of a ragged array is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def to_lists(bounds: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric Arrow list array. Null lists count as empty."""
    return (
        lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def to_struct(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def pack(values: np.ndarray) -> bytes:
    """Serialise non-negative integers in the smallest dtype that fits, followed by its byte width.

    Spark transfers a binary value in a single copy, but converts an array element by element.
    """
    dtype = np.min_scalar_type(int(values.max(initial=0)))
    return values.astype(dtype.newbyteorder("<"), copy=False).tobytes() + bytes(
        [dtype.itemsize]
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Deserialise the unsigned integers written by :func:`pack`."""
    data = packed.as_buffer()
    return np.frombuffer(data[:-1], dtype=f"<u{data[-1]}")
