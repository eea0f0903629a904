"""Index arithmetic for ragged arrays, which tasks store as a flat array plus row sizes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing: 2**64 divided by the golden ratio, an odd multiplier that mixes every bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows. A batch may exceed `target_size` by less than its last row's size."""
    batch_ids = sizes_to_offsets(sizes)[:-1] // target_size
    for start, stop in pairwise([*find_run_starts(batch_ids).tolist(), len(sizes)]):
        yield slice(start, stop)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash unsigned 64-bit keys into `2**bits` buckets."""
    return (keys * HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's values into an Arrow binary array, one element per row."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def from_binary(
    rows: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary or string array into flat values and row sizes. The input must not contain nulls."""
    dtype = np.dtype(dtype)
    if not len(rows):
        return np.empty(0, dtype), np.empty(0, np.int64)
    rows = rows.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, rows.offset * 8)
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // dtype.itemsize,
    )
