"""Conversions between variable-length Arrow arrays and flat NumPy views."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_SIZE = 4 * 1024 * 1024


def _offsets(values: pa.Array) -> np.ndarray:
    large_type_checks = (
        pa.types.is_large_string,
        pa.types.is_large_binary,
        pa.types.is_large_list,
    )
    dtype = (
        np.int64 if any(check(values.type) for check in large_type_checks) else np.int32
    )
    offsets = np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)


def bounded_slices(
    values: pa.Array, max_size: int = SLICE_SIZE
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` pairs of at most ``max_size`` string bytes or list elements.

    An oversized value gets its own slice. Structs are sized by their first field.
    """
    if not len(values):
        return
    start = 0
    offsets = _offsets(values.field(0) if pa.types.is_struct(values.type) else values)
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, values.slice(start, end - start)
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, ending with the total size."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and ``offsets``; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated values of ``lists`` and their offsets, ending with the total size."""
    offsets = _offsets(lists)
    return lists.values[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and ``offsets``; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order. Values must be below ``2 ** 31``."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open ranges, and also adjacent ones if ``touching`` is true."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = (
        starts[1:] > max_ends[:-1] if touching else starts[1:] >= max_ends[:-1]
    )
    return starts[np.r_[True, is_boundary]], max_ends[np.r_[is_boundary, True]]
