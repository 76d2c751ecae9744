"""Content-defined chunking, so that identical byte windows can be routed to the same partition.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends
only on the window's bytes. Adjacent windows usually share an anchor, and each run of such windows
forms a fragment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareloom.llm.arrays import expand_ranges, flatten_bytes

_WINDOWS_PER_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Text fragments that together contain every window exactly once."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    # Whether the anchor occurs more than once. If not, the fragment has no duplicate windows.
    recurs: np.ndarray


def split_into_fragments(texts: pa.Array, window: int, anchor_bytes: int) -> Fragments:
    """Split ``texts`` into fragments, each shorter than two windows."""
    data, offsets = flatten_bytes(texts)
    max_windows = window - anchor_bytes + 1
    empty = np.zeros(0, np.int64)
    batches = [(empty, empty, empty), *_anchor_changes(data, window, anchor_bytes)]
    changes, anchors, occurrences = map(np.concatenate, zip(*batches))

    # Also split runs after each text's last window, and drop windows that span two texts.
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([changes, offsets, window_ends]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[rows]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    rows = rows[in_bounds]

    run_idx, part_idx = expand_ranges(
        0 * starts, (ends - starts + max_windows - 1) // max_windows
    )
    starts = starts[run_idx] + part_idx * max_windows
    rows = rows[run_idx]
    last_window_starts = np.minimum(starts + max_windows, ends[run_idx]) - 1
    return Fragments(
        rows,
        starts - offsets[rows],
        last_window_starts - starts + window,
        anchors[np.searchsorted(changes, starts, "right") - 1],
        np.searchsorted(occurrences, last_window_starts)
        > np.searchsorted(occurrences, starts),
    )


def _anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield, per CPU-cache-sized batch, the positions where the anchor changes, the new anchors,
    and the positions of windows that start with their anchor.
    """
    prev_anchor = None
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _hashes(
            data[start : start + _WINDOWS_PER_STEP + window - 1], anchor_bytes
        )
        anchors = _extend_by_doubling(hashes, 1, window - anchor_bytes + 1, np.minimum)
        changes = np.flatnonzero(
            np.append(anchors[0] != prev_anchor, anchors[1:] != anchors[:-1])
        )
        prev_anchor = anchors[-1]
        occurrences = np.flatnonzero(hashes[: len(anchors)] == anchors)
        yield start + changes, anchors[changes], start + occurrences


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position."""
    width = min(1 << size.bit_length() - 1, 8)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    combined = _extend_by_doubling(
        words, width, size, lambda left, right: _mix_hash(left) + right
    )
    return (_mix_hash(combined) * _HASH_MULTIPLIER).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _extend_by_doubling(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``target_span`` elements by doubling."""
    while step := min(span, target_span - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
