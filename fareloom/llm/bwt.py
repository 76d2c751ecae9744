"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

Uses the construction of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) update
of Cox, Garofalo, Rosone and Sciortino (2016). Columns are processed from last to first, and each
iteration inserts one symbol per string. Suffixes are never compared directly: a new suffix's row
comes from the rank of its symbol in the partial BWT, and its LCP values from range minima between
occurrences of that symbol. Each iteration reads both arrays sequentially from one pair of files
and writes them to another.
"""

from collections.abc import Callable
from contextlib import ExitStack
from io import BytesIO
from typing import BinaryIO, NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays with one row per suffix in sorted order, empty suffixes first."""

    # Symbol preceding the suffix, or zero if the suffix is a whole string.
    symbols: np.ndarray
    # Length of the longest common prefix with the previous row, capped at the maximum LCP.
    lcp: np.ndarray
    # Row index of each whole string.
    string_rows: np.ndarray


class _Insertions(NamedTuple):
    """One new suffix per active string, sorted by row, with its LCP against both adjacent rows."""

    strings: np.ndarray
    rows: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


class _FileBackedArray:
    """An array double-buffered across two sequential files and rewritten on each iteration."""

    def __init__(self, files: list[BinaryIO], data_type: np.dtype):
        self._source, self._target = files
        self._data_type = data_type

    def read(self, count: int) -> np.ndarray:
        self._source.seek(0)
        return np.frombuffer(
            self._source.read(count * self._data_type.itemsize), self._data_type
        )

    def merge(
        self, is_existing: np.ndarray, rows: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        """Return the array with ``values`` inserted at ``rows``, padded with one trailing zero."""
        merged = np.zeros(len(is_existing) + 1, self._data_type)
        merged[:-1][is_existing] = self.read(len(is_existing) - len(rows))
        merged[rows] = values
        return merged

    def write(self, values: np.ndarray) -> None:
        self._target.seek(0)
        self._target.write(values.data)
        self._source, self._target = self._target, self._source


def build_transform(
    symbols: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    open_file: Callable[[], BinaryIO] = BytesIO,
) -> BurrowsWheelerTransform:
    """Build the BWT of the strings delimited by ``offsets``. Requires at least one string."""
    lengths = np.diff(offsets)
    pending = _Insertions(*[np.zeros(0, np.int64)] * 4)
    num_active = 0
    size = 0
    with ExitStack() as stack:
        symbol_store, lcp_store = (
            _FileBackedArray(
                [stack.enter_context(open_file()) for _ in range(2)], data_type
            )
            for data_type in (symbols.dtype, np.min_scalar_type(max_lcp))
        )
        for column in range(lengths.max(), -1, -1):
            new_strings = np.flatnonzero(lengths == column)
            insertions = _with_empty_suffixes(pending, new_strings, num_active)
            num_active, size = num_active + len(new_strings), size + len(
                insertions.rows
            )
            is_existing = np.ones(size, bool)
            is_existing[insertions.rows] = False

            preceding = (
                symbols[offsets[insertions.strings] + (column - 1)] if column else 0
            )
            bwt = symbol_store.merge(is_existing, insertions.rows, preceding)[:-1]
            lcp = lcp_store.merge(is_existing, insertions.rows, insertions.lcp_above)
            lcp[insertions.rows + 1] = insertions.lcp_below
            symbol_store.write(bwt)
            lcp_store.write(lcp[:-1])
            if column:
                pending = _extend_suffixes(insertions, bwt, lcp, ~is_existing, max_lcp)
    return BurrowsWheelerTransform(
        bwt, lcp[:-1], insertions.rows[np.argsort(insertions.strings)]
    )


def _with_empty_suffixes(
    pending: _Insertions, new_strings: np.ndarray, num_active: int
) -> _Insertions:
    """Add an empty suffix for each new string, after the existing empty suffixes.

    Rows in ``pending`` are relative to the end of the empty suffixes.
    """
    empty = _Insertions(
        new_strings,
        num_active + np.arange(len(new_strings)),
        0 * new_strings,
        0 * new_strings,
    )
    shifted = pending._replace(rows=pending.rows + (num_active + len(new_strings)))
    return _Insertions(*map(np.concatenate, zip(empty, shifted)))


def _extend_suffixes(
    insertions: _Insertions,
    bwt: np.ndarray,
    lcp: np.ndarray,
    is_new: np.ndarray,
    max_lcp: int,
) -> _Insertions:
    """Compute the row and LCP values of each inserted suffix extended left by one symbol.

    The row is that symbol's position in a counting sort of the BWT (the LF mapping). The LCP with
    an adjacent row starting with the same symbol is one plus the LCP of the two shorter suffixes.
    """
    symbol_order = np.argsort(bwt, kind="stable")
    next_rows = np.flatnonzero(is_new.take(symbol_order, mode="wrap"))
    strings = insertions.strings[np.argsort(bwt[insertions.rows], kind="stable")]
    range_min = _RangeMinTable(lcp)
    rows = symbol_order[next_rows]

    def compute_extended_lcp(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(rows), lcp.dtype)
        matches = np.flatnonzero((bwt[upper] == bwt[lower]) & (upper < lower))
        lengths[matches] = (
            np.minimum(range_min.between(upper[matches], lower[matches]), max_lcp - 1)
            + 1
        )
        return lengths

    above, below = (
        symbol_order.take(next_rows + step, mode="clip") for step in (-1, 1)
    )
    return _Insertions(
        strings,
        next_rows,
        compute_extended_lcp(above, rows),
        compute_extended_lcp(rows, below),
    )


class _RangeMinTable:
    """Sparse table for range minimum queries. Level ``k`` covers ranges of ``2 ** k`` values."""

    def __init__(self, values: np.ndarray):
        self._levels = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._levels[0] = values
        for level, next_level in enumerate(self._levels[1:]):
            step = 1 << level
            values = np.minimum(
                values[:-step], values[step:], out=next_level[: len(values) - step]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, excluding its start and including its end."""
        level = np.frexp(ends - starts)[1] - 1
        levels = self._levels
        return np.minimum(
            levels[level, starts + 1], levels[level, ends + 1 - (1 << level)]
        )


def suffix_positions(bwt: BurrowsWheelerTransform, offsets: np.ndarray) -> np.ndarray:
    """Recover the suffix array: the start of each non-empty suffix in the concatenated symbols."""
    rows = bwt.string_rows
    cursors = offsets[:-1]
    num_strings = len(offsets) - 1
    has_symbol = np.ones(len(bwt.symbols), bool)
    has_symbol[rows] = False
    symbol_order = np.argsort(bwt.symbols, kind="stable")
    inverse_lf = symbol_order[has_symbol[symbol_order]]
    positions = np.empty(len(inverse_lf), np.int64)
    while (is_active := rows >= num_strings).any():
        rows = rows[is_active] - num_strings
        cursors = cursors[is_active]
        positions[rows] = cursors
        rows, cursors = inverse_lf[rows], cursors + 1
    return positions
