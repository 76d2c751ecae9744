"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of integer symbols.

The search hashes the last block of a sliding window and looks up a safe skip distance in a shift
table. When the shift is zero, the block hash selects a bucket of candidate patterns, a prefix hash
filters that bucket, and the remaining candidates are verified symbol by symbol
(Wu and Manber, 1994).
"""

import numpy as np

from fareloom.llm.arrays import expand_ranges

_BLOCK_SYMBOLS = 3
# Positions per lane. The sequence is split into lanes whose windows advance in one vectorised step.
_LANE_SIZE = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BITS = 32


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Hash the ``length`` symbols preceding each offset in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class WuManber:
    """Multi-pattern matcher for ``patterns``, a matrix with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(_BLOCK_SYMBOLS, (self.length + 1) // 2)
        self._bits = min(max((16 * num_patterns).bit_length(), 16), 26)

        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(symbols, ends - shift)] = shift

        keys = self._bucket_key(symbols, ends)
        self._bucket_members = np.argsort(keys).astype(np.int32)
        self._bucket_keys = keys[self._bucket_members]

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, ends, self._block, self._bits)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return keys that sort windows by last-block hash, then by prefix hash."""
        prefix_hash = _hash_windows(
            symbols, ends - self._block, self.length - self._block, _PREFIX_BITS
        )
        return self._block_hash(symbols, ends) << _PREFIX_BITS | prefix_hash

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match, including overlaps."""
        ends = self.stops(symbols)
        keys = self._bucket_key(symbols, ends)
        lower, upper = (
            np.searchsorted(self._bucket_keys, keys, side) for side in ("left", "right")
        )
        window_idx, member_idx = expand_ranges(lower, upper)
        starts = ends[window_idx] - self.length
        pattern_ids = self._bucket_members[member_idx]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the end offsets of candidate windows, i.e. those with a zero shift."""
        ends = np.arange(self.length, len(symbols) + 1, _LANE_SIZE)
        limits = np.minimum(ends + _LANE_SIZE, len(symbols) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hash(symbols, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidate_ends)
