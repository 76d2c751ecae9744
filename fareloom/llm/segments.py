"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_through: float
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1. Following these
    # back-pointers instead of scanning the list keeps the search linear.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by start."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i in positive_indices.tolist():
        total_before = prefix_sums.item(i)
        total_through = prefix_sums.item(i + 1)
        start, prev_idx = i, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].total_before >= total_before:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].total_through >= total_through:
                break
            previous = candidates[prev_idx]
            del candidates[prev_idx:]
            start = previous.start
            total_before = previous.total_before
            prev_idx = previous.lower
        candidates.append(
            _Candidate(start, i + 1, total_before, total_through, prev_idx)
        )
    return [
        Segment(c.start, c.end, c.total_through - c.total_before) for c in candidates
    ]
