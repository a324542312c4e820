"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    """A candidate maximal segment.

    ``low`` and ``high`` are the prefix sums at its start and end. ``lower`` is the index of the nearest preceding
    candidate with a smaller ``low``, or -1 if there is none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and total score of every maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either side of it.
    No segment has a prefix or suffix that sums to zero, so ties are resolved in favor of shorter segments.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_CandidateSegment] = []
    for index, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, previous_index = index, len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.low < low:
                if previous.high >= high:
                    break
                start, low = previous.start, previous.low
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(
            _CandidateSegment(start, index + 1, low, high, previous_index)
        )
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
