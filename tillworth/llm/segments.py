"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    first: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal-scoring segment.

    ``hits`` holds the positive-scoring (position, score) pairs in ascending position order. Every other position
    scores ``gap_score``, which is negative. Each candidate links to the nearest earlier candidate that starts at a
    lower cumulative score, which avoids redundant rescans.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = total + gap_score * (position - end)
        total, end = total_before + score, position + 1
        lower_index = len(candidates) - 1
        while lower_index >= 0:
            if candidates[lower_index].total_before >= total_before:
                lower_index = candidates[lower_index].lower
            elif candidates[lower_index].total_after < total:
                start, _, total_before, _, next_lower_index = candidates[lower_index]
                del candidates[lower_index:]
                lower_index = next_lower_index
            else:
                break
        candidates.append(_Candidate(start, end, total_before, total, lower_index))
    return [
        (segment.first, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
