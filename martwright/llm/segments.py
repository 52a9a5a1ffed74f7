"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """Inclusive index range `first` to `last`, with the prefix sums `before` and `after` it."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(
    positive_items: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, in sequence order.

    A maximal segment starts and ends with a positive score, so the input lists only the positive
    items, each as (index, prefix sum before, prefix sum after).
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting prefix sum.
    # These back-pointers keep the search linear.
    predecessors: list[int] = []
    for index, before, after in positive_items:
        current = Segment(index, index, before, after)
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].before >= current.before:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or segments[prev_idx].after >= current.after:
                break
            current = Segment(
                segments[prev_idx].first, index, segments[prev_idx].before, after
            )
            merge_start = prev_idx
            prev_idx = predecessors[prev_idx]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(current)
        predecessors.append(prev_idx)
    return segments
