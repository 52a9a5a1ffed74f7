"""Helpers for ragged arrays stored flat, where list `i` is `values[bounds[i]:bounds[i + 1]]`."""

import numpy as np


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to boundary offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list independently of the others. Empty lists sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty])
    totals = np.zeros(len(bounds) - 1, non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))
