"""Near-duplicate sequence detection using banded alignment.

The similarity of two sequences is the fraction of matching columns in their optimal alignment
by insertions and deletions: `common / (len(a) + len(b) - common)`, where `common` is the length of
their longest common subsequence. If no tokens are reordered, this is their Jaccard similarity.
"""

import math
from collections.abc import Sequence

import numpy as np

# Number of alignment matrix columns processed together as one bit vector.
STRIP_WIDTH = 2048

# Maximum total size, in bits, of the parity bitmaps for one group of sequences.
MAX_BITMAP_BITS = 1 << 26


def min_required_matches(length_a, length_b, threshold: float):
    """Return the minimum match count for sequences of these lengths to reach `threshold`."""
    return np.ceil((length_a + length_b) * threshold / (1 + threshold) - 1e-9).astype(
        np.int64
    )


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the exact similarity of the two sequences is at least `threshold`."""
    min_matches = int(min_required_matches(len(a), len(b), threshold))
    if min_matches > min(len(a), len(b)):
        return False
    for _ in ("prefix", "suffix"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        min_matches = min_matches - prefix_length
    if min_matches <= 0:
        return True
    return (
        count_banded_matches(
            a.tolist(), b.tolist(), len(a) - min_matches, len(b) - min_matches
        )
        >= min_matches
    )


def count_banded_matches(
    a: Sequence[int], b: Sequence[int], max_skips_a: int, max_skips_b: int
) -> int:
    """Count matches in the best banded alignment, using the bit-vector method (Hyyrö, 2004).

    The band covers every alignment that skips at most `max_skips_a` tokens of `a` and
    `max_skips_b` tokens of `b`.
    """
    carries = [0] * len(a)
    matches = 0
    for strip_start in range(0, len(b), STRIP_WIDTH):
        strip = b[strip_start : strip_start + STRIP_WIDTH]
        match_masks: dict[int, int] = {}
        for column, token in enumerate(strip):
            match_masks[token] = match_masks.get(token, 0) | 1 << column
        width = len(strip)
        unmatched_bits = full_mask = (1 << width) - 1
        for row in range(
            max(0, strip_start - max_skips_b),
            min(len(a), strip_start + width + max_skips_a),
        ):
            match_bits = unmatched_bits & match_masks.get(a[row], 0)
            sum_bits = unmatched_bits + match_bits + carries[row]
            carries[row] = sum_bits >> width
            unmatched_bits = (sum_bits | (unmatched_bits - match_bits)) & full_mask
        matches += width - unmatched_bits.bit_count()
    return matches


def find_spanning_edges(
    sequences: list[np.ndarray],
    group_ids: np.ndarray,
    sides: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return group ID pairs that form a spanning forest over the groups with similar sequences.

    If `sides` has two distinct values, only sequences on opposite sides are compared. Pairs already
    in the same connected component are skipped. Pairs whose parity bitmaps differ in more bits than
    the threshold allows are pruned, since each differing bit implies an unmatched token.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    bitmaps = _parity_bitmaps(sequences, lengths)
    is_self_join = sides.min() == sides.max()
    components, edges = group_ids.copy(), []
    for i in np.flatnonzero(sides == sides.min()):
        is_eligible = np.arange(len(sides)) > i if is_self_join else sides != sides[i]
        candidates = np.flatnonzero(is_eligible & (components != components[i]))
        min_matches = min_required_matches(lengths[i], lengths[candidates], threshold)
        hamming_distances = _count_bits(bitmaps[candidates] ^ bitmaps[i])
        slack = lengths[i] + lengths[candidates] - 2 * min_matches - hamming_distances
        for j in candidates[np.argsort(-slack)[: np.count_nonzero(slack >= 0)]]:
            if components[j] != components[i] and is_similar(
                sequences[i], sequences[j], threshold
            ):
                edges.append((int(group_ids[i]), int(group_ids[j])))
                components[components == components[j]] = components[i]
    return edges


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())


def _parity_bitmaps(sequences: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    n_bits = 64 * math.ceil(
        min(8 * lengths.max(), MAX_BITMAP_BITS / len(sequences)) / 64
    )
    parities = (
        np.bincount(sequence % n_bits, minlength=n_bits) & 1 for sequence in sequences
    )
    return np.array([np.packbits(bits.astype(bool)) for bits in parities]).view(
        np.uint64
    )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
