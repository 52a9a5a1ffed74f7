"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence index within its text. A sketch samples the labelled
shingles with the lowest hashes and lists them in text order. Two sketches match only if the texts
share those shingles with the same multiplicity and order, so Order MinHash approximates edit
similarity, whereas plain MinHash measures only set similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm import ragged
from martwright.llm.words import ALPHANUMERIC, Words, mix64, sequence_hashes

POSITION_MASK = np.uint64(0xFFFFFFFF)
TAKEN_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Shingles:
    """Hashed shingles for a batch of texts, in text order. Each text has at least one."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build shingles from lowercased words. A text with too few words becomes one shingle."""
        words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
        widths = np.minimum(words.counts, shingle_words)
        counts = words.counts - widths + 1
        starts = ragged.ranges(words.bounds[:-1], counts)
        hashes = sequence_hashes(words.hashes(), starts, np.repeat(widths, counts))
        bounds = ragged.bounds_from_lengths(counts)
        # Hash the bytes of texts with no words so that they do not all collide.
        wordless_indices = np.flatnonzero(widths == 0)
        offsets = words.texts.offsets
        full_texts = Words(
            words.texts,
            offsets[wordless_indices],
            offsets[wordless_indices + 1],
            bounds,
        )
        hashes[bounds[wordless_indices]] = full_texts.hashes()
        return cls(hashes, bounds)

    def labelled(self) -> np.ndarray:
        """Hash each shingle together with its occurrence index within its text."""
        keys = self.hashes + mix64(
            ragged.parent_indices(np.diff(self.bounds)).view(np.uint64)
        )
        order = np.argsort(keys)
        _, run_lengths = ragged.runs(keys[order])
        repeated = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
        repeated = repeated[np.argsort(keys[repeated], kind="stable")]
        occurrence = np.zeros(len(keys), np.uint64)
        occurrence[repeated] = ragged.ranges(0, run_lengths[run_lengths > 1])
        return mix64(self.hashes + occurrence)

    def sketches(self, n_sketches: int, sample_size: int) -> np.ndarray:
        """Return sketch hashes as a matrix with one row per text and one column per sketch."""
        starts = self.bounds[:-1]
        counts = np.diff(self.bounds)
        positions = ragged.ranges(0, counts).view(np.uint64)
        labelled_hashes = self.labelled()
        sketches = []
        for seed in mix64(np.arange(n_sketches, dtype=np.uint64)):
            # Pack the rank in the high bits and the position in the low bits so one min gives both.
            ranks = labelled_hashes * (seed | np.uint64(1))
            ranks &= ~POSITION_MASK
            ranks |= positions
            sample = []
            for _ in range(sample_size):
                min_positions = (
                    np.minimum.reduceat(ranks, starts) & POSITION_MASK
                ).view(np.int64)
                sample.append(starts + np.minimum(min_positions, counts - 1))
                ranks[sample[-1]] = TAKEN_SENTINEL
            sketch = np.full(len(starts), seed)
            for shingle in self.hashes[np.sort(sample, axis=0)]:
                sketch = mix64(sketch + shingle)
            sketches.append(sketch)
        return np.column_stack(sketches).view(np.int64)
