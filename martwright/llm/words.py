"""Vectorised word tokenisation and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm import ragged
from martwright.llm.texts import TextBytes

# Lookup tables of word bytes: anything but ASCII whitespace, or letters, digits and non-ASCII bytes.
NON_SPACE_LOOKUP = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The mask at index n keeps the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `texts`. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    texts: TextBytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_lookup: bytes) -> "Words":
        """Tokenise each text into maximal runs of word bytes."""
        text_bytes = TextBytes.of(texts)
        is_word_byte = text_bytes.mapped(word_byte_lookup).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            text_bytes, starts, ends, np.searchsorted(starts, text_bytes.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_idx = ragged.ranges(0, n_blocks)
        offsets = np.repeat(self.starts, n_blocks) + 8 * block_idx
        blocks = (
            self.texts.eights()[offsets]
            & LOW_BYTE_MASKS[(np.repeat(self.ends, n_blocks) - offsets).clip(0, 8)]
        )
        mixed = mix64(blocks + block_idx.view(np.uint64) * np.uint64(GOLDEN_GAMMA))
        return mix64(
            ragged.sums(mixed, ragged.bounds_from_lengths(n_blocks))
            + lengths.view(np.uint64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each slice of `hashes`, independent of its offset in the array.

    Uses a polynomial rolling hash over prefix sums, so the cost does not depend on slice length.
    """
    base = GOLDEN_GAMMA * (8 * seed + 1) % 2**64
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix64(hashes + np.uint64(seed)) * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
