"""Language-agnostic quality signals that measure how closely a text resembles edited prose."""

import string

import numpy as np
import pyarrow as pa

from martwright.llm import ragged
from martwright.llm.words import ALPHANUMERIC, NON_SPACE_LOOKUP, Words, sequence_hashes

SENTENCE_TERMINATORS = ".!?"
PROSE_PUNCTUATION = ",;:'\"()-"

# Each class yields one signal: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": SENTENCE_TERMINATORS,
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": "".join(
        c
        for c in string.punctuation
        if c not in SENTENCE_TERMINATORS + PROSE_PUNCTUATION
    ),
}
NOT_LINE_BREAK = bytes(chr(byte) not in "\r\n" for byte in range(256))

# Length thresholds in bytes. Short words are a language-agnostic proxy for function words.
SHORT_WORD, LONG_WORD, SHORT_LINE = 3, 15, 30


def compute_quality_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text values keyed by signal name. Fractions with a zero denominator are 0."""
    words, tokens, lines = (
        Words.of(texts, b) for b in (ALPHANUMERIC, NON_SPACE_LOOKUP, NOT_LINE_BREAK)
    )
    text_bytes = words.texts
    n_bytes = np.maximum(np.diff(text_bytes.offsets), 1)
    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    line_lengths = lines.ends - lines.starts
    ends_sentence = np.isin(
        text_bytes.values[lines.ends - 1], list(SENTENCE_TERMINATORS.encode())
    )

    def byte_fraction(characters: str) -> np.ndarray:
        positions = np.flatnonzero(
            text_bytes.mapped(_build_byte_lookup(characters)).view(bool)
        )
        return np.diff(np.searchsorted(positions, text_bytes.offsets)) / n_bytes

    return {
        name: byte_fraction(characters) for name, characters in BYTE_CLASSES.items()
    } | {
        "log_words": np.log1p(words.counts),
        "words_per_token": words.counts / np.maximum(tokens.counts, 1),
        "word_length": _mean_per_text(word_lengths, words),
        "short_words": _mean_per_text(word_lengths <= SHORT_WORD, words),
        "long_words": _mean_per_text(word_lengths >= LONG_WORD, words),
        "log_line_length": np.log1p(_mean_per_text(line_lengths, lines)),
        "short_lines": _mean_per_text(line_lengths <= SHORT_LINE, lines),
        "finished_lines": _mean_per_text(ends_sentence, lines),
        "stuttered_words": _mean_per_text(_equals_previous(word_hashes, words), words),
        "repeated_lines": _duplicate_ngram_fraction(lines.hashes(), lines, 1),
        "repeated_words": _duplicate_ngram_fraction(word_hashes, words, 1),
        "repeated_triples": _duplicate_ngram_fraction(word_hashes, words, 3),
    }


def _build_byte_lookup(characters: str) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


def _mean_per_text(values: np.ndarray, tokens: Words) -> np.ndarray:
    return ragged.sums(values, tokens.bounds) / np.maximum(tokens.counts, 1)


def _equals_previous(hashes: np.ndarray, tokens: Words) -> np.ndarray:
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[ragged.runs(hashes, ragged.parent_indices(tokens.counts))[0]] = False
    return is_repeat


def _duplicate_ngram_fraction(
    hashes: np.ndarray, tokens: Words, width: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams (n = `width`) seen earlier in the same text."""
    counts = np.maximum(tokens.counts - width + 1, 0)
    if width > 1:
        hashes = sequence_hashes(
            hashes, ragged.ranges(tokens.bounds[:-1], counts), width
        )
    # Pack the text index into the high bits so one sort groups equal n-grams within each text.
    index_bits = np.uint64(len(counts).bit_length())
    text_prefix = ragged.parent_indices(counts).view(np.uint64) << (
        np.uint64(64) - index_bits
    )
    sorted_keys = np.sort(text_prefix | hashes >> index_bits)
    is_repeat = np.append(False, sorted_keys[1:] == sorted_keys[:-1])
    return ragged.sums(is_repeat, ragged.bounds_from_lengths(counts)) / np.maximum(
        counts, 1
    )
