"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (method C, with exclusion).
The counts are frozen after training, so a text has one exact code length per language, and the
language with the shortest code is the prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from martwright.llm import ragged
from martwright.llm.texts import TextBytes, annotate, map_chunks, text_or_empty
from martwright.llm.training import sample_per_label
from martwright.llm.words import LOW_BYTE_MASKS

UNDETERMINED = "und"

# An n-gram packs a context and its next byte into one little-endian integer. Seven bytes fit in a
# signed 64-bit column.
MAX_ORDER = 6
BITS_PER_BYTE = np.uint64(8)

# Each distinct n-gram is scored once per chunk, so larger chunks are more efficient.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """Code lengths in bits for the observed n-grams and context escapes at one context length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The frozen PPM model for one language. Level `n` holds the contexts of `n` bytes."""

    levels: list[TreeLevel]

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from the counts of the highest-order n-grams."""
        levels: list[TreeLevel] = []
        for length in range(order + 1):
            level_grams, inverse = np.unique(
                grams >> np.uint64(8 * (order - length)), return_inverse=True
            )
            gram_counts = np.bincount(inverse, counts)
            contexts, context_idx = np.unique(
                level_grams & LOW_BYTE_MASKS[length], return_inverse=True
            )
            n_distinct = np.bincount(context_idx)
            totals = np.bincount(context_idx, gram_counts) + n_distinct
            # An escape excludes the bytes seen in this context, so the lower-order distribution is
            # renormalized over the remaining bytes. That adjustment is included in the escape cost.
            backoff_probs = np.full(len(level_grams), 1 / 256)
            if levels:
                idx = np.searchsorted(levels[-1].grams, level_grams >> BITS_PER_BYTE)
                backoff_probs = np.exp2(-levels[-1].gram_bits[idx])
            unseen_mass = np.maximum(
                1 - np.bincount(context_idx, backoff_probs), np.finfo(float).tiny
            )
            gram_bits = np.log2(totals[context_idx] / gram_counts)
            levels.append(
                TreeLevel(
                    level_grams,
                    gram_bits,
                    contexts,
                    np.log2(totals * unseen_mass / n_distinct),
                )
            )
        return cls(levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            idx, gram_found = _search_sorted(level.grams, grams)
            bits[pending[gram_found]] += level.gram_bits[idx[gram_found]]
            pending = pending[~gram_found]
            grams = grams[~gram_found]
            idx, context_found = _search_sorted(
                level.contexts, grams & LOW_BYTE_MASKS[length]
            )
            bits[pending[context_found]] += level.escape_bits[idx[context_found]]
            grams = grams >> BITS_PER_BYTE
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        text_bytes = TextBytes.of(texts)
        encoded = pa.array(_extract_ngrams(text_bytes, self.order)).dictionary_encode()
        unique_grams, rank = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = rank[encoded.indices.to_numpy()]
        gram_bits = (tree.code_lengths(unique_grams) for tree in self.trees.values())
        return np.array(
            [ragged.sums(bits[inverse], text_bytes.offsets) for bits in gram_bits]
        )


def train_language_models(
    documents: DataFrame, order: int = 4, max_bytes_per_language: int = 16 << 20
) -> LanguageModels:
    """Train one model per `lang` on the `text` column, with contexts of up to `order` bytes.

    Each language is trained on whole texts totaling at most `max_bytes_per_language`, sampled by
    the hash of `doc_id`. This bounds the size of its tree, which is sent to every task. Rows with
    no `lang` and null or empty texts are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(texts: pa.Array, languages: pa.Array) -> list:
        labels = languages.unique()
        groups = [
            TextBytes.of(texts.filter(pc.equal(languages, label))) for label in labels
        ]
        grams, counts = zip(
            *(np.unique(_extract_ngrams(g, order), return_counts=True) for g in groups)
        )
        gram_labels = labels.take(
            ragged.parent_indices([len(lang_grams) for lang_grams in grams])
        )
        return [
            gram_labels,
            np.concatenate(grams).view(np.int64),
            np.concatenate(counts),
        ]

    labeled = documents.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    )
    n_bytes = octet_length("text")
    sample = sample_per_label(
        labeled.filter(n_bytes > 0), max_bytes_per_language, n_bytes
    )
    partial_counts = map_chunks(
        sample.select(text_or_empty().alias("text"), "label"),
        count_ngrams,
        "lang string, gram bigint, n bigint",
        CHUNK_BYTES,
    )
    gram_counts = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for language in sorted(gram_counts["lang"].unique().to_pylist()):
        lang_counts = gram_counts.filter(pc.equal(gram_counts["lang"], language))
        grams = lang_counts["gram"].to_numpy().view(np.uint64)
        trees[language] = ContextTree.from_counts(
            grams, lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(
    documents: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify each `text`, returning the `keep` columns, `lang_pred`, `score` and `code_bits`.

    `code_bits` is the shortest code length, and `score` is that language's posterior probability
    under a uniform prior. Ties are broken by language name. If the text is null or has no letters,
    or no languages were trained, the result is `und` with score 0 and null `code_bits`. Each text
    is scored independently and never truncated. Duplicate rows are preserved, and empty input
    yields no rows. Columns not in `keep` are dropped.
    """
    languages = np.array(list(models.trees), object)

    def predict_batch(texts: pa.Array) -> list:
        if not models.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = models.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return [
            np.where(has_letter, languages[bits.argmin(axis=0)], UNDETERMINED),
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(min_bits, mask=~has_letter),
        ]

    schema = "lang_pred string, score double, code_bits double"
    return annotate(
        documents, [text_or_empty()], predict_batch, schema, keep, CHUNK_BYTES
    )


def _extract_ngrams(texts: TextBytes, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, left-padding each text with spaces."""
    padding = b" " * order
    padded = TextBytes(padding + texts.raw, texts.offsets)
    grams = padded.eights()[: len(texts.raw)] & LOW_BYTE_MASKS[order + 1]
    prefix_lengths = np.minimum(np.diff(texts.offsets), order)
    idx = ragged.ranges(texts.offsets[:-1], prefix_lengths)
    pad_mask = LOW_BYTE_MASKS[order - ragged.ranges(0, prefix_lengths)]
    grams[idx] = (
        grams[idx] & ~pad_mask | np.uint64(int.from_bytes(padding, "little")) & pad_mask
    )
    return grams


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == queries
