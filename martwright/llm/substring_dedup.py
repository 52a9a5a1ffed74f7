"""Remove passages that occur in an earlier document, using a count-min sketch as a prefilter.

Grouping every window in a corpus would shuffle one row per word, yet most windows are unique. The
first pass therefore counts windows in a count-min sketch (Cormode and Muthukrishnan, 2005), which
never underestimates. The second pass groups exactly, but only windows estimated at two or more.

The sketch keys each window by its *anchor* (minimizer), the minimum hash of the shorter word
n-grams inside it. Equal windows have equal anchors, so there are no false negatives, and adjacent
windows usually share an anchor, so a *run* of about sixteen windows is counted and looked up once.
The sketch's width scales with the corpus, so it does not saturate, and it stays distributed rather
than being collected to the driver.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from martwright.llm import ragged
from martwright.llm.steps import materialize_with_cleanup
from martwright.llm.texts import (
    annotate,
    map_chunks,
    alias_passthrough_columns,
    text_or_empty,
)
from martwright.llm.words import NON_SPACE_LOOKUP, Words, sequence_hashes
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# These settings give a false positive rate of about 1.4% on unique windows.
SKETCH_DEPTH = 2
CELLS_PER_RUN = 8

# Anchor length as a fraction of the window size. Shorter anchors give longer runs, but more false
# positives from windows that contain a common phrase.
ANCHOR_SHARE = 0.4

# A window shared by many documents is emitted for grouping only once per chunk of this size.
GROUPING_CHUNK_BYTES = 2 << 20

# The hash distinguishes different texts that share a doc_id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# A run of consecutive windows is packed into one integer: its first word index in the high bits
# and its length in this many low bits.
RUN_LENGTH_BITS = 32

# Sentinel run length meaning every occurrence of one window within its text.
EVERY_OCCURRENCE = 0

FINGERPRINT_SEEDS = (1, 2)

CUT_COLUMNS = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove from each `text` the words in any window that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. A window is
    `window_words` consecutive words, matched on the original input by a 128-bit fingerprint.
    Returns each row's `keep` columns, the remaining `text`, `n_words`, `n_removed` and
    `removed_spans` (zero-based word offsets `start` and exclusive `end`). The whitespace before
    each remaining word is preserved.

    Null text stays null and has no words. Texts shorter than a window and rows with a null id are
    unchanged. Long texts are processed in full. Matches within a document or between rows with the
    same id do not count, so duplicate rows yield duplicate results. Empty input yields empty
    output, and columns not in `keep` are dropped.
    """
    keep_cols = [name for name in keep if name.lower() not in CUT_COLUMNS]
    return _cut_documents(documents, window_words, keep_cols).toDF(
        *keep_cols, *CUT_COLUMNS
    )


def strip_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Deduplicate passages as in `remove_repeated_passages`, preserving the input columns.

    Documents with all words removed are dropped. `n_chars` is recomputed for modified documents.
    """
    other_cols = [name for name in documents.columns if name != "text"]
    deduped = _cut_documents(documents, window_words, other_cols)
    columns = dict(zip(other_cols, map(col, deduped.columns)), text=col("text"))
    if "n_chars" in columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, n_chars).otherwise(
            columns["n_chars"]
        )
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select([columns[name].alias(name) for name in documents.columns])


def _cut_documents(
    documents: DataFrame, window_words: int, keep: Sequence[str]
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    passthrough = alias_passthrough_columns(keep)
    texts = documents.select(
        text_or_empty().alias("text"),
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("text_hash"),
        isnotnull("text").alias("has_text"),
        *passthrough.values(),
    )
    candidates = materialize_with_cleanup(
        documents.sparkSession, lambda: find_candidate_runs(texts, window_words)
    )
    repeated_runs = _find_repeated_runs(
        _join_runs(texts, candidates, "inner"), window_words
    )
    deduped = annotate(
        _join_runs(texts, repeated_runs, "left"),
        [col("text"), col("runs")],
        partial(_remove_runs, window_words),
        ", ".join(f"{name} {data_type}" for name, data_type in CUT_COLUMNS.items()),
        ["has_text", *passthrough],
    )
    nulls_restored = deduped.withColumn("text", when(col("has_text"), col("text")))
    return nulls_restored.select(*passthrough, *CUT_COLUMNS)


def find_candidate_runs(texts: DataFrame, window_words: int) -> DataFrame:
    """First pass: return the `runs` with a sketch count above 1, per `doc_id` and `text_hash`."""
    runs = materialize(
        map_chunks(
            texts.filter(isnotnull("doc_id")).select("text", *DOCUMENT_KEY),
            partial(_compute_anchored_runs, window_words),
            "doc_id bigint, text_hash int, run bigint, anchor bigint",
        )
    )
    width = CELLS_PER_RUN * max(1, runs.count())
    cells = [
        pmod(xxhash64(lit(row), "anchor"), width) + row * width
        for row in range(SKETCH_DEPTH)
    ]
    # Partial aggregation builds a sketch per partition; final aggregation merges them cell by cell.
    sketch = runs.select(explode(array(*cells)).alias("cell")).groupBy("cell").count()
    candidate_cells = materialize(sketch.filter("count > 1").select("cell"))
    for cell in cells:
        runs = lookup_join(
            runs.withColumn("cell", cell), candidate_cells, "cell", "left_semi"
        )
    return _collect_runs_by_document(runs)


def _find_repeated_runs(candidates: DataFrame, window_words: int) -> DataFrame:
    """Second pass: return each document's `runs` of windows that occur under a smaller `doc_id`."""
    windows = map_chunks(
        candidates,
        partial(_fingerprint_windows, window_words),
        "high bigint, low bigint, doc_id bigint, text_hash int, run bigint",
        GROUPING_CHUNK_BYTES,
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    is_repeat = isnull("low") | (col("doc_id") > min_doc_id)
    return _collect_runs_by_document(
        windows.withColumn("is_repeat", is_repeat).filter("is_repeat")
    )


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(DOCUMENT_KEY).agg(collect_list("run").alias("runs"))


def _join_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join runs to texts. Both passes use the same null-safe keys to reuse the `texts` shuffle."""
    join_conditions = [
        col(name).eqNullSafe(col(f"its_{name}")) for name in DOCUMENT_KEY
    ]
    renamed = runs.withColumnsRenamed({name: f"its_{name}" for name in DOCUMENT_KEY})
    return texts.join(renamed, join_conditions, how).select(*texts.columns, "runs")


def _compute_anchored_runs(
    window_words: int, texts: pa.Array, ids: pa.Array, text_hashes: pa.Array
) -> list:
    words = Words.of(texts, NON_SPACE_LOOKUP)
    hashes = words.hashes()
    anchor_words = max(1, round(ANCHOR_SHARE * window_words))
    ngram_hashes = sequence_hashes(
        hashes, np.arange(len(hashes) - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, window_words - anchor_words + 1)

    n_windows = np.maximum(words.counts - window_words + 1, 0)
    starts = ragged.ranges(words.bounds[:-1], n_windows)
    text_idx = ragged.parent_indices(n_windows)
    run_starts, lengths = ragged.runs(text_idx, anchors[starts])
    starts = starts[run_starts]
    text_idx = text_idx[run_starts]
    runs = _pack_runs(starts - words.bounds[text_idx], lengths)
    return [
        ids.take(text_idx),
        text_hashes.take(text_idx),
        runs,
        anchors[starts].view(np.int64),
    ]


def _fingerprint_windows(
    window_words: int,
    texts: pa.Array,
    ids: pa.Array,
    text_hashes: pa.Array,
    *other_cols: pa.Array,
) -> list:
    """Emit one row per text and distinct candidate window, with its fingerprint (`high`, `low`).

    Windows that also occur under a smaller id in the same chunk are resolved locally, to avoid skew
    from hot passages. They are emitted as whole runs, with a null `low` and a salted `high`.
    """
    words = Words.of(texts, NON_SPACE_LOOKUP)
    hashes = words.hashes()
    text_idx, run_starts, lengths = _unpack_runs(other_cols[-1])
    starts = np.unique(ragged.ranges(words.bounds[text_idx] + run_starts, lengths))
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    high, low = _compute_fingerprints(hashes, starts, window_words)

    doc_ids = ids.to_numpy()[text_idx]
    order = np.argsort(high, kind="stable")
    group_starts, sizes = ragged.runs(high[order], low[order])
    is_local_repeat = np.zeros(len(starts), bool)
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids[order], group_starts), sizes)
    is_local_repeat[order] = doc_ids[order] > min_doc_ids

    first_in_text, sizes = ragged.runs(high[order], low[order], text_idx[order])
    n_occurrences = np.zeros(len(starts), np.int64)
    n_occurrences[order[first_in_text]] = sizes

    positions = starts - words.bounds[text_idx]
    index = np.arange(len(starts))
    rows, lengths = ragged.runs(
        text_idx, starts - index, np.where(is_local_repeat, -1, index)
    )
    lengths[~is_local_repeat[rows] & (n_occurrences[rows] > 1)] = EVERY_OCCURRENCE
    should_emit = is_local_repeat[rows] | (n_occurrences[rows] > 0)
    rows = rows[should_emit]
    lengths = lengths[should_emit]
    return [
        np.where(is_local_repeat, high ^ doc_ids, high)[rows],
        pa.array(low[rows], mask=is_local_repeat[rows]),
        doc_ids[rows],
        text_hashes.take(text_idx[rows]),
        _pack_runs(positions[rows], lengths),
    ]


def _remove_runs(window_words: int, texts: pa.Array, runs: pa.Array) -> list:
    words = Words.of(texts, NON_SPACE_LOOKUP)
    is_removed = _removed_word_mask(words, runs, window_words)

    text_idx = ragged.parent_indices(words.counts)
    starts, lengths = ragged.runs(text_idx, is_removed)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    text_idx = text_idx[starts]
    ends = starts + lengths
    positions = starts - words.bounds[text_idx]
    spans = pa.StructArray.from_arrays(
        [positions, positions + lengths], ["start", "end"]
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    # Remove each span's leading whitespace, and its trailing whitespace too if it starts the text.
    offsets = words.texts.offsets
    next_starts = np.minimum(
        np.append(words.starts, offsets[-1])[ends], offsets[text_idx + 1]
    )
    byte_starts = np.where(positions == 0, offsets[text_idx], words.ends[starts - 1])
    byte_lengths = (
        np.where(positions == 0, next_starts, words.ends[ends - 1]) - byte_starts
    )
    remaining = np.delete(words.texts.values, ragged.ranges(byte_starts, byte_lengths))
    new_offsets = offsets - ragged.bounds_from_lengths(byte_lengths)[span_bounds]
    return [
        pa.LargeStringArray.from_buffers(
            len(texts), *map(pa.py_buffer, (new_offsets, remaining))
        ),
        words.counts,
        ragged.sums(lengths, span_bounds),
        pa.LargeListArray.from_arrays(span_bounds, spans),
    ]


def _removed_word_mask(words: Words, runs: pa.Array, window_words: int) -> np.ndarray:
    text_idx, starts, lengths = _unpack_runs(runs)
    starts = starts + words.bounds[text_idx]
    if (is_recurring := lengths == EVERY_OCCURRENCE).any():
        matches = _find_occurrences(
            words, text_idx[is_recurring], starts[is_recurring], window_words
        )
        starts = np.append(starts, matches)
        lengths = np.append(lengths, np.ones_like(matches))
    edges = (starts, starts + lengths + window_words - 1)
    n_words = len(words.starts)
    start_counts, end_counts = (
        np.bincount(indices, minlength=n_words + 1) for indices in edges
    )
    return np.cumsum(start_counts - end_counts)[:n_words] > 0


def _find_occurrences(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the start index of every window that matches a given window in the same text."""
    unique_idx = np.unique(text_idx)
    hashes = words.hashes()
    n_windows = words.counts[unique_idx] - width + 1
    all_starts = ragged.ranges(words.bounds[unique_idx], n_windows)
    all_keys = _compute_fingerprints(hashes, all_starts, width) + np.repeat(
        unique_idx, n_windows
    )
    target_keys = _compute_fingerprints(hashes, starts, width) + text_idx
    return all_starts[np.all(list(map(np.isin, all_keys, target_keys)), axis=0)]


def _compute_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    halves = [
        sequence_hashes(hashes, starts, width, seed) for seed in FINGERPRINT_SEEDS
    ]
    return np.array(halves).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _pack_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return starts << RUN_LENGTH_BITS | lengths


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and length of each packed run in a list column."""
    packed = runs.flatten().to_numpy()
    text_idx = ragged.parent_indices(pc.list_value_length(runs).fill_null(0).to_numpy())
    return text_idx, *np.divmod(packed, 1 << RUN_LENGTH_BITS)
