"""Lossless SentencePiece encoding and decoding, with n-best segmentation.

If no piece contains a given pair of adjacent bytes, all lattice paths converge between them. Texts
are split at these points into *spans*, mostly words, and each distinct span in a chunk gets one
forward pass. A text's n best paths can differ from the best only in the n - 1 spans with the lowest
regret (the score gap to the second-best path), so the backward search covers only those spans and
is still exact.
"""

from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, isnull, reverse, size

from martwright.llm import ragged
from martwright.llm.piece_lattice import NO_ALTERNATIVE, Lattices
from martwright.llm.piece_vocabulary import SCORE_SCALE, PieceVocabulary
from martwright.llm.texts import TextBytes, annotate, text_or_empty

CHUNK_BYTES = 1 << 20

ENCODING_SCHEMA = """
    piece_ids {},
    n_pieces bigint,
    decodes_exactly boolean,
    log_probability double,
    runners_up array<struct<
        log_probability: double,
        edits: array<struct<start: int, end: int, piece_ids: array<int>>>
    >>
"""


def encode_pieces(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int = 4,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row's `text`, returning its `keep` columns and `n_best` segmentations.

    The best segmentation is in `piece_ids`, with `n_pieces` and `log_probability`. `runners_up`
    lists up to `n_best - 1` alternatives in rank order, as `edits` that replace the pieces in the
    zero-based range [`start`, `end`); `get_segmentation` applies them. Ties go to the path with the
    higher last id. Out-of-vocabulary characters use byte fallback, so every segmentation decodes to
    the original text; `decodes_exactly` reports this round-trip check for the best one.

    With `packed`, `piece_ids` is a buffer of `vocabulary.id_type`, the format training loaders
    read. Spark transfers and writes it much faster than an array, but `get_segmentation` requires
    an array.

    Null text gives null ids and empty text gives empty ids, both with 0 pieces. Texts are encoded
    independently and never truncated. Duplicate rows are preserved, and empty input gives empty
    output. Columns not in `keep` are ignored, and output columns replace kept ones of the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    inputs = [text_or_empty(), isnull("text")]
    encode = partial(_encode_chunk, vocabulary, n_best, packed)
    schema = ENCODING_SCHEMA.format("binary" if packed else "array<int>")
    return annotate(documents, inputs, encode, schema, keep, CHUNK_BYTES)


def get_segmentation(rank: int) -> Column:
    """Return the piece ids of an encoded row's segmentation at 1-based `rank`, or null if absent."""
    if rank == 1:
        return col("piece_ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    return aggregate(
        reverse(get("runners_up", rank - 2)["edits"]), "piece_ids", apply_edit
    )


def decode_pieces(
    encoded: DataFrame, vocabulary: PieceVocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `piece_ids` (packed or array), returning its `keep` columns and `text`.

    Null ids give null text. Control pieces, null elements and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode = partial(_decode_chunk, vocabulary)
    return annotate(encoded, [col("piece_ids")], decode, "text string", keep)


def _encode_chunk(
    vocabulary: PieceVocabulary,
    n_best: int,
    packed: bool,
    texts: pa.Array,
    is_null: pa.Array,
) -> list:
    spans, span_bounds = _split_into_spans(vocabulary, texts)
    encoded_spans = spans.dictionary_encode()
    span_ids = encoded_spans.indices.to_numpy().astype(np.int64)
    lattices = Lattices(vocabulary, TextBytes.of(encoded_spans.dictionary))

    pieces, bounds = lattices.best_paths()
    lengths = np.diff(bounds)[span_ids]
    ids = pieces[ragged.ranges(bounds[span_ids], lengths)]
    piece_offsets = ragged.bounds_from_lengths(lengths)
    scores = ragged.sums(lattices.forward[lattices.ends][span_ids], span_bounds)
    regrets = lattices.regret[lattices.ends][span_ids]

    def find_runners_up(first_span: int, end_span: int, best_score: int) -> list:
        candidate_spans = first_span + _smallest_n_indices(
            regrets[first_span:end_span], n_best - 1
        )
        if not len(candidate_spans):
            return []
        text_offset = piece_offsets.item(first_span)
        piece_ranges = list(
            zip(
                piece_offsets[candidate_spans].tolist(),
                piece_offsets[candidate_spans + 1].tolist(),
            )
        )
        best_path = [ids[start:stop].tolist() for start, stop in piece_ranges]
        alternatives = (
            path
            for path in lattices.paths_through(span_ids[candidate_spans])
            if path[1] != best_path
        )
        runners_up = []
        for regret, span_pieces in islice(alternatives, n_best - 1):
            changes = zip(piece_ranges, best_path, span_pieces)
            edits = [
                (a - text_offset, b - text_offset, new)
                for (a, b), old, new in changes
                if new != old
            ]
            runners_up.append(((best_score - regret) / SCORE_SCALE, edits))
        return runners_up

    bounds = piece_offsets[span_bounds]
    if packed:
        piece_ids = _to_binary_array(
            ids.astype(vocabulary.id_type), bounds * vocabulary.id_type.itemsize
        )
    else:
        piece_ids = pa.LargeListArray.from_arrays(bounds, ids)
    return [
        pc.if_else(is_null, None, piece_ids),
        np.diff(bounds),
        pc.equal(_detokenize(vocabulary, ids, bounds), texts.cast(pa.large_binary())),
        scores / SCORE_SCALE,
        list(
            map(
                find_runners_up,
                span_bounds[:-1].tolist(),
                span_bounds[1:].tolist(),
                scores.tolist(),
            )
        ),
    ]


def _split_into_spans(
    vocabulary: PieceVocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    if vocabulary.leading_space:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    text_bytes = TextBytes.of(texts)
    values = text_bytes.values
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inner_pairs.take(
        values[:-1].astype(np.uint16) << 8 | values[1:]
    )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(text_bytes.raw, boundaries), np.searchsorted(
        boundaries, text_bytes.offsets
    )


def _smallest_n_indices(regrets: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of up to `n` lowest regrets. Ties go to the earlier index."""
    remaining, indices = regrets.copy(), []
    while (
        len(indices) < n
        and len(remaining)
        and remaining[index := remaining.argmin()] < NO_ALTERNATIVE
    ):
        remaining[index] = NO_ALTERNATIVE
        indices.append(index)
    return np.array(sorted(indices), np.int64)


def _decode_chunk(
    vocabulary: PieceVocabulary, piece_ids: pa.Array
) -> list[list[str | None]]:
    sentinel_id = len(vocabulary.spellings)
    if pa.types.is_list(piece_ids.type):
        ids = piece_ids.flatten().fill_null(sentinel_id).to_numpy()
        bounds = ragged.bounds_from_lengths(
            pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        )
    else:
        buffers = TextBytes.of(piece_ids.fill_null(b""))
        ids = np.frombuffer(buffers.raw, vocabulary.id_type).astype(np.int64)
        bounds = buffers.offsets // vocabulary.id_type.itemsize
    texts = _detokenize(
        vocabulary, np.where((0 <= ids) & (ids < sentinel_id), ids, sentinel_id), bounds
    )
    rows = zip(texts.to_pylist(), piece_ids.is_valid().to_pylist())
    return [
        [text.decode(errors="replace") if has_ids else None for text, has_ids in rows]
    ]


def _detokenize(
    vocabulary: PieceVocabulary, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    piece_bytes = TextBytes.of(
        pa.array([*vocabulary.spellings, b""], pa.large_binary()).take(ids)
    )
    texts = _to_binary_array(piece_bytes.raw, piece_bytes.offsets[bounds])
    if not vocabulary.leading_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
