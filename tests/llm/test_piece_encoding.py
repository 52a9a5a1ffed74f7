"""Tests for segmentation against brute force and SentencePiece, and for lossless round trips."""

import os
import random
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import array, array_compact, coalesce

from martwright.llm.piece_encoding import decode_pieces, encode_pieces, get_segmentation
from martwright.llm.piece_vocabulary import SCORE_SCALE, PieceVocabulary
from martwright.llm.queries import (
    PIECE_MODEL,
    document_pieces,
    load_piece_vocabulary,
    read_table,
)
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_id, documents
from tests.support import to_multiset, make_df

N_BEST = 6

# A synthetic unigram vocabulary in which several segmentations have equal scores.
PIECES = {
    **{"▁": -2.5, "a": -2.0, "b": -2.25, "c": -3.0, "é": -4.0, "aa": -4.0, "ab": -3.5},
    **{"▁a": -3.25, "▁ab": -5.0, "bca": -6.5, "cé": -5.5, "▁▁": -4.5, "aß": -7.0},
}


def field(field_number: int, value: bytes | int | float) -> bytes:
    """Encode a single short protobuf field."""
    wire_type = {bytes: 2, int: 0, float: 5}[type(value)]
    tag = field_number << 3 | wire_type
    tag_bytes = bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    if isinstance(value, bytes):
        return tag_bytes + bytes([len(value)]) + value
    return tag_bytes + (struct.pack("<f", value) if wire_type else bytes([value]))


def write_model(path, byte_fallback: bool = True) -> str:
    entries = [
        ("<unk>", 0.0, 2),
        *[(piece, score, 1) for piece, score in PIECES.items()],
    ]
    entries += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    pieces = [
        field(1, field(1, p.encode()) + field(2, s) + field(3, t))
        for p, s, t in entries
    ]
    trainer_spec = field(2, field(3, 1) + field(35, int(byte_fallback)))
    path.write_bytes(
        b"".join(pieces) + trainer_spec + field(3, field(1, b"identity") + field(4, 0))
    )
    return str(path)


def score_all_segmentations(text: str) -> list[float]:
    """Return the score of every possible segmentation of the text."""
    if not text:
        return [0.0]
    prefix_scores = {
        piece: score for piece, score in PIECES.items() if text.startswith(piece)
    }
    prefix_scores.setdefault(text[0], min(PIECES.values()) - 10)
    return [
        s + rest
        for piece, s in prefix_scores.items()
        for rest in score_all_segmentations(text[len(piece) :])
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


def test_n_best_matches_brute_force_and_sentencepiece(spark, tmp_path):
    model_file = write_model(tmp_path / "unigram.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    small_vocabulary = PieceVocabulary.load(model_file)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaabbc é ß", k=rng.randint(1, 16))) for _ in range(300)
    ]
    encoded = encode_pieces(
        documents(spark, enumerate(texts)), small_vocabulary, N_BEST
    )
    segmentations = array([get_segmentation(rank) for rank in range(1, N_BEST + 1)])

    for row in encoded.withColumn("paths", array_compact(segmentations)).collect():
        text = texts[row.doc_id]
        expected = sorted(
            score_all_segmentations(f" {text}".replace(" ", "▁")), reverse=True
        )[:N_BEST]
        assert [
            row.log_probability,
            *[r.log_probability for r in row.runners_up],
        ] == expected
        assert len(set(map(tuple, row.paths))) == len(expected)
        assert set(processor.decode(row.paths)) == {text}
        for paths in (row.paths, processor.nbest_encode(text, nbest_size=N_BEST)):
            assert [
                small_vocabulary.scores[path].sum() / SCORE_SCALE for path in paths
            ] == expected


def test_round_trips_edge_cases_and_empty_input(spark, vocabulary):
    df = documents(spark, EDGE_CASE_ROWS)
    encoded = encode_pieces(df, vocabulary, keep=["doc_id", "piece_ids"])
    second_best_df = encoded.withColumn(
        "piece_ids", coalesce(get_segmentation(2), get_segmentation(1))
    )
    decoded = decode_pieces(
        second_best_df, vocabulary, keep=["doc_id", "n_pieces"]
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in decoded) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in decoded if not row.n_pieces} == {1, 2}
    assert decode_pieces(encode_pieces(df.limit(0), vocabulary), vocabulary).isEmpty()


def test_one_best_encodes_null_empty_and_single_piece_texts(spark, vocabulary):
    df = documents(spark, [(1, None), (2, ""), (3, "the")])
    encoded = index_by_id(encode_pieces(df, vocabulary, n_best=1))
    assert [encoded[n].piece_ids for n in (1, 2, 3)] == [
        None,
        [],
        [vocabulary.ids[b" the"]],
    ]
    assert [row.runners_up for row in encoded.values()] == [[]] * 3


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(
    spark, vocabulary
):
    word_id = vocabulary.ids[b" the"]
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    df = make_df(
        spark,
        [([1, word_id, None, -1, 10**6, invalid_byte_id, 2],)],
        "piece_ids array<int>",
    )
    assert (
        decode_pieces(df, vocabulary, keep=[]).first().text
        == "the\N{REPLACEMENT CHARACTER}"
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceVocabulary.load(write_model(tmp_path / "lossy.model", byte_fallback=False))


def test_sentencepiece_decodes_encoded_sample_documents(spark, small_dir):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = index_by_id(document_pieces(spark, small_dir))
    originals = read_table(spark, small_dir, "documents").collect()
    for row in originals:
        ids = np.frombuffer(encoded[row.doc_id].piece_ids, "<u2")
        assert processor.decode(ids.tolist()) == row.text
    assert all(row.decodes_exactly for row in encoded.values())
    n_bpe_pieces = sum(len(processor.encode(row.text)) for row in originals)
    assert sum(row.n_pieces for row in encoded.values()) == pytest.approx(
        n_bpe_pieces, rel=0.03
    )
