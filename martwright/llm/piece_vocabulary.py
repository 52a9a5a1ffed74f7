"""A SentencePiece vocabulary stored as lookup tables for vectorized tokenization."""

from dataclasses import dataclass

import numpy as np
import sentencepiece

SPACE_MARK = "▁"

# Scores are fixed-point integers with this scale, so sums and tie comparisons are exact.
SCORE_SCALE = 1 << 20

# As in SentencePiece, an unknown character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

NO_PIECE = -1


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary of raw UTF-8 pieces, with literal spaces instead of the space marker.

    `spellings` and `scores` are indexed by id. `ids` maps normal pieces to their ids, and `byte_ids`
    holds the byte fallback ids for unknown characters. In the double-array trie, a byte transitions
    from `node` to `child = first_child[node] + byte` if `parent[child] == node`.
    """

    spellings: list[bytes]
    scores: np.ndarray
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    leading_space: bool
    characters: np.ndarray
    inner_pairs: np.ndarray
    first_child: np.ndarray
    parent: np.ndarray
    piece_at: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The little-endian dtype of packed ids: uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Read a model with byte fallback. Its normalisation rules, which lose text, are not used.

        A unigram model's scores are log-probabilities. A BPE model has only the rank of each
        merge, and its pieces get the log-probabilities that Zipf's law gives to their order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in all_ids if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in normal_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(weights / weights.sum())
        pieces = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in normal_ids]
        leading_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
        return cls.of(
            dict(zip(normal_ids, zip(pieces, scores))), byte_ids, leading_space
        )

    @classmethod
    def of(
        cls,
        pieces: dict[int, tuple[str, float]],
        byte_ids: list[int],
        leading_space: bool = True,
    ) -> "PieceVocabulary":
        """Build a vocabulary from a mapping of id to (piece, log-probability)."""
        ids = {piece.encode(): i for i, (piece, _) in pieces.items()}
        piece_bytes = [b""] * (max(*pieces, *byte_ids) + 1)
        scores = np.zeros(len(piece_bytes))
        for i, (piece, score) in pieces.items():
            piece_bytes[i], scores[i] = piece.encode(), score
        unknown_score = scores.min() - UNKNOWN_PENALTY
        for byte, i in enumerate(byte_ids):
            piece_bytes[i], scores[i] = bytes([byte]), (
                0 if is_continuation_byte(byte) else unknown_score
            )

        inner_pairs = np.zeros((256, 256), bool)
        inner_pairs[:, is_continuation_byte(np.arange(256))] = True
        for left, right in {pair for piece in ids for pair in zip(piece, piece[1:])}:
            inner_pairs[left, right] = True
        return cls(
            piece_bytes,
            (scores * SCORE_SCALE).round().astype(np.int64),
            ids,
            np.array(byte_ids),
            leading_space,
            np.array(
                [ord(piece) for piece, _ in pieces.values() if len(piece) == 1],
                np.uint32,
            ),
            inner_pairs,
            *_build_double_array_trie(ids),
        )


def is_continuation_byte(byte):
    """Return whether `byte` is a UTF-8 continuation byte."""
    return byte >> 6 == 2


def _build_double_array_trie(
    ids: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    next_bytes: dict[bytes, set[int]] = {}
    for piece in ids:
        for length, byte in enumerate(piece):
            next_bytes.setdefault(piece[:length], set()).add(byte)
    # Allocate a separate slot range for each node's children. Padding keeps transitions in bounds.
    slot_by_prefix = {b"": 0}
    bases = {}
    next_free_slot = 256
    for prefix, child_bytes in next_bytes.items():
        bases[slot_by_prefix[prefix]] = base = next_free_slot - min(child_bytes)
        slot_by_prefix |= {prefix + bytes([byte]): base + byte for byte in child_bytes}
        next_free_slot = base + max(child_bytes) + 1

    first_child = np.zeros(next_free_slot + 256, np.int32)
    parent, piece_at = np.full((2, next_free_slot + 256), NO_PIECE, np.int32)
    first_child[list(bases)] = list(bases.values())
    for prefix, slot in slot_by_prefix.items():
        if prefix:
            parent[slot], piece_at[slot] = slot_by_prefix[prefix[:-1]], ids.get(
                prefix, NO_PIECE
            )
    return first_child, parent, piece_at
