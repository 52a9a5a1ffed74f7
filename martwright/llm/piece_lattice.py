"""N-best path search over piece lattices: forward Viterbi, then backward A* (Nagata, 1994).

A lattice has a node at each byte boundary and an edge for each matching piece. The forward pass
computes the best path score to every node. That score is an exact heuristic for completing a partial
path from the end, so the backward A* search yields paths in descending score order.
"""

import heapq
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np

from martwright.llm.piece_vocabulary import (
    NO_PIECE,
    PieceVocabulary,
    is_continuation_byte,
)
from martwright.llm.texts import TextBytes

# Sentinel regret for a lattice that has only one path.
NO_ALTERNATIVE = 1 << 62


class Lattices:
    """Lattices for a batch of byte strings, scored in one vectorized forward pass.

    String `i` has nodes `starts[i]` to `ends[i]`. For each node, `forward` is the best path score,
    `last_piece` is that path's last edge, and `regret` is the score gap to the second-best path.
    """

    def __init__(self, vocabulary: PieceVocabulary, strings: TextBytes):
        self._vocabulary = vocabulary
        self._piece_lengths = np.array([len(piece) for piece in vocabulary.spellings])
        self._longest = int(self._piece_lengths.max())
        lengths = np.diff(strings.offsets)
        self.starts = strings.offsets[:-1] + np.arange(len(lengths))
        self.ends = self.starts + lengths

        # Every node except an end node stores the byte that follows it.
        self._bytes = np.insert(strings.values, strings.offsets[1:], 0)
        self._raw = self._bytes.tobytes()
        self._lacks_piece = np.insert(
            _lacks_piece(vocabulary, strings), strings.offsets[1:], False
        )
        self.forward = np.full(len(self._bytes), -NO_ALTERNATIVE)
        self.forward[self.starts] = 0
        self.regret = np.full(len(self._bytes), NO_ALTERNATIVE)
        self.last_piece = np.full(len(self._bytes), NO_PIECE, np.int32)
        for sources, targets, pieces in self._edges_by_depth():
            self._relax(sources, targets, pieces)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of each string's best path, and their offsets."""
        on_path = np.zeros(len(self._bytes), bool)
        nodes = self.ends
        while len(nodes := nodes[self.last_piece[nodes] != NO_PIECE]):
            on_path[nodes] = True
            nodes = nodes - self._piece_lengths[self.last_piece[nodes]]
        visited = np.flatnonzero(on_path)
        return self.last_piece[visited], np.append(
            0, np.searchsorted(visited, self.ends, "right")
        )

    def paths_through(
        self, string_ids: list[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (regret, pieces per string) for each path through a string sequence, best first.

        The heap orders partial paths by regret, their minimum final score gap to the best path.
        The Viterbi edge into a node adds no regret, so the current path follows it immediately.
        """
        starts = self.starts[string_ids].tolist()
        ends = self.ends[string_ids].tolist()
        get_incoming_edges = cache(self._ways_into)
        tiebreaker = count()
        heap = [(0, next(tiebreaker), len(string_ids) - 1, ends[-1], None)]
        while heap:
            regret, _, last_index, node, suffix = heapq.heappop(heap)
            for index in range(last_index, -1, -1):
                while node != starts[index]:
                    node, piece, alternatives = get_incoming_edges(node, starts[index])
                    for loss, source, alt_piece in alternatives:
                        alt_suffix = (index, alt_piece, suffix)
                        heapq.heappush(
                            heap,
                            (
                                regret + loss,
                                next(tiebreaker),
                                index,
                                source,
                                alt_suffix,
                            ),
                        )
                    suffix = (index, piece, suffix)
                node = ends[index - 1]
            yield regret, _backtrack(suffix, len(string_ids))

    def _ways_into(
        self, node: int, start: int
    ) -> tuple[int, int, list[tuple[int, int, int]]]:
        """Return the Viterbi edge's source and piece, and other in-edges as (loss, source, piece)."""
        ids = self._vocabulary.ids
        raw = self._raw
        forward = self.forward.item
        sources = range(max(start, node - self._longest), node)
        edges = [
            (s, ids[piece_bytes])
            for s in sources
            if (piece_bytes := raw[s:node]) in ids
        ]
        if self._lacks_piece.item(node - 1):
            edges.append((node - 1, self._vocabulary.byte_ids.item(raw[node - 1])))
        best_piece = self.last_piece.item(node)
        best_score = forward(node)
        get_score = self._vocabulary.scores.item
        alternatives = [
            (best_score - forward(s) - get_score(p), s, p)
            for s, p in edges
            if p != best_piece
        ]
        return node - self._piece_lengths.item(best_piece), best_piece, alternatives

    def _edges_by_depth(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of edges in order of their end offset within each string."""
        trie = self._vocabulary
        has_next_byte = np.ones(len(self._bytes), bool)
        has_next_byte[self.ends] = False
        frontier = self.starts
        nodes = np.empty(0, np.int64)
        states = np.empty(0, np.int32)
        while len(frontier := frontier[has_next_byte[frontier]]):
            nodes = np.concatenate([nodes, frontier])
            states = np.concatenate([states, np.zeros(len(frontier), np.int32)])
            children = trie.first_child.take(states) + self._bytes.take(nodes)
            matched = np.flatnonzero(trie.parent.take(children) == states)
            nodes = nodes[matched] + 1
            states = children[matched]

            pieces = trie.piece_at.take(states)
            terminal = np.flatnonzero(pieces != NO_PIECE)
            fallback_nodes = frontier[self._lacks_piece[frontier]]
            targets = np.concatenate([nodes[terminal], fallback_nodes + 1])
            pieces = np.concatenate(
                [pieces[terminal], trie.byte_ids[self._bytes[fallback_nodes]]]
            )
            yield targets - self._piece_lengths[pieces], targets, pieces

            active = np.flatnonzero(has_next_byte[nodes])
            nodes = nodes[active]
            states = states[active]
            frontier = frontier + 1

    def _relax(
        self, sources: np.ndarray, targets: np.ndarray, pieces: np.ndarray
    ) -> None:
        scores = self.forward[sources] + self._vocabulary.scores[pieces]
        np.maximum.at(self.forward, targets, scores)
        losses = self.forward[targets] - scores
        best_edges = np.flatnonzero(losses == 0)
        np.maximum.at(
            self.last_piece, targets[best_edges], pieces[best_edges].astype(np.int32)
        )
        viterbi_edges = best_edges[
            self.last_piece[targets[best_edges]] == pieces[best_edges]
        ]
        losses[viterbi_edges] = self.regret[sources[viterbi_edges]]
        np.minimum.at(self.regret, targets, losses)


def _lacks_piece(vocabulary: PieceVocabulary, strings: TextBytes) -> np.ndarray:
    code_points = np.frombuffer(strings.raw.decode().encode("utf-32-le"), "<u4")
    is_unknown = ~np.isin(code_points, vocabulary.characters, kind="table")
    return is_unknown[np.cumsum(~is_continuation_byte(strings.values)) - 1]


def _backtrack(suffix: tuple | None, n_strings: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_strings)]
    while suffix:
        index, piece, suffix = suffix
        pieces[index].append(piece)
    return pieces
