"""Lattice-based segmentation of a batch of text into SentencePiece vocabulary pieces.

A suffix array is built over the concatenated batch, and a binary search finds the range of occurrences of each
piece. Every occurrence is a lattice edge from its start position to its end position. Relaxing the edges in
position order leaves a backpointer at each position: the last piece on the best path to it.

For a unigram model, the best path has the highest score (Viterbi). For a BPE model, it is the unique path on
which every pair of adjacent pieces is the BPE encoding of their concatenation, since that path is exactly the
BPE encoding of the whole text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd

from kerbflow.llm import batches
from kerbflow.llm.suffixes import find_occurrence_ranges, build_suffix_array

# SentencePiece scores an out-of-vocabulary character as the minimum score minus this penalty.
_UNKNOWN_PENALTY = 10
# A lone surrogate never occurs in a piece, so it is a safe placeholder for unknown characters.
_UNKNOWN_CHAR = "\ud800"
_PAIR_CACHE_SIZE = 2**18
# Beyond this offset into a segment, there are too few edges per position to benefit from vectorization.
_VECTORIZATION_WIDTH = 128


class _Edges(NamedTuple):
    """Lattice edges sorted by `depth`, the offset of an edge's end within its segment."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    depth: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class PieceLattice:
    """Segmentation lattice. Piece ids follow the order of `scores`; the next id, `unknown`, covers all other characters."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.unknown = len(scores)
        self._score_of = scores
        self._pieces = [*scores, _UNKNOWN_CHAR]
        self._lengths = np.array([*map(len, self._pieces)], np.int32)
        self._scores = [*scores.values(), min(scores.values()) - _UNKNOWN_PENALTY]
        self._spellings = to_code_points("".join(scores))
        self._relax = self._relax_by_merges if is_bpe else self._relax_by_scores
        self._history = cache(self._merge_alone)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._merge_apart)

    def segment(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and start offsets for `code_points`. No piece crosses a boundary in `bounds`."""
        start, end, piece = self._edges(code_points, bounds)
        # A position that no edge spans lies on every path, so the segments between such cut points are independent.
        max_end = np.zeros(len(code_points) + 1, np.int32)
        np.maximum.at(max_end, start + 1, end)
        positions = np.arange(len(code_points) + 1, dtype=np.int32)
        is_cut = np.maximum.accumulate(max_end) <= positions
        depth = end - np.maximum.accumulate(positions * is_cut)[start]
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )

        # Every segment uses position 0 as its source, since no piece ends there.
        source = positions * ~is_cut
        backpointers = np.full(len(code_points) + 1, self.unknown, np.int32)
        self._relax(
            _Edges(
                *(column[depth_order] for column in (source[start], end, piece, depth))
            ),
            backpointers,
        )

        on_path = is_cut.copy()
        cursors = np.flatnonzero(is_cut)[1:]
        while len(cursors):
            cursors = cursors - self._lengths[backpointers[cursors]]
            cursors = cursors[~is_cut[cursors]]
            on_path[cursors] = True
        piece_bounds = np.flatnonzero(on_path)
        return backpointers[piece_bounds[1:]], piece_bounds[:-1]

    def _edges(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        suffix_array = build_suffix_array(
            code_points, depth=self._lengths.max()
        ).astype(np.int32)
        low, high = find_occurrence_ranges(
            code_points,
            suffix_array,
            self._spellings,
            batches.lengths_to_bounds(self._lengths[:-1]),
        )
        start = suffix_array[batches.concat_ranges(low, high - low)]
        piece = np.repeat(np.arange(self.unknown, dtype=np.int32), high - low)

        is_known = np.zeros(len(code_points), bool)
        is_known[start[self._lengths[piece] == 1]] = True
        unknown_positions = np.flatnonzero(~is_known).astype(np.int32)
        start = np.append(start, unknown_positions)
        piece = np.append(piece, np.full_like(unknown_positions, self.unknown))
        end = start + self._lengths[piece]
        in_bounds = (
            end <= np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))[start]
        )
        return start[in_bounds], end[in_bounds], piece[in_bounds]

    def _relax_by_scores(self, edges: _Edges, backpointers: np.ndarray) -> None:
        """Run the Viterbi forward pass, breaking ties by the longer last piece."""
        best_scores = [0.0] + [-inf] * len(backpointers)
        lengths = self._lengths.data
        best_pieces = backpointers.data
        for start, end, piece in zip(
            edges.start.data, edges.end.data, edges.piece.data
        ):
            score = best_scores[start] + self._scores[piece]
            if score > best_scores[end] or (
                score == best_scores[end] and lengths[piece] > lengths[best_pieces[end]]
            ):
                best_scores[end], best_pieces[end] = score, piece

    def _relax_by_merges(self, edges: _Edges, backpointers: np.ndarray) -> None:
        depth_bounds = np.searchsorted(
            edges.depth, np.arange(1, _VECTORIZATION_WIDTH, dtype=np.int32)
        )
        for low, high in pairwise(np.unique(depth_bounds)):
            start, end, piece, _ = (column[low:high] for column in edges)
            pair_codes, pairs = pd.factorize(
                backpointers[start].astype(np.int64) << 32 | piece
            )
            is_valid = np.fromiter(
                map(self._may_follow, pairs.tolist()), bool, len(pairs)
            )[pair_codes]
            backpointers[end[is_valid]] = piece[is_valid]

        best_pieces = backpointers.data
        for start, end, piece, _ in zip(
            *(column[depth_bounds[-1] :].data for column in edges)
        ):
            if self._may_follow(best_pieces[start] << 32 | piece):
                best_pieces[end] = piece

    def _merge_alone(self, piece: int) -> list[tuple[str, str, float]]:
        """Run BPE on a single piece and return (first symbol, last symbol, next merge score) for each step."""
        symbols, steps = list(self._pieces[piece]), []
        while True:
            scores = [
                self._score_of.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return steps
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _merge_apart(self, pair: int) -> bool:
        """Return whether BPE (highest score first, then leftmost) encodes two concatenated pieces as the same pair.

        Each side merges independently unless the two symbols at the boundary form the best merge at some step.
        """
        left, right = divmod(pair, 2**32)
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._score_of.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_steps)
            elif left_score > -inf:
                _, tail, left_score = next(left_steps)
            else:
                return head == self._pieces[right]
