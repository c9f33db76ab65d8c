"""Priority-queue byte-pair encoding (BPE) merges with deterministic, hash-based dropout.

A text starts with one symbol per character. Every adjacent pair that forms a vocabulary piece is
queued as a merge candidate. The highest-scoring candidate is popped, leftmost first on ties, and is
either dropped permanently or merged. A merge creates new candidates with the symbols on both sides
(Provilkov, Emelianenko and Voita, "BPE-Dropout", ACL 2020).

No merge can span two characters that are never adjacent in a piece. These boundaries split the text
into runs with independent queues, so short runs are processed together in vectorized NumPy steps.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from rollbook.llm.words import combine_hashes

ABSORBED = -1

# A candidate is bit-packed into one integer: score rank, offset within its run, merged piece ID.
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_PIECE_MASK = (1 << _PLACE_SHIFT) - 1
_NO_CANDIDATE = 1 << 62
_RUN_WIDTHS = (1, 4, 6, 8, 10, 13, 17, 24, 40, 96, 255)


class MergeRules:
    """BPE merge table mapping pairs of adjacent pieces to their merged piece and priority.

    Args:
        pieces: a mapping from the text of each regular piece to its ID and score.
        vocab_size: the full vocabulary size. Also used as the ID of out-of-vocabulary characters.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], vocab_size: int):
        self._stride = vocab_size + 1
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._lengths = np.ones(self._stride, np.int64)
        candidates, bigrams = {}, set()
        for text, (piece, score) in pieces.items():
            self._lengths[piece] = len(text)
            bigrams.update(pairwise(text))
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    pair_key = (
                        pieces[text[:split]][0] * self._stride + pieces[text[split:]][0]
                    )
                    candidates[pair_key] = ranks[score] << _RANK_SHIFT | piece
        self._pairs = pd.Index(list(candidates), dtype=np.int64)
        self._candidates = np.array([*candidates.values(), _NO_CANDIDATE])

        alphabet = sorted(
            {char for bigram in bigrams for char in bigram} & pieces.keys()
        )
        char_to_index = {char: index for index, char in enumerate(alphabet, 1)}
        self._letters = np.zeros(self._stride, np.int64)
        self._letters[[pieces[char][0] for char in alphabet]] = list(
            char_to_index.values()
        )
        self._stand_together = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        for left, right in bigrams:
            if left in char_to_index and right in char_to_index:
                self._stand_together[char_to_index[left], char_to_index[right]] = True

    def merge(
        self, char_ids: np.ndarray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Return the ID of the merged piece starting at each character, or `ABSORBED` within one.

        Args:
            char_ids: the piece ID of each character. The last one must not be mergeable.
            keys: a hash key per character, which determines dropout for candidates starting there.
            dropout: the probability of skipping a candidate.
        """
        char_indices = self._letters[char_ids]
        adjacency = self._stand_together
        can_merge = adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        starts = np.flatnonzero(np.append(True, ~can_merge))
        lengths = np.diff(starts, append=len(char_ids))

        state = _Segmentation(self, char_ids, keys, dropout)
        for prev_width, width in pairwise(_RUN_WIDTHS):
            run_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            state.merge_side_by_side(starts[run_indices], lengths[run_indices], width)
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            state.merge_long_run(int(starts[run]), int(lengths[run]))
        return state.symbols

    def lengths(self, pieces: np.ndarray) -> np.ndarray:
        return self._lengths[pieces]

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._candidates[self._pairs.get_indexer(left * self._stride + right)]

    def candidate(self, left: int, right: int) -> int:
        pair_key = left * self._stride + right
        return int(
            self._candidates[
                self._pairs.get_loc(pair_key) if pair_key in self._pairs else -1
            ]
        )


class _Segmentation:
    """Mutable symbol state for a batch of texts during merging."""

    def __init__(
        self, rules: MergeRules, char_ids: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.symbols = char_ids.astype(np.int64)
        self._previous = np.arange(-1, len(char_ids) - 1)
        self._first_candidates = rules.candidates(self.symbols[:-1], self.symbols[1:])
        self._rules, self._keys = rules, keys
        self._skipped_below = np.uint64(dropout * 2**53)

    def merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a batch of short runs with vectorized operations.

        Each run's queue is a matrix column with one row per offset, so its head is the minimum.
        """
        offsets = np.arange(width)[:, None]
        queues = (
            self._first_candidates.take(starts + offsets, mode="clip")
            | offsets << _PLACE_SHIFT
        )
        queues[offsets >= lengths - 1] = _NO_CANDIDATE
        cells = queues.ravel()
        n_runs = len(starts)
        symbols = self.symbols
        while len(
            active_runs := np.flatnonzero((heads := queues.min(0)) < _NO_CANDIDATE)
        ):
            heads = heads[active_runs]
            offset = heads >> _PLACE_SHIFT & 0xFF
            piece = heads & _PIECE_MASK
            cell = offset * n_runs + active_runs
            left = starts[active_runs] + offset
            cells[cell] = _NO_CANDIDATE
            accepted = np.flatnonzero(self._is_taken(left, piece))
            offset = offset[accepted]
            piece = piece[accepted]
            cell = cell[accepted]
            left = left[accepted]

            right, next_pos = self._join(left, piece)
            cells[cell + (right - left) * n_runs] = _NO_CANDIDATE
            cells[cell] = (
                self._rules.candidates(piece, symbols[next_pos])
                | offset << _PLACE_SHIFT
            )
            interior = np.flatnonzero(offset)
            prev_pos = self._previous[left[interior]]
            prev_length = left[interior] - prev_pos
            new_candidates = self._rules.candidates(symbols[prev_pos], piece[interior])
            cells[cell[interior] - prev_length * n_runs] = (
                new_candidates | (offset[interior] - prev_length) << _PLACE_SHIFT
            )

    def merge_long_run(self, start: int, length: int) -> None:
        """Merge one long run with a heap, which avoids scanning the whole run at every step."""
        rules = self._rules
        symbols = self.symbols
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if (candidate := rules.candidate(*pair)) < _NO_CANDIDATE:
                piece = candidate & _PIECE_MASK
                heapq.heappush(
                    heap, (candidate >> _RANK_SHIFT, int(left), right, piece, pair)
                )

        for left in range(start, start + length - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, piece, pair = heapq.heappop(heap)
            if (
                pair == (symbols[left], symbols[right])
                and self._is_taken([left], [piece])[0]
            ):
                _, next_pos = self._join(left, piece)
                push_candidate(left, next_pos)
                if left > start:
                    push_candidate(self._previous[left], left)

    def _is_taken(self, left: np.ndarray, piece: np.ndarray) -> np.ndarray:
        hashes = combine_hashes(np.asarray(piece).astype(np.uint64), self._keys[left])
        return hashes >> np.uint64(11) >= self._skipped_below

    def _join(
        self, left: np.ndarray, piece: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write `piece` at `left` and return the positions of the absorbed and next symbols."""
        right = left + self._rules.lengths(self.symbols[left])
        next_pos = left + self._rules.lengths(piece)
        self.symbols[left], self.symbols[right] = piece, ABSORBED
        self._previous[next_pos] = left
        return right, next_pos
