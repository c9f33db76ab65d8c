"""Task-local operations on a word-level generalised suffix tree.

A suffix is encoded as a sequence of symbols, each the 64-bit fingerprint of a few words. It is
truncated to the minimum repeat length plus one word. Each suffix also records its preceding word
and its start position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from rollbook.llm.batches import concat_ranges
from rollbook.llm.words import (
    CASE_SENSITIVE,
    Words,
    merge_spans,
    mix_hash,
    phrase_fingerprints,
)


@dataclass(frozen=True)
class TreeShape:
    """The tree depth (minimum repeat length) and the symbol length, both in words."""

    depth: int
    symbol_words: int = 7

    @property
    def symbol_lengths(self) -> list[int]:
        starts = range(0, self.depth, self.symbol_words)
        return [min(self.symbol_words, self.depth - start) for start in starts]

    @property
    def anchor_words(self) -> int:
        return max(2 * self.depth // 5, 1)


class Suffixes:
    """The suffixes of at least `shape.depth` words in a batch of texts.

    A suffix's anchor is its minimizer: the phrase with the lowest fingerprint in its first
    `shape.depth` words. Suffixes that share those words have the same anchor, so a suffix whose
    anchor occurs only once can be pruned. Adjacent suffixes usually share an anchor, which keeps
    the number of anchors small.
    """

    def __init__(self, texts: Sequence[bytes], shape: TreeShape):
        self._shape = shape
        self._words = words = Words(texts, CASE_SENSITIVE)
        self._fingerprints = words.fingerprints()
        self._starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - shape.depth + 1, 0)
        )
        self._phrases = phrase_fingerprints(self._fingerprints, shape.anchor_words)
        self._choices = shape.depth - shape.anchor_words + 1
        self._anchors = _sliding_extremum(np.minimum, self._phrases, self._choices)[
            self._starts
        ]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of anchor fingerprints, one per occurrence."""
        padded = np.zeros(len(self._phrases) + self._choices - 1, np.uint64)
        padded[self._starts + self._choices - 1] = self._anchors
        positions = np.flatnonzero(
            _sliding_extremum(np.maximum, padded, self._choices) == self._phrases
        )
        return np.searchsorted(positions, self._words.bounds), self._phrases[
            positions
        ].view(np.int64)

    def leaves(
        self, text_ids: np.ndarray, repeated_anchors: np.ndarray
    ) -> list[np.ndarray]:
        """Return leaf columns for the suffixes whose anchor is in `repeated_anchors`.

        The columns are `text_id`, `start`, `has_twin`, `before`, the path symbols and `after`.
        Suffixes that match from `before` through `after` are deduplicated, keeping the first and
        setting `has_twin`. They lie inside a longer repeat, so their positions are not needed.
        """
        starts = self._starts[
            pd.Index(self._anchors.view(np.int64)).isin(repeated_anchors)
        ]
        offsets = self._words.bounds
        word_hashes = self._fingerprints
        depth = self._shape.depth
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        terminators = mix_hash(~text_ids.view(np.uint64))[text_indices]
        before = np.where(
            starts > offsets[text_indices], word_hashes[starts - 1], terminators
        )
        ends = starts + depth
        after = np.where(
            ends < offsets[text_indices + 1],
            word_hashes.take(ends, mode="clip"),
            terminators,
        )
        lengths = self._shape.symbol_lengths
        phrase_hashes = {
            length: phrase_fingerprints(word_hashes, length) for length in set(lengths)
        }
        path = [
            phrase_hashes[length][starts + sum(lengths[:i])]
            for i, length in enumerate(lengths)
        ]

        symbols = [column.view(np.int64) for column in (before, *path, after)]
        group_ids = np.zeros(len(starts), np.int64)
        for column in symbols:
            group_ids = _assign_child_ids(group_ids, column)
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        metadata = [
            text_ids[text_indices[first_indices]],
            (starts - offsets[text_indices])[first_indices],
            counts > 1,
        ]
        return [*metadata, *(column[first_indices] for column in symbols)]


def find_repeat_boundaries(
    roots: np.ndarray,
    path: Sequence[np.ndarray],
    before: np.ndarray,
    after: np.ndarray,
    has_duplicate: np.ndarray,
    n_common: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees top-down and find where maximal repeats begin and end.

    Each level splits the internal nodes by the next symbol and prunes the resulting leaves. The
    remaining suffixes belong to internal nodes at full depth. Within such a node, a suffix with a
    unique preceding word begins a maximal repeat, and a suffix with a unique following word covers
    the last words of one.

    Args:
        roots: subtree key of each suffix.
        n_common: number of leading symbols each suffix is already known to share, counting the
            following word as one symbol.

    Returns:
        The indices of the boundary suffixes, and whether the repeat continues after each.
    """
    suffixes = np.arange(len(roots))
    nodes = pd.factorize(roots)[0]
    n_common = np.where(has_duplicate, len(path) + 1, n_common)
    for level, symbols in enumerate(path):
        nodes = _assign_child_ids(nodes, symbols[suffixes])
        is_internal = _is_shared(nodes) | (n_common[suffixes] > level)
        suffixes = suffixes[is_internal]
        nodes = nodes[is_internal]
    extends_right = _is_shared(_assign_child_ids(nodes, after[suffixes])) | (
        n_common[suffixes] > len(path)
    )
    extends_left = (
        _is_shared(_assign_child_ids(nodes, before[suffixes])) | has_duplicate[suffixes]
    )
    is_boundary = ~(extends_right & extends_left)
    return suffixes[is_boundary], extends_right[is_boundary]


def get_covered_spans(
    starts: np.ndarray, extends_right: np.ndarray, depth: int
) -> tuple:
    """Return the word spans covered by repeats in one text, given boundaries in ascending order."""
    last_starts = np.where(extends_right, np.append(starts[1:], starts[-1:]), starts)
    return merge_spans(starts, last_starts + depth)


def _assign_child_ids(nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct (node, symbol) pair."""
    codes, alphabet = pd.factorize(symbols)
    return pd.factorize(nodes * len(alphabet) + codes)[0]


def _is_shared(nodes: np.ndarray) -> np.ndarray:
    return np.bincount(nodes)[nodes] > 1


def _sliding_extremum(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values
