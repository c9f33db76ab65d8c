"""Shingle sets: the distinct word n-grams of a text, with A-Z lower-cased.

A text shorter than the shingle length yields a single shingle of all its words. A text without
words yields none.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from rollbook.llm.batches import lengths_to_offsets
from rollbook.llm.words import LOWER_CASE, Words, phrase_fingerprints

_COLUMNS_PER_BATCH = 4096


def build_shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of a text as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(length, len(words))))))


def hash_shingles(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of 64-bit shingle hashes."""
    words = Words(texts, LOWER_CASE)
    word_hashes = words.fingerprints()
    shingle_hashes = phrase_fingerprints(word_hashes, length)
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start > length:
            sorted_hashes = np.sort(shingle_hashes[start : end - length + 1])
            hash_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            hash_sets.append(
                phrase_fingerprints(word_hashes[start:end], max(end - start, 1))
            )
    return lengths_to_offsets([len(hashes) for hashes in hash_sets]), np.concatenate(
        hash_sets
    )


def count_shared_shingles(texts: Sequence[bytes], length: int) -> np.ndarray:
    """Count the shingle hashes shared by each pair of different texts in a small batch."""
    hash_sets = [hash_shingles([text], length)[1] for text in texts]
    unique_hashes, counts = np.unique(np.concatenate(hash_sets), return_counts=True)
    shared_hashes = unique_hashes[counts > 1]
    overlap_counts = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, len(shared_hashes), _COLUMNS_PER_BATCH):
        batch = shared_hashes[start : start + _COLUMNS_PER_BATCH]
        membership = [
            hashes.take(hashes.searchsorted(batch), mode="clip") == batch
            for hashes in hash_sets
        ]
        matrix = np.array(membership, np.float32)
        overlap_counts += (matrix @ matrix.T).astype(np.int64)
    return overlap_counts
