"""Batch tokenisation of texts into offsets in a shared buffer, and 64-bit word fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from rollbook.llm.batches import lengths_to_offsets

SPACE = 0x20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 64


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps every separator to a space."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# Tokenisation modes. Lowercasing only affects A-Z, and only ASCII characters act as separators.
CASE_SENSITIVE = _build_translation_table(_WHITE_SPACE, fold_case=False)
LOWER_CASE = _build_translation_table(_WHITE_SPACE, fold_case=True)
ALPHANUMERIC = _build_translation_table(_ASCII_NON_ALPHANUMERICS, fold_case=True)


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Attributes:
        starts, lengths: Byte offset and length of each word in the concatenated buffer.
        text_starts: Byte offset of each text in the concatenated buffer.
        bounds: Word index boundaries; text `i` covers `bounds[i]:bounds[i + 1]`.
        counts: Word count of each text.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        # Pad the buffer so an 8-byte read from any offset within a word stays in bounds.
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._joined, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32))
        data = pa.py_buffer(self._joined.translate(None, b" "))
        return pa.Array.from_buffers(
            pa.binary(), len(self.starts), [None, offsets, data]
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a uint64."""
        sliding_windows = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        return sliding_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts, lengths = self.starts, self.lengths
        hashes = combine_hashes(lengths.astype(np.uint64), self.packed(starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
            chunks = self.packed(starts[pending] + offset, lengths[pending] - offset)
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[lengths[pending] > offset + 8]
        for word_index, start, length in zip(
            pending, starts[pending], lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._joined[start : start + length]
            )
        return hashes


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hash(first * _ODD_MULTIPLIER + second)


def phrase_fingerprints(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of every complete n-gram in a sequence of word hashes."""
    if n == 1:
        return word_hashes
    if n % 2:
        return combine_hashes(
            phrase_fingerprints(word_hashes, n - 1)[:-1], word_hashes[n - 1 :]
        )
    half_hashes = phrase_fingerprints(word_hashes, n // 2)
    return combine_hashes(half_hashes[: -n // 2], half_hashes[n // 2 :])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]
