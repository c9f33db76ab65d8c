"""Vectorized 64-bit phrase (n-gram) fingerprints and a Bloom filter for membership tests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from rollbook.llm.batches import Batches, lengths_to_offsets, map_batches, concat_ranges
from rollbook.llm.packs import group_by_shard, packed, unpack_columns
from rollbook.llm.words import LOWER_CASE, Words, combine_hashes

# Fingerprints of the start-of-text and end-of-text tokens.
START, END = 1, 2
# Minimum count for a phrase to be considered recurring.
MIN_OCCURRENCES = 3

_BIT_SHIFTS = (40, 46, 52, 58)
_PHRASES_PER_SLOT = 4
_MOST_SLOTS = 1 << 22
_SLOTS_PER_SHARD = 1 << 16
_PHRASES_PER_PACK = 128


class Phrases:
    """A flat token sequence for a batch of texts, each wrapped in start and end tokens.

    Attributes:
        n_words: the word count of each text.
        owners: the index of the text that each token belongs to.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, LOWER_CASE)
        offsets = lengths_to_offsets(words.counts + 2)
        tokens = np.full(offsets[-1], END, np.uint64)
        tokens[offsets[:-1]] = START
        tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.fingerprints()
        self.n_words = words.counts
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts + 2)
        self._levels = [tokens]

    def fingerprints(self, length: int) -> np.ndarray:
        """Return the hash of each full sliding window of `length` tokens."""
        while len(self._levels) < length:
            self._levels.append(
                combine_hashes(self._levels[-1][:-1], self._levels[-1][1:])
            )
        return self._levels[length - 1].view(np.int64)

    def in_one_text(self, length: int) -> np.ndarray:
        """Return a mask of the `length`-token phrases that do not cross a text boundary."""
        end_text_indices = self.owners[length - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices


@dataclass(frozen=True)
class PhraseFilter:
    """A size-capped Bloom filter. It has no false negatives; false positives rise as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, members: DataFrame) -> PhraseFilter:
        """Build a filter from the `phrase` column. Each task fills one slot range at a time."""
        n_slots = min(
            1 << (members.count() // _PHRASES_PER_SLOT).bit_length(), _MOST_SLOTS
        )
        shard_size = min(n_slots, _SLOTS_PER_SHARD)

        def shard_phrases(batches: Batches) -> Iterator[list]:
            for phrases in (batch["phrase"].to_numpy() for batch in batches):
                yield packed(
                    (phrases & (n_slots - 1)) // shard_size,
                    [phrases],
                    _PHRASES_PER_PACK,
                )

        def fill_slots(batches: Batches) -> Iterator[list]:
            for shard, shard_batches in group_by_shard(batches):
                shard_slots = np.zeros(shard_size, np.int64)
                for (phrases,) in (
                    unpack_columns(batch, "phrase") for batch in shard_batches
                ):
                    bits = (1 << (phrases >> shift & 63) for shift in _BIT_SHIFTS)
                    np.bitwise_or.at(
                        shard_slots,
                        phrases & (shard_size - 1),
                        reduce(np.bitwise_or, bits),
                    )
                yield [[shard], [shard_slots.tobytes()]]

        packed_df = map_batches(
            members.select("phrase"), shard_phrases, "phrase binary, shard long"
        )
        packed_df = packed_df.repartition("shard").sortWithinPartitions("shard")
        slots = np.zeros(n_slots, np.int64)
        for shard, slot_bytes in map_batches(
            packed_df, fill_slots, "shard long, slots binary"
        ).collect():
            slots[shard * shard_size : (shard + 1) * shard_size] = np.frombuffer(
                slot_bytes, np.int64
            )
        return cls(slots)

    def may_hold(self, phrases: np.ndarray) -> np.ndarray:
        slots = self.slots[phrases & (len(self.slots) - 1)]
        bits = (slots >> (phrases >> shift & 63) for shift in _BIT_SHIFTS)
        return reduce(np.bitwise_and, bits, 1).astype(bool)

    def error_rate(self) -> float:
        """Estimate the false positive rate."""
        random_phrases = np.frombuffer(
            np.random.default_rng(0).bytes(1 << 17), np.int64
        )
        return float(self.may_hold(random_phrases).mean())


def sort_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints in ascending order and their original indices. The sort is stable.

    Sorting values is many times faster than `argsort`, especially with duplicates, so each index
    is stored in the low bits of its fingerprint.
    """
    index_mask = (1 << len(phrases).bit_length()) - 1
    indices = phrases & ~index_mask
    indices |= np.arange(len(phrases))
    indices.sort()
    indices &= index_mask
    sorted_phrases = phrases.take(indices)
    if (sorted_phrases[1:] < sorted_phrases[:-1]).any():
        # Some fingerprints differ only in the low bits. Merge sort is fast on nearly sorted data.
        sort_order = np.argsort(sorted_phrases, kind="stable")
        return sorted_phrases.take(sort_order), indices.take(sort_order)
    return sorted_phrases, indices
