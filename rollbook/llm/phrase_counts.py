"""Exact counts of recurring phrases (n-grams), without creating a row for each non-recurring one.

Most phrases occur once, so a plain aggregation would hash and shuffle a row for nearly every token.
Instead, each slice of texts is pre-aggregated map-side, the partial counts are packed and sharded
by fingerprint, and each task sums one shard at a time. Shard size stays bounded because the shard
count scales with the corpus and even the most frequent phrase has only one entry per slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    map_batches,
    run_bounds,
    slice_batches,
)
from rollbook.llm.packs import group_by_shard, packed, unpack_columns
from rollbook.llm.phrases import MIN_OCCURRENCES, PhraseFilter, Phrases, sort_phrases
from rollbook.llm.words import combine_hashes
from rollbook.operators.sizing import get_shuffle_partitions

# Larger slices pre-aggregate more duplicates before the data leaves Python.
_COUNT_SLICE_BYTES = 8 * SLICE_BYTES
_TOKENS_PER_TASK = 1 << 22
_TOKENS_PER_SHARD = 1 << 20
_PHRASES_PER_PACK = 128
_PACK_SCHEMA = "context binary, suffix binary, count binary, shard long"


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `count` of each token, with its fingerprint in the `phrase` column.

    Most tokens repeat, so a row-based aggregation is cheap enough.
    """

    def count_slices(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
            tokens = np.concatenate(
                [phrases.fingerprints(1) for phrases in _iter_phrase_batches(batch)]
            )
            yield np.unique(tokens, return_counts=True)

    partial_counts = map_batches(texts, count_slices, "phrase long, count long")
    return partial_counts.groupBy("phrase").agg(F.sum("count").alias("count"))


def phrase_counts(
    texts: DataFrame,
    n_tokens: int,
    length: int,
    subphrase_filter: Broadcast[PhraseFilter],
    levels: int = 1,
) -> DataFrame:
    """Return each recurring `phrase` of `length` tokens with its `count`, `context` and `suffix`.

    `context` is the phrase without its last token, and `suffix` is the phrase without its first.

    Args:
        texts: a DataFrame with a single `text` column, as produced by `text_bytes`.
        n_tokens: the total token count. Used only to size the shards; does not affect the counts.
        subphrase_filter: a filter of recurring phrases of `length - 1` tokens. A phrase can only
            recur if both its context and suffix do, so all other phrases are skipped.
        levels: the number of consecutive phrase lengths to count, starting at `length`. The
            `length` output column distinguishes them.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_tokens / _TOKENS_PER_TASK),
        min(get_shuffle_partitions(texts), n_cores),
    )
    n_shards = n_tasks * max(math.ceil(n_tokens / n_tasks / _TOKENS_PER_SHARD), 1)

    def count_slices(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
            candidates = (
                _find_candidate_occurrences(
                    phrase_batch, length, subphrase_filter.value, levels
                )
                for phrase_batch in _iter_phrase_batches(batch)
            )
            for level, level_candidates in enumerate(zip(*candidates)):
                contexts, suffixes = map(np.concatenate, zip(*level_candidates))
                *count_columns, phrases = _sum_pair_counts(
                    contexts, suffixes, np.ones_like(contexts)
                )
                shard_ids = level * n_shards + _assign_range_partitions(
                    phrases, n_shards
                )
                yield packed(shard_ids, count_columns, _PHRASES_PER_PACK)

    def count_shards(batches: Batches) -> Iterator[list]:
        for shard_id, shard_batches in group_by_shard(batches):
            partial_counts = (
                unpack_columns(batch, "context", "suffix", "count")
                for batch in shard_batches
            )
            count_columns = _sum_pair_counts(
                *map(np.concatenate, zip(*partial_counts)), MIN_OCCURRENCES
            )
            yield [
                *count_columns,
                np.full(len(count_columns[0]), length + shard_id // n_shards, np.int32),
            ]

    packs = map_batches(texts, count_slices, _PACK_SCHEMA)
    packs = packs.repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
    return map_batches(
        packs.sortWithinPartitions("shard"),
        count_shards,
        "context long, suffix long, count long, phrase long, length int",
    )


def _iter_phrase_batches(texts: pa.RecordBatch) -> Iterator[Phrases]:
    """Yield `Phrases` in small batches so working arrays reuse memory and stay in the CPU cache."""
    return (Phrases(batch["text"].to_pylist()) for batch in slice_batches([texts]))


def _find_candidate_occurrences(
    phrases: Phrases, length: int, subphrase_filter: PhraseFilter, levels: int
) -> list[tuple]:
    """For each length, return the context and suffix of every candidate phrase occurrence."""
    may_recur = subphrase_filter.may_hold(phrases.fingerprints(length - 1))
    candidates = []
    for phrase_length in range(length, length + levels):
        may_recur = may_recur[:-1] & may_recur[1:] & phrases.in_one_text(phrase_length)
        positions = np.flatnonzero(may_recur)
        subphrases = phrases.fingerprints(phrase_length - 1)
        candidates.append((subphrases[positions], subphrases[positions + 1]))
    return candidates


def _assign_range_partitions(fingerprints: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign fingerprints to equal-width range partitions, so sorted input needs no reordering."""
    return ((fingerprints >> 32) + (1 << 31)) * n_partitions >> 32


def _sum_pair_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray, min_count: int = 1
) -> list[np.ndarray]:
    """Sum counts by (context, suffix), keeping pairs with a total of at least `min_count`.

    Returns:
        Arrays of contexts, suffixes, total counts and phrase fingerprints.
    """
    phrases = combine_hashes(contexts.view(np.uint64), suffixes.view(np.uint64)).view(
        np.int64
    )
    phrases, order = sort_phrases(phrases)
    contexts = contexts.take(order)
    # The phrase fingerprint and context uniquely determine the suffix.
    if ((phrases[1:] == phrases[:-1]) & (contexts[1:] != contexts[:-1])).any():
        # Fingerprint collision: fall back to the slower two-key sort to group equal pairs.
        pair_order = np.lexsort((contexts, phrases))
        contexts = contexts[pair_order]
        order = order[pair_order]
    bounds = run_bounds(phrases, contexts)
    starts = bounds[:-1]
    totals = np.diff(lengths_to_offsets(counts.take(order)).take(bounds))
    if min_count > 1:
        starts = starts[totals >= min_count]
        totals = totals[totals >= min_count]
    return [
        contexts.take(starts),
        suffixes.take(order.take(starts)),
        totals,
        phrases.take(starts),
    ]
