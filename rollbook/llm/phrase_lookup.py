"""Sum phrase gains per text using a lookup table that is too large to broadcast.

The table and the phrase occurrences are sharded by fingerprint and shuffled as small packed arrays.
Each task indexes one shard of the table and probes it with that shard's occurrences. The partial
sums are also packed, then shuffled to shards of consecutive texts. This avoids creating, sorting or
joining a row per occurrence, and each occurrence is looked up exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from rollbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    list_parts,
    map_batches,
    slice_batches,
)
from rollbook.llm.packs import group_by_shard, pack_parts, packed, unpack_columns
from rollbook.operators.frames import union_all
from rollbook.operators.sizing import get_shuffle_partitions, estimate_task_count

_PHRASES_PER_SHARD = 1 << 19
_TEXTS_PER_SHARD = 256
_PHRASES_PER_PACK = 128
_GAINS_SCHEMA = "base_gain binary, gain binary"


def sum_phrase_gains(occurrences: DataFrame, gain_table: DataFrame) -> DataFrame:
    """Return `n_seen` (known words), `base_gain` and `gain` totals for each `row` with a match.

    Args:
        occurrences: a unique `row` number and its `phrases`, as a list or a packed array,
            including duplicates.
        gain_table: one row per `phrase`, with its `base_gain` and `gain`.
    """
    min_shards = math.ceil(gain_table.count() / _PHRASES_PER_SHARD)
    n_shards = max(
        min_shards,
        estimate_task_count(occurrences) or 0,
        get_shuffle_partitions(occurrences),
    )
    # Packed arrays are sized in bytes, at eight bytes per phrase.
    is_packed = ("phrases", "binary") in occurrences.dtypes
    get_parts, slice_size = (
        (pack_parts, 8 * SLICE_BYTES) if is_packed else (list_parts, SLICE_BYTES)
    )

    def pack_table(batches: Batches) -> Iterator[list]:
        for batch in batches:
            phrases, *gains = (column.to_numpy() for column in batch.columns)
            yield _pack_by_shard(phrases % n_shards, phrases, *gains)

    def pack_occurrences(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, slice_size):
            offsets, phrases = get_parts(batch["phrases"])
            row_ids = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
            yield _pack_by_shard(phrases % n_shards, phrases, row_ids)

    gain_table = gain_table.select("phrase", "base_gain", "gain")
    occurrences = occurrences.select("phrases", "row")
    gain_table = map_batches(
        gain_table, pack_table, f"phrase binary, {_GAINS_SCHEMA}, shard long"
    )
    occurrences = map_batches(
        occurrences, pack_occurrences, "phrase binary, row binary, shard long"
    )
    packed_df = union_all([gain_table, occurrences]).withColumn(
        "is_use", isnotnull("row")
    )
    packed_df = packed_df.repartitionById(n_shards, col("shard").cast("int"))
    partial_sums = map_batches(
        packed_df.sortWithinPartitions("shard", "is_use"),
        _lookup_partial_sums,
        f"row binary, n_seen binary, {_GAINS_SCHEMA}, shard long",
    )
    partial_sums = partial_sums.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        partial_sums,
        _merge_partial_sums,
        "row long, n_seen long, base_gain double, gain double",
    )


def _pack_by_shard(shard_ids: np.ndarray, *values: np.ndarray) -> list:
    return packed(shard_ids, values, _PHRASES_PER_PACK)


def _lookup_partial_sums(batches: Batches) -> Iterator[list]:
    """Yield packed partial sums. Within each shard, table entries must precede occurrences."""
    for _, shard_batches in group_by_shard(batches):
        entries, index = [], None
        for batch in shard_batches:
            n_table_rows = batch["is_use"].false_count
            if n_table_rows:
                entries.append(
                    _unpack_with_gains(batch.slice(0, n_table_rows), "phrase")
                )
            if n_table_rows == len(batch) or not entries:
                continue
            if index is None:
                keys, base_gains, gains = map(np.concatenate, zip(*entries))
                index = pd.Index(keys)
            phrases, row_ids = unpack_columns(
                batch.slice(n_table_rows), "phrase", "row"
            )
            entry_indices = index.get_indexer(phrases)
            group_ids, row_ids = pd.factorize(row_ids[entry_indices >= 0])
            entry_indices = entry_indices[entry_indices >= 0]
            terms = (
                base_gains[entry_indices] > 0,
                base_gains[entry_indices],
                gains[entry_indices],
            )
            n_seen, *sums = (
                np.bincount(group_ids, weights, len(row_ids)) for weights in terms
            )
            if len(row_ids):
                yield _pack_by_shard(
                    row_ids // _TEXTS_PER_SHARD, row_ids, n_seen.astype(np.int64), *sums
                )


def _merge_partial_sums(batches: Batches) -> Iterator[list]:
    """Aggregate partial sums into one row per text."""
    for shard, shard_batches in group_by_shard(batches):
        totals, has_match = np.zeros((3, _TEXTS_PER_SHARD)), np.zeros(
            _TEXTS_PER_SHARD, bool
        )
        for batch in shard_batches:
            row_ids, *sums = _unpack_with_gains(batch, "row", "n_seen")
            positions = row_ids % _TEXTS_PER_SHARD
            has_match[positions] = True
            totals += [
                np.bincount(positions, weights, _TEXTS_PER_SHARD) for weights in sums
            ]
        n_seen, *gains = (total[has_match] for total in totals)
        yield [
            shard * _TEXTS_PER_SHARD + np.flatnonzero(has_match),
            n_seen.astype(np.int64),
            *gains,
        ]


def _unpack_with_gains(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [
        *unpack_columns(batch, *names),
        *unpack_columns(batch, "base_gain", "gain", dtype=np.float64),
    ]
