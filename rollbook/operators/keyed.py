"""Primary key operations on DataFrames: deduplication, insert-if-absent and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    when,
    xxhash64,
)

from rollbook.operators.frames import union_all
from rollbook.operators.sizing import (
    fits_one_task,
    estimate_source_bytes,
    estimate_task_count,
)
from rollbook.operators.skew import will_be_broadcast

# Caps the broadcast size. The false positive rate is about 1% at 20 million keys.
_BLOOM_FILTER_WORDS = 2**22
# Prefiltering existing keys is only worthwhile from this table-to-batch size ratio upwards.
_PREFILTER_SIZE_RATIO = 4
# Hot key thresholds: the row count that overloads one task, and its expected count in the sample.
_CROWDED_ROWS, _CROWDED_IN_SAMPLE = 250_000, 25


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit to each
    input partition before the shuffle, so a hot key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {int(n)}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, key, order_by, 1, "_position").drop("_position")


def first_per_key_bounded(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    min_tasks: int = 1,
) -> DataFrame:
    """Run `first_per_key` with bounded task sizes. Use when the key columns are cheap to rescan.

    Sorting input partitions removes few rows when most keys have few duplicates, so large inputs
    are sorted only after the shuffle, except for hot keys. Sampling detects hot keys and estimates
    the row count. It only affects the task count and which path each key takes.
    """
    if fits_one_task(df):
        return first_per_key(df, key, order_by)
    key_hash = xxhash64(*key)
    fraction = _CROWDED_IN_SAMPLE / _CROWDED_ROWS
    key_counts = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hash_if_hot = when(col("count") >= _CROWDED_IN_SAMPLE, col("digest"))
    sample_size, hot_hashes = key_counts.agg(
        F.sum("count"), collect_list(hash_if_hot)
    ).first()
    if not (tasks := estimate_task_count(df, (sample_size or 0) / fraction)):
        return first_per_key(df, key, order_by)
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    non_hot_df = df.filter(~is_hot).repartition(max(tasks, min_tasks), *key)
    return union_all(
        first_per_key(subset, key, order_by)
        for subset in (non_hot_df, df.filter(is_hot))
    )


def find_existing_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch keys that already exist in `target`, for an anti join to find new rows.

    A direct anti join can only broadcast the target side, so it would shuffle every target key.
    Reversing the join lets Spark broadcast a small batch and only scan the target keys. For larger
    batches, a Bloom filter prunes the target keys before the shuffle.
    """
    candidate_keys = target.select(*key)
    batch_keys = batch.select(*key).distinct()
    if not will_be_broadcast(batch_keys):
        candidate_keys = _apply_bloom_filter(candidate_keys, batch.select(*key))
    return candidate_keys.join(batch_keys, list(key), "left_semi")


def get_anti_join_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `find_existing_keys`, or all target keys if `target` is not much larger than `batch`.

    In the latter case, shuffling them costs about as much as shuffling the batch, and no keys are
    broadcast.
    """
    if estimate_source_bytes(target) < _PREFILTER_SIZE_RATIO * estimate_source_bytes(
        batch
    ):
        return target.select(*key).hint("merge")
    return find_existing_keys(target, batch, key)


def _apply_bloom_filter(probe_keys: DataFrame, build_keys: DataFrame) -> DataFrame:
    """Return the `probe_keys` found in `build_keys`, plus a few false positives.

    Each build key sets four bits of a single 64-bit word.
    """
    key_hash = f"xxhash64({', '.join(probe_keys.columns)})"
    word_index = expr(f"pmod({key_hash} >> 24, {_BLOOM_FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = build_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return probe_keys.join(broadcast(bloom_filter), might_contain, "left_semi")


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target` with whole rows replaced or inserted from `batch`, whose keys must be unique."""
    return target.join(batch, list(key), "left_anti").unionByName(
        batch, allowMissingColumns=True
    )
