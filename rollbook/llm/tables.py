"""Intermediate tables for the corpus operators, written to the shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)

from rollbook.llm.batches import text_bytes
from rollbook.storage.scratch import materialize, materialize_and_count

BROADCAST_BYTES = 64 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_key() -> Column:
    """Return a 128-bit hash of `text` for use as a deduplication and join key."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32)).alias("text_key")


def materialize_lookup(
    rows: DataFrame, array_bytes: Column | int = 0
) -> tuple[DataFrame, int]:
    """Materialize a lookup table for joining to the corpus, and return it with its row count.

    The table gets a broadcast hint if its estimated in-memory size is at most `BROADCAST_BYTES`,
    which avoids shuffling the texts. If it is larger, or the session has broadcasts disabled, a
    shuffle join is used. `array_bytes` is the size of the array values in each row.
    """
    observation = Observation()
    row_bytes = lit(24 * len(rows.columns)) + array_bytes
    lookup_df, count = materialize_and_count(
        rows.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    should_broadcast = (
        broadcast_enabled and (observation.get["bytes"] or 0) <= BROADCAST_BYTES
    )
    return broadcast(lookup_df) if should_broadcast else lookup_df, count


def materialize_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add unique, monotonically increasing row ids and materialize them so they stay stable."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that materialize their output."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
