"""Partition tuning that keeps task sizes bounded as data volume grows.

Records take 10-20x their Parquet size in memory. Spark sizes tasks by compressed bytes and a fixed
shuffle partition count, so each task of a large sort can end up processing gigabytes.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_RECORDS_PER_TASK = 1_000_000
# Roughly equivalent to _RECORDS_PER_TASK, unless the data compresses unusually well.
_FILE_BYTES_PER_TASK = 8 * 2**20
_UNKNOWN_SIZE = 2**50

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

_settings_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known source sizes from plan statistics, without reading any data."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the source files fit in a single task and so need no further sizing."""
    return estimate_source_bytes(df) <= _FILE_BYTES_PER_TASK


def estimate_task_count(df: DataFrame, row_count: float = 0) -> int | None:
    """Estimate the number of tasks `df` needs, or return None if the session default is enough.

    Passing an estimated `row_count` keeps tasks small regardless of the compression ratio.
    """
    tasks = math.ceil(
        max(
            estimate_source_bytes(df) / _FILE_BYTES_PER_TASK,
            row_count / _RECORDS_PER_TASK,
        )
    )
    default_tasks = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return tasks if tasks > default_tasks else None


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fitted_tasks(spark: SparkSession) -> Iterator[None]:
    """Let `tune_partitions` override session settings, restoring them when the last context exits."""
    with _settings_lock:
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _original_settings.pop(spark, {}).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def tune_partitions(df: DataFrame) -> DataFrame:
    """Reduce scan and shuffle partition sizes as needed for `df`, never increasing them.

    Only takes effect inside `fitted_tasks`. Unlike an explicit repartition, this still lets Spark
    coalesce small partitions and split skewed ones.
    """
    spark = df.sparkSession
    with _settings_lock:
        if _active_context_counts[spark] and (tasks := estimate_task_count(df)):
            partitions = spark.conf.get(
                _INITIAL_PARTITIONS, None
            ) or get_shuffle_partitions(df)
            overrides = {_INITIAL_PARTITIONS: max(tasks, int(partitions))}
            parse_bytes = getattr(
                spark._jvm, "org.apache.spark.util.Utils"
            ).byteStringAsBytes
            for name, max_bytes in _PARTITION_BYTE_LIMITS.items():
                overrides[name] = min(max_bytes, parse_bytes(spark.conf.get(name)))
            for name, value in overrides.items():
                _original_settings.setdefault(spark, {}).setdefault(
                    name, spark.conf.get(name, None)
                )
                spark.conf.set(name, value)
    return df
