"""Bronze layer: one row per key, with raw source values and lineage columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_last

from rollbook.operators.keyed import (
    first_per_key,
    first_per_key_bounded,
    get_anti_join_keys,
)
from rollbook.operators.sizing import get_shuffle_partitions
from rollbook.schemas import Feed


def with_lineage(staged_df: DataFrame) -> DataFrame:
    """Rename the staged lineage columns to their bronze names."""
    return staged_df.withColumnsRenamed(
        {"ingested_at": "_ingested_at", "source_file": "_source_file"}
    )


def deduplicate_records(
    df: DataFrame, feed: Feed, arrival_cols: Sequence[str] = ("_ingested_at",)
) -> DataFrame:
    """Deduplicate records by key, as if they were loaded in arrival order.

    Full-load feeds keep the latest arrival and other feeds keep the earliest. This takes a single
    shuffle regardless of the number of loads. Records with a null key are dropped.
    """
    arrival_order = [
        desc(name) if feed.is_full_load else asc(name) for name in arrival_cols
    ]
    return _get_first_per_key(df, feed, arrival_order)


def get_new_records(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    feed: Feed,
    arrival_cols: Sequence[str] = ("_ingested_at",),
) -> DataFrame:
    """Return the earliest-arriving record for each key not yet in the bronze table.

    Deduplicating before the join prevents skew from heavily duplicated keys.
    """
    deduped_df = _get_first_per_key(
        incoming_df, feed, [asc(name) for name in arrival_cols]
    )
    return deduped_df.join(
        get_anti_join_keys(existing_df, incoming_df, [feed.key]), feed.key, "left_anti"
    )


def deduplicate_per_load(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate records by key within each staged load."""
    keyed_df = staged_df.filter(f"{feed.key} IS NOT NULL")
    return first_per_key(
        keyed_df, [feed.key, "ingested_at"], _order_within_load(staged_df, feed)
    )


def _get_first_per_key(
    df: DataFrame, feed: Feed, arrival_order: list[Column]
) -> DataFrame:
    order_by = arrival_order + _order_within_load(df, feed)
    keyed_df = df.filter(f"{feed.key} IS NOT NULL")
    # Joins on student_id reuse the roster's partitioning, so keep at least the configured count.
    min_partitions = get_shuffle_partitions(df) if feed.is_full_load else 1
    return first_per_key_bounded(keyed_df, [feed.key], order_by, min_partitions)


def _order_within_load(df: DataFrame, feed: Feed) -> list[Column]:
    """Return a deterministic sort order: latest source record first, other columns break ties."""
    value_cols = [name for name in feed.columns if name not in (feed.key, feed.recency)]
    file_cols = [name for name in ("source_file", "_source_file") if name in df.columns]
    return [desc_nulls_last(feed.recency), *map(asc_nulls_last, value_cols + file_cols)]
