"""Load staged records into bronze, preserving their ingestion timestamps."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions.text import timestamp_literal
from rollbook.layers.bronze import get_new_records, deduplicate_records, with_lineage
from rollbook.operators.skew import lookup_join
from rollbook.schemas import (
    BACKFILLED_ROSTERS,
    ERASED_KEYS,
    FEEDS,
    STUDENTS,
    ROLLED_BACK_LOADS,
    Feed,
)
from rollbook.session import run_in_parallel
from rollbook.sources.history import read_history
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts from loading a batch of staged records."""

    feed: str
    rows_added: int
    rows_quarantined: int


def backfill(
    warehouse: Warehouse, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> list[LoadCounts]:
    """Backfill bronze, with the same result as applying every historical load in order.

    Idempotent, even if other data is loaded between runs.
    """
    with warehouse.transaction() as transaction:
        jobs = [partial(_backfill_feed, transaction, feed, data_dir) for feed in feeds]
        return run_in_parallel(warehouse.spark, jobs)


def store_loads(
    transaction: Transaction, feed: Feed, loads: DataFrame, may_be_replay: bool = False
) -> LoadCounts:
    """Merge staged records into bronze and quarantine those with a null key.

    With `may_be_replay`, null-key records matching quarantined rows are skipped as replays.
    """
    records = get_retained_records(transaction, feed, loads)
    jobs = [
        partial(
            _upsert_latest_records if feed.is_full_load else _append_new_records,
            transaction,
            feed,
            records,
        ),
        partial(_quarantine_null_keys, transaction, feed, records, may_be_replay),
    ]
    counts = LoadCounts(feed.name, *run_in_parallel(transaction.spark, jobs))
    log.info(
        "%s: %d rows added, %d without a key quarantined",
        feed.bronze.full_name,
        counts.rows_added,
        counts.rows_quarantined,
    )
    return counts


def get_retained_records(snapshot: Snapshot, feed: Feed, loads: DataFrame) -> DataFrame:
    """Add bronze lineage columns to staged records, excluding rolled-back and erased ones."""
    rolled_back = [
        timestamp_literal(load_time)
        for load_time in get_rolled_back_loads(snapshot, feed)
    ]
    records = with_lineage(
        loads.filter(~col("ingested_at").isin(rolled_back)) if rolled_back else loads
    )
    return exclude_erased_records(snapshot, feed, records)


def exclude_erased_records(
    snapshot: Snapshot, feed: Feed, records: DataFrame
) -> DataFrame:
    """Filter out records of erased students and any redeliveries of their erased facts."""
    if not snapshot.parts(ERASED_KEYS):
        return records
    for source_feed in dict.fromkeys([STUDENTS, feed]):
        erased_keys = snapshot.read(ERASED_KEYS).filter(col("feed") == source_feed.name)
        erased_keys = erased_keys.selectExpr(f"record_key AS {source_feed.key}")
        records = lookup_join(
            records, erased_keys, [source_feed.key], "left_anti"
        ).select(records.columns)
    return records


def get_rolled_back_loads(snapshot: Snapshot, feed: Feed) -> list[datetime]:
    """Collect a feed's rolled-back load timestamps. Rollbacks are manual, so the list is small."""
    if not snapshot.parts(ROLLED_BACK_LOADS):
        return []
    rollbacks = snapshot.read(ROLLED_BACK_LOADS).filter(col("feed") == feed.name)
    return [row["_ingested_at"] for row in rollbacks.collect()]


def _backfill_feed(transaction: Transaction, feed: Feed, data_dir: str) -> LoadCounts:
    """Backfill one feed, skipping already applied roster loads so they cannot override later files."""
    loads = read_history(transaction.spark, data_dir, feed)
    if not feed.is_full_load:
        return store_loads(transaction, feed, loads, may_be_replay=True)
    new_loads = loads.groupBy("ingested_at").agg(
        F.sum(F.hash(*loads.columns)).alias("fingerprint")
    )
    if transaction.parts(BACKFILLED_ROSTERS):
        new_loads = new_loads.join(
            transaction.read(BACKFILLED_ROSTERS), new_loads.columns, "left_anti"
        )
        new_loads = transaction.stage(new_loads)
        loads = lookup_join(loads, new_loads, ["ingested_at"], "left_semi")
    jobs = [
        partial(store_loads, transaction, feed, loads, may_be_replay=True),
        partial(transaction.append, BACKFILLED_ROSTERS, new_loads),
    ]
    return run_in_parallel(transaction.spark, jobs)[0]


def _append_new_records(
    transaction: Transaction, feed: Feed, records: DataFrame
) -> int:
    new_records = get_new_records(transaction.read(feed.bronze), records, feed)
    return transaction.append(feed.bronze, new_records).row_count


def _upsert_latest_records(
    transaction: Transaction, feed: Feed, records: DataFrame
) -> int:
    """Upsert records by lineage order, so a late-arriving load cannot overwrite newer rows."""
    parts = transaction.parts_of_students(feed.bronze, records)
    existing_df = transaction.read(feed.bronze, parts)
    write_result = transaction.replace(
        feed.bronze, deduplicate_records(existing_df.unionByName(records), feed), parts
    )
    return write_result.row_count - (existing_df.count() if parts else 0)


def _quarantine_null_keys(
    transaction: Transaction, feed: Feed, records: DataFrame, may_be_replay: bool
) -> int:
    null_key_df = records.filter(f"{feed.key} IS NULL").selectExpr(
        *feed.bronze.columns, "'null_key' AS problem", "string(NULL) AS raw_text"
    )
    if may_be_replay and transaction.parts(feed.refused_records):
        null_key_df = null_key_df.exceptAll(transaction.read(feed.refused_records))
    return transaction.append(feed.refused_records, null_key_df).row_count
