"""Streaming ingestion into the bronze, silver and gold tables.

The fact streams expect complete loads in `ingested_at` order, since deduplication keeps the first
record for each id. A load is one file, or a subdirectory of files that appears atomically. The
roster stream accepts rows in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.operators.frames import union_all
from rollbook.plans.backfill import store_loads
from rollbook.plans.ingest import ingest_files
from rollbook.plans.refresh import refresh, update_class_days, update_silver
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, STUDENTS, Feed
from rollbook.session import run_in_parallel
from rollbook.storage.warehouse import Transaction, Warehouse
from rollbook.streaming.runner import (
    BatchId,
    Inbox,
    StreamJob,
    find_empty_files,
    file_stream,
    load_stream,
    complete_partial_loads,
)


def attendance_to_bronze(warehouse: Warehouse, inbox: Inbox) -> StreamJob:
    """Append incoming attendance records with new ids to bronze, and log the rows added."""
    return build_ingestion_job(
        warehouse, "attendance_to_bronze", inbox, [ATTENDANCE], then=[]
    )


def roster_to_silver(warehouse: Warehouse, inbox: Inbox) -> StreamJob:
    """Keep the student dimension current. A late-arriving load never overwrites newer data."""
    return build_ingestion_job(
        warehouse, "roster_to_silver", inbox, [STUDENTS], then=[update_silver]
    )


def facts_to_class_days(warehouse: Warehouse, inbox: Inbox) -> StreamJob:
    """Update the gold class-per-day table from incoming attendance and assessment records."""
    steps = [update_silver, update_class_days]
    return build_ingestion_job(
        warehouse, "facts_to_class_days", inbox, [ATTENDANCE, ASSESSMENTS], steps
    )


def documents_to_silver(warehouse: Warehouse, inbox: Inbox) -> StreamJob:
    """Ingest incoming assessment documents into bronze and silver, quarantining invalid ones."""

    def process_batch(files_df: DataFrame, _: BatchId) -> None:
        empty_files_df = find_empty_files(warehouse.spark, inbox, ASSESSMENTS)
        ingest_files(warehouse, ASSESSMENTS, files_df.unionByName(empty_files_df))
        refresh(warehouse, gold_tables=[])

    stream_df = file_stream(warehouse.spark, inbox, ASSESSMENTS)
    return StreamJob(warehouse, "documents_to_silver", stream_df, process_batch)


def build_ingestion_job(
    warehouse: Warehouse,
    name: str,
    inbox: Inbox,
    feeds: Sequence[Feed],
    then: Sequence[Callable[[Transaction], None]],
) -> StreamJob:
    """Build a job that merges each micro-batch into bronze and runs `then` in the same transaction.

    Multiple feeds are unioned into one stream, so their tables have a single writer and it does not
    matter which feed is ahead.
    """
    spark = warehouse.spark
    stream_df = union_all(
        load_stream(spark, inbox, feed).withColumn("feed", lit(feed.name))
        for feed in feeds
    )

    def store_feed(transaction: Transaction, batch_df: DataFrame, feed: Feed) -> None:
        loads_df = batch_df.filter(col("feed") == feed.name)
        if inbox.batch_bytes and not feed.is_full_load:
            loads_df = complete_partial_loads(loads_df, feed)
        store_loads(
            transaction,
            feed,
            loads_df.select(*feed.columns, "ingested_at", "source_file"),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with warehouse.transaction() as transaction:
            if transaction.claim_batch(*batch_id):
                run_in_parallel(
                    spark,
                    [
                        partial(store_feed, transaction, batch_df, feed)
                        for feed in feeds
                    ],
                )
                for step in then:
                    step(transaction)

    return StreamJob(warehouse, name, stream_df, process_batch)
