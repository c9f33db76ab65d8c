"""Replay stored history through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from rollbook.operators.sizing import tune_partitions, fitted_tasks
from rollbook.session import run_in_parallel
from rollbook.storage.paths import SharedPath
from rollbook.storage.warehouse import Warehouse, section_of
from rollbook.streaming.runner import Inbox, StreamJob


def replay(
    warehouse: Warehouse,
    name: str,
    job_factory: Callable[[Warehouse, Inbox], StreamJob],
    tables: Mapping[str, DataFrame],
    time_column: str,
    batches: int,
) -> None:
    """Deliver tables to a job's inbox in chronological order, in up to `batches` batches.

    The job starts and stops once per batch, as it would under a scheduler, so every batch after
    the first resumes from the checkpoint. Rows with the same timestamp stay in the same batch.

    Batches are staged in the warehouse, in a directory keyed by `name` and the input files. A
    restarted replay resumes where it stopped and never delivers a batch twice.

    Args:
        name: Distinguishes this replay from other replays of the same tables.
        job_factory: Builds the job from a warehouse and an inbox.
        tables: The DataFrames to replay, keyed by inbox subdirectory name.
    """
    input_files = sorted(path for rows in tables.values() for path in rows.inputFiles())
    # A file listing DataFrame has no input files. The ledger prevents duplicate loads in that case.
    fingerprint = (
        sha256(repr(input_files).encode()).hexdigest() if input_files else uuid4().hex
    )
    replay_dir = warehouse.root / f"replays/{name}-{fingerprint[:16]}"
    pending_dir = replay_dir / "waiting"
    inbox_dir = replay_dir / "inbox"
    if not pending_dir.exists():
        staging_dir = replay_dir / f"draft-{uuid4().hex}"
        staging_dir.make_folder()
        split_tasks = [
            partial(_split_by_time, rows, time_column, batches, staging_dir / table)
            for table, rows in tables.items()
        ]
        run_in_parallel(warehouse.spark, split_tasks)
        staging_dir.rename(pending_dir)

    is_resuming = inbox_dir.exists()
    job = job_factory(warehouse, Inbox(str(inbox_dir), batch_bytes=None))
    if is_resuming:
        job.catch_up()
    pending_partitions = {
        table: [entry for entry in (pending_dir / table).names() if "=" in entry]
        for table in tables
    }
    for partition in sorted(set().union(*pending_partitions.values()), key=section_of):
        for table in tables:
            if partition in pending_partitions[table]:
                (pending_dir / table / partition).rename(
                    inbox_dir / table / str(section_of(partition))
                )
        job.catch_up()


def _split_by_time(
    rows: DataFrame, time_column: str, batches: int, folder: SharedPath
) -> None:
    """Split rows into `batches` equal time ranges and write each as a numbered partition."""
    epoch_seconds = expr(f"bigint({time_column} - TIMESTAMP_NTZ '1970-01-01')")
    min_seconds, max_seconds = rows.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return
    batch_index = floor(
        (epoch_seconds - min_seconds) * batches / (max_seconds - min_seconds + 1)
    )
    with fitted_tasks(rows.sparkSession):
        batched_df = tune_partitions(rows).withColumn("delivery", batch_index)
        batched_df.write.parquet(str(folder), partitionBy="delivery")
