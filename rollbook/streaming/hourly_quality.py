"""Volume and data quality metrics for attendance records, aggregated by hour of creation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, window

from rollbook.operators.keyed import upsert
from rollbook.quality.rules import is_invalid_status
from rollbook.schemas import ATTENDANCE, Table
from rollbook.storage.warehouse import Warehouse
from rollbook.streaming.runner import BatchId, Inbox, StreamJob, load_stream

HOURLY_QUALITY = Table(
    "monitoring",
    "hourly_attendance_quality",
    {
        "hour_start": "timestamp_ntz",
        "records": "bigint",
        "null_keys": "bigint",
        "bad_statuses": "bigint",
        "late_records": "bigint",
    },
    key=("hour_start",),
    stamp="_updated_at",
)


def hourly_quality(
    warehouse: Warehouse, inbox: Inbox, late_after_hours: float = 24
) -> StreamJob:
    """Count incoming records per hour, and upsert the hours updated by each micro-batch.

    The running counts are kept in Spark's state store. There is one row per hour, so they need no
    watermark and fit in one file. They are cumulative totals, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
        with warehouse.transaction() as transaction:
            existing_df = transaction.read(HOURLY_QUALITY)
            updates_df = transaction.stage(batch_df.repartition(1))
            transaction.replace(
                HOURLY_QUALITY, upsert(existing_df, updates_df, HOURLY_QUALITY.key)
            )

    counts_df = count_by_hour(
        load_stream(warehouse.spark, inbox, ATTENDANCE), late_after_hours
    )
    return StreamJob(warehouse, "hourly_quality", counts_df, upsert_batch)


def count_by_hour(attendance_df: DataFrame, late_after_hours: float) -> DataFrame:
    """Aggregate a stream or a batch of staged records into `HOURLY_QUALITY` rows."""
    is_late = col("ingested_at") > col("created_at") + timedelta(hours=late_after_hours)
    hourly_df = attendance_df.groupBy(window("created_at", "1 hour")).agg(
        expr("count(*) AS records"),
        expr("count_if(attendance_id IS NULL) AS null_keys"),
        count_if(is_invalid_status()).alias("bad_statuses"),
        count_if(is_late).alias("late_records"),
    )
    return hourly_df.selectExpr("window.start AS hour_start", "* EXCEPT (window)")
