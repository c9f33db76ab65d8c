"""Run each streaming job over the stored history and return its output table.

The history in `data_dir` is split into `batches` time ranges, and the job restarts between them.
Tables are written to `warehouse_dir`, by default a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.backfill import backfill
from rollbook.plans.refresh import refresh
from rollbook.schemas import (
    ASSESSMENTS,
    ATTENDANCE,
    CLASS_DAYS,
    DIM_STUDENTS,
    FACT_ASSESSMENTS,
    STUDENTS,
    Feed,
    Table,
)
from rollbook.sources.history import read_history
from rollbook.sources.landing import read_landed_files
from rollbook.storage.warehouse import Warehouse, open_warehouse
from rollbook.streaming import ingestion
from rollbook.streaming.absence_alerts import (
    ABSENCE_ALERTS,
    STATE_COLUMNS,
    absence_alerts,
)
from rollbook.streaming.hourly_quality import HOURLY_QUALITY, hourly_quality
from rollbook.streaming.replay import replay
from rollbook.streaming.runner import Inbox, StreamJob
from rollbook.streaming.unattended_results import UNATTENDED_RESULTS, unattended_results

DEFAULT_BATCHES = 3


def stream_attendance_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append attendance loads to an empty bronze table as they arrive."""
    warehouse = open_warehouse(spark, warehouse_dir)
    job_factory = ingestion.attendance_to_bronze
    _replay_loads(warehouse, "marks", job_factory, data_dir, [ATTENDANCE], batches)
    return _read_table(warehouse, ATTENDANCE.bronze)


def stream_roster_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert a stream of roster rows into the student dimension."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay_loads(
        warehouse, "roster", ingestion.roster_to_silver, data_dir, [STUDENTS], batches
    )
    return _read_table(warehouse, DIM_STUDENTS)


def stream_assessment_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest landed assessment documents through bronze and return the newly written silver rows."""
    warehouse = open_warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, [STUDENTS, ASSESSMENTS])
    refresh(warehouse, gold_tables=[])
    initial_snapshot = warehouse.snapshot()
    landed_files = {
        ASSESSMENTS.landing_table: read_landed_files(spark, data_dir, ASSESSMENTS)
    }
    replay(
        warehouse,
        "documents",
        ingestion.documents_to_silver,
        landed_files,
        "received_at",
        batches,
    )
    return (
        warehouse.snapshot()
        .written_since(initial_snapshot, FACT_ASSESSMENTS)
        .drop(FACT_ASSESSMENTS.stamp)
    )


def stream_class_daily_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the gold daily class performance table from the attendance and assessment streams."""
    warehouse = open_warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, [STUDENTS])
    feeds = [ATTENDANCE, ASSESSMENTS]
    _replay_loads(
        warehouse, "class_days", ingestion.facts_to_class_days, data_dir, feeds, batches
    )
    return _read_table(warehouse, CLASS_DAYS)


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_days: int = 3,
) -> DataFrame:
    """Track each student's current absence streak and alert on streaks of at least `min_days`."""
    warehouse = open_warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, [STUDENTS])
    job_factory = partial(absence_alerts, min_days=min_days)
    _replay_loads(warehouse, "alerts", job_factory, data_dir, [ATTENDANCE], batches)
    return _read_table(warehouse, ABSENCE_ALERTS).drop(*STATE_COLUMNS)


def stream_attendance_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    late_after_hours: float = 24,
) -> DataFrame:
    """Compute volume and data quality metrics for attendance records by creation hour."""
    warehouse = open_warehouse(spark, warehouse_dir)
    job_factory = partial(hourly_quality, late_after_hours=late_after_hours)
    _replay_loads(warehouse, "quality", job_factory, data_dir, [ATTENDANCE], batches)
    return _read_table(warehouse, HOURLY_QUALITY)


def stream_assessed_but_absent(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Reconcile assessments with attendance to find results for students not marked present."""
    warehouse = open_warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, [STUDENTS])
    feeds = [ATTENDANCE, ASSESSMENTS]
    _replay_loads(warehouse, "findings", unattended_results, data_dir, feeds, batches)
    return _read_table(warehouse, UNATTENDED_RESULTS)


def _replay_loads(
    warehouse: Warehouse,
    name: str,
    job_factory: Callable[[Warehouse, Inbox], StreamJob],
    data_dir: str,
    feeds: Iterable[Feed],
    batches: int,
) -> None:
    history_dfs = {
        feed.history_table: read_history(warehouse.spark, data_dir, feed)
        for feed in feeds
    }
    replay(warehouse, name, job_factory, history_dfs, "ingested_at", batches)


def _read_table(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).selectExpr(*table.columns)
