"""End-to-end batch jobs. Each returns the data it wrote or a summary report.

`data_dir` holds the load history and, for the jobs that load files, the landing area. Tables are
written to `warehouse_dir`, by default a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics.roster import cluster_duplicate_students
from rollbook.layers.access import DerivedLayers, StoredLayers
from rollbook.layers.silver import (
    FACT_SPECS,
    ATTENDANCE_SPEC,
    ASSESSMENT_SPEC,
    FactSpec,
    find_orphan_student_ids,
)
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.sizing import tune_partitions
from rollbook.operators.skew import will_be_broadcast
from rollbook.plans import transform
from rollbook.plans.backfill import backfill
from rollbook.plans.corrections import find_largest_load, roll_back_load
from rollbook.plans.erasure import erase_students
from rollbook.plans.ingest import (
    summarize_daily_ingestion,
    ingest_files,
    ingest_landing,
    summarize_quarantine,
)
from rollbook.plans.merging import (
    merge_student_ids,
    get_summary_with_merge_counts,
    suggest_merges,
)
from rollbook.plans.recovery import FailurePoint, FaultInjectingWarehouse
from rollbook.plans.refresh import refresh
from rollbook.plans.run import run_ingestion, run_warehouse, with_retries
from rollbook.quality.lineage import diff_class_days
from rollbook.schemas import (
    ASSESSMENTS,
    ATTENDANCE,
    CLASS_DAYS,
    DIM_STUDENTS,
    FEEDS,
    LINEAGE_COLUMNS,
    STUDENT_SUMMARY,
    STUDENTS,
    Feed,
    Table,
)
from rollbook.session import run_in_parallel
from rollbook.sources.history import read_history
from rollbook.sources.landing import read_landed_files
from rollbook.storage.warehouse import Transaction, Warehouse, open_warehouse

_CHECK_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "row_count": "bigint",
    "key_errors": "bigint",
    "warning_rows": "bigint",
}


def bronze_students(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the bronze student table with the latest roster record for each student."""
    return _create_backfilled_warehouse(
        spark, data_dir, warehouse_dir, [STUDENTS]
    ).read(STUDENTS.bronze)


def bronze_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the bronze attendance table with the first record loaded for each key."""
    return _create_backfilled_warehouse(
        spark, data_dir, warehouse_dir, [ATTENDANCE]
    ).read(ATTENDANCE.bronze)


def bronze_assessments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the bronze assessment table with the first record loaded for each key."""
    return _create_backfilled_warehouse(
        spark, data_dir, warehouse_dir, [ASSESSMENTS]
    ).read(ASSESSMENTS.bronze)


def ingest_students_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Upsert the landed roster files into the backfilled table, and return the whole table."""
    return _ingest_and_get_written_rows(
        spark, data_dir, warehouse_dir, STUDENTS, source_name
    )


def ingest_attendance_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Append the landed attendance files to the backfilled table, and return the rows added."""
    return _ingest_and_get_written_rows(
        spark, data_dir, warehouse_dir, ATTENDANCE, source_name
    )


def ingest_assessments_json(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Append the landed assessment documents to the backfilled table, and return the rows added."""
    return _ingest_and_get_written_rows(
        spark, data_dir, warehouse_dir, ASSESSMENTS, source_name
    )


def dim_students(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the silver student dimension from the load history."""
    return _publish_table(spark, data_dir, warehouse_dir, DIM_STUDENTS)


def fact_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the silver attendance facts: one row per record, with its class and a presence flag."""
    return _publish_facts(spark, data_dir, warehouse_dir, ATTENDANCE_SPEC)


def fact_assessments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the silver assessment facts: one row per result, with its class and percentage."""
    return _publish_facts(spark, data_dir, warehouse_dir, ASSESSMENT_SPEC)


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze facts that fail silver validation; return them with reason and lineage."""
    layers = DerivedLayers(spark, data_dir)

    def quarantine_facts(
        transaction: Transaction, roster: DataFrame, fact: FactSpec
    ) -> DataFrame:
        history = tune_partitions(read_history(spark, data_dir, fact.feed))
        # Stage the ids so their size is known before any facts are shuffled for the join.
        unknown_ids = transaction.stage(find_orphan_student_ids(history, roster))
        hot_keys = (
            [] if will_be_broadcast(unknown_ids) else layers.busy_students(fact.feed)
        )
        bronze = layers.table(fact.feed.bronze)
        transform.write_quarantine(transaction, fact, bronze, unknown_ids, hot_keys)
        return transaction.read(fact.quarantine).selectExpr(
            f"'{fact.feed.name}' AS feed",
            f"{fact.feed.key} AS record_key",
            "student_id",
            "reason",
            *LINEAGE_COLUMNS,
        )

    with open_warehouse(spark, warehouse_dir).transaction() as transaction:
        roster = transaction.stage(layers.students.select("student_id")).hint("merge")
        jobs = [
            partial(quarantine_facts, transaction, roster, fact) for fact in FACT_SPECS
        ]
        return union_all(run_in_parallel(spark, jobs))


def class_daily_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the gold table of attendance and assessment metrics per class and day."""
    return _publish_table(spark, data_dir, warehouse_dir, CLASS_DAYS)


def student_performance_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the gold table of overall attendance and assessment metrics per student."""
    return _publish_table(spark, data_dir, warehouse_dir, STUDENT_SUMMARY)


def daily_ingestion_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the bronze-only job, and report file and record counts per day."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, warehouse_dir)
    run_ingestion(warehouse, data_dir)
    return summarize_daily_ingestion(warehouse.snapshot())


def transform_and_test_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and validate silver, then gold, and report the results. An empty table is an error."""
    rows = [
        (
            check.table.layer,
            check.table.name,
            check.row_count,
            check.key_errors,
            check.warning_rows,
        )
        for check in transform.transform(
            _create_backfilled_warehouse(spark, data_dir, warehouse_dir)
        )
    ]
    return create_literal_df(spark, rows, _CHECK_COLUMNS)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the landed files through bronze, silver and gold, and report on the eight tables."""
    return run_warehouse(
        _create_backfilled_warehouse(spark, data_dir, warehouse_dir), data_dir
    ).summary(spark)


def warehouse_run_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Inject two failures into a run, retry to completion, and return the gold student summary.

    The first attempt fails during the attendance write, and the second between silver and gold.
    """
    failure_points = [
        FailurePoint(ATTENDANCE.ledger),
        FailurePoint(DIM_STUDENTS, after_publishing=True),
    ]
    warehouse = FaultInjectingWarehouse(
        _create_backfilled_warehouse(spark, data_dir, warehouse_dir), failure_points
    )
    with_retries(lambda: run_warehouse(warehouse, data_dir), delay=timedelta(0))
    return StoredLayers(warehouse.snapshot()).student_summary


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the class-day table, ingest the landed files, and refresh only the affected rows."""
    _, after = _run_incremental_refresh(spark, data_dir, warehouse_dir, CLASS_DAYS)
    return after


def student_summary_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the student summary, ingest the landed files, and refresh only affected students."""
    _, after = _run_incremental_refresh(spark, data_dir, warehouse_dir, STUDENT_SUMMARY)
    return after


def class_day_restatements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the class-days that the landed files add, remove or change, with old and new values."""
    return diff_class_days(
        *_run_incremental_refresh(spark, data_dir, warehouse_dir, CLASS_DAYS)
    )


def landing_quarantine_summary(
    spark: SparkSession, landing: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the landed files, and return quarantine counts by feed and rejection reason."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run_ingestion(warehouse, landing)
    return summarize_quarantine(warehouse.snapshot())


def attendance_load_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Roll back an attendance load (default: the largest) and report its records' outcomes."""
    warehouse = _create_backfilled_warehouse(
        spark, data_dir, warehouse_dir, [ATTENDANCE]
    )
    target_load = (
        load or find_largest_load(warehouse.read(ATTENDANCE.bronze)) or datetime.min
    )
    return roll_back_load(
        warehouse, ATTENDANCE, read_history(spark, data_dir, ATTENDANCE), target_load
    )


def student_erasure_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    student_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Erase students (default: all inactive students) and count the rows deleted per table."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, warehouse_dir)
    refresh(warehouse)
    if student_ids is None:
        students = warehouse.read(DIM_STUDENTS).filter("enrollment_status = 'INACTIVE'")
    else:
        students = create_literal_df(spark, zip(student_ids), {"student_id": "string"})
    return erase_students(warehouse, students).account


def student_id_merge_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge duplicate and mistyped student ids, and return the summary for the surviving ids."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, warehouse_dir)
    refresh(warehouse)
    clusters = cluster_duplicate_students(read_history(spark, data_dir, STUDENTS))
    merge_student_ids(warehouse, suggest_merges(warehouse.snapshot(), clusters))
    return get_summary_with_merge_counts(warehouse.snapshot())


def _create_backfilled_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feeds: Iterable[Feed] = FEEDS,
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, feeds)
    return warehouse


def _ingest_and_get_written_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    source_name: str | None,
) -> DataFrame:
    warehouse = _create_backfilled_warehouse(spark, data_dir, warehouse_dir, [feed])
    before = warehouse.snapshot()
    ingest_files(warehouse, feed, read_landed_files(spark, data_dir, feed), source_name)
    after = warehouse.snapshot()
    if feed.is_full_load:
        return after.read(feed.bronze)
    return after.written_since(before, feed.bronze)


def _run_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Build a gold table, ingest the landed files, refresh, and return its old and new contents."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, warehouse_dir)
    refresh(warehouse, [table])
    before = StoredLayers(warehouse.snapshot())
    ingest_landing(warehouse, data_dir)
    refresh(warehouse, [table])
    return before.table(table), StoredLayers(warehouse.snapshot()).table(table)


def _publish_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    with open_warehouse(spark, warehouse_dir).transaction() as transaction:
        transform.write_and_validate(
            transaction, table, DerivedLayers(spark, data_dir).table(table)
        )
    return StoredLayers(transaction).table(table)


def _publish_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, fact: FactSpec
) -> DataFrame:
    warehouse = _create_backfilled_warehouse(
        spark, data_dir, warehouse_dir, [STUDENTS, fact.feed]
    )
    with warehouse.transaction() as transaction:
        transform.build_silver(transaction, [fact])
    return StoredLayers(transaction).table(fact.table)
