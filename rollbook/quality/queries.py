"""Data quality reports.

`data_dir` is a load history directory. `location` is either such a directory or a warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.layers.access import DerivedLayers, open_layers
from rollbook.layers.silver import FACT_SPECS, ATTENDANCE_SPEC, find_orphan_student_ids
from rollbook.operators.frames import union_all
from rollbook.quality import (
    feed_checks,
    layer_checks,
    lineage,
    register_checks,
    sketches,
)
from rollbook.quality.rules import STUDENT_ID_PATTERN
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, FEEDS, STUDENTS
from rollbook.sources.history import read_history
from rollbook.storage.warehouse import open_warehouse


def student_feed_checks(
    spark: SparkSession, data_dir: str, id_pattern: str = STUDENT_ID_PATTERN
) -> DataFrame:
    """Count roster rows per load that violate the student ID, class ID and grade rules."""
    return feed_checks.count_roster_violations(
        read_history(spark, data_dir, STUDENTS), id_pattern
    )


def invalid_attendance_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statuses other than PRESENT and ABSENT, with their counts and load range."""
    return feed_checks.find_invalid_statuses(read_history(spark, data_dir, ATTENDANCE))


def score_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source assessment records whose `score` or `max_score` is out of range."""
    return feed_checks.find_out_of_range_scores(
        read_history(spark, data_dir, ASSESSMENTS)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return _union_with_labels(
        "feed",
        {
            feed.name: feed_checks.find_duplicate_keys(
                read_history(spark, data_dir, feed), feed
            )
            for feed in FEEDS
        },
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records processed, rows added and the cumulative table row count for each load."""
    return _union_with_labels(
        "feed",
        {
            feed.name: feed_checks.summarize_load_growth(
                read_history(spark, data_dir, feed), feed
            )
            for feed in FEEDS
        },
    )


def attendance_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each attendance record, flagging corrections bronze ignored."""
    return feed_checks.get_latest_versions(
        read_history(spark, data_dir, ATTENDANCE), ATTENDANCE
    )


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count bronze nulls in the columns that silver requires, before defaults are applied."""
    layers = open_layers(spark, location)
    return _union_with_labels(
        "table_name",
        {
            f"bronze_{feed.name}": layer_checks.count_nulls(
                layers.table(feed.bronze), feed.key, columns
            )
            for feed, columns in layer_checks.REQUIRED_BY_SILVER.items()
        },
    )


def unknown_student_ids(spark: SparkSession, location: str) -> DataFrame:
    """List orphan student IDs in the facts, with the likely roster match for each."""
    layers = open_layers(spark, location)
    return layer_checks.find_unknown_students(
        layers.students,
        layers.table(ATTENDANCE.bronze),
        layers.table(ASSESSMENTS.bronze),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts from source through bronze to silver."""
    layers = DerivedLayers(spark, data_dir)
    bronze_by_feed = {STUDENTS: layers.students.selectExpr("string(NULL) AS reason")}
    for spec in FACT_SPECS:
        orphan_ids = find_orphan_student_ids(
            read_history(spark, data_dir, spec.feed), layers.students
        )
        bronze_by_feed[spec.feed] = spec.with_reason(
            layers.table(spec.feed.bronze), orphan_ids
        )
    return _union_with_labels(
        "feed",
        {
            feed.name: layer_checks.reconcile(
                read_history(spark, data_dir, feed), df, feed
            )
            for feed, df in bronze_by_feed.items()
        },
    )


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile ingestion lag in days, showing how long late-arriving facts affect daily metrics."""
    layers = open_layers(spark, location)
    return _union_with_labels(
        "feed",
        {
            spec.feed.name: layer_checks.summarize_arrival_lags(
                layers.table(spec.feed.bronze), spec.date_column
            )
            for spec in FACT_SPECS
        },
    )


def class_day_sources(spark: SparkSession, location: str) -> DataFrame:
    """Trace each gold class-day back to its contributing loads and source files."""
    layers = open_layers(spark, location)
    return _union_with_labels(
        "feed",
        {
            spec.feed.name: lineage.find_contributing_files(
                layers.table(spec.feed.bronze),
                layers.students,
                spec,
                layers.busy_students(spec.feed),
            )
            for spec in FACT_SPECS
        },
    )


def attendance_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find students with multiple attendance records on the same day, and flag conflicts."""
    layers = open_layers(spark, location)
    return register_checks.find_duplicate_marks(layers.students, layers.marks)


def missing_attendance_marks(spark: SparkSession, location: str) -> DataFrame:
    """Find days when a class has attendance records but one of its active students has none."""
    layers = open_layers(spark, location)
    return register_checks.find_missing_marks(layers.students, layers.marks)


def attendance_audit_sample(
    spark: SparkSession, location: str, size: int = 20
) -> DataFrame:
    """Return a deterministic sample of attendance records per class, with their source files."""
    layers = open_layers(spark, location)
    attendance = ATTENDANCE_SPEC.cleaned(layers.table(ATTENDANCE.bronze))
    hot_keys = layers.busy_students(ATTENDANCE)
    return register_checks.sample_marks_for_audit(
        layers.students, attendance, size, hot_keys
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null count, max string length and approximate distinct count."""
    return _union_with_labels(
        "table_name",
        {
            feed.history_table: sketches.profile_columns(
                read_history(spark, data_dir, feed), feed.columns
            )
            for feed in FEEDS
        },
    )


def approx_heavy_student_ids(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find student IDs with an implausible share of attendance records, such as shared cards."""
    return sketches.find_heavy_hitters(
        read_history(spark, data_dir, ATTENDANCE), "student_id", share
    )


def approx_students_seen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily HLL sketches and estimate distinct students per day, week, month and overall."""
    warehouse = open_warehouse(spark, warehouse_dir)
    daily = sketches.build_daily_student_sketches(
        read_history(spark, data_dir, ATTENDANCE)
    )
    with warehouse.transaction() as transaction:
        transaction.replace(sketches.STUDENTS_SEEN, daily)
    return sketches.estimate_students_by_period(
        transaction.read(sketches.STUDENTS_SEEN)
    )


def _union_with_labels(column: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(column), "*") for label, df in frames.items()
    )
