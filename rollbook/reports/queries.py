"""Standard reports. `location` is either a warehouse or a load history directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.layers.access import open_layers
from rollbook.plans.backfill import backfill
from rollbook.plans.transform import transform
from rollbook.reports import class_reports, overview
from rollbook.reports.free_sql import run_sql
from rollbook.storage.warehouse import Warehouse, open_warehouse

# Totals per grade and enrollment status, joining one table from each layer.
GRADE_TOTALS_SQL = """
SELECT
    student.grade_level,
    student.is_active,
    count(*) AS students,
    sum(summary.present_days) AS present_days,
    sum(summary.absent_days) AS absent_days,
    sum(summary.total_assessments) AS assessments,
    CAST(
        avg(CAST(summary.avg_score AS DECIMAL(25, 14))) FILTER (WHERE summary.total_assessments > 0)
        AS DECIMAL(5, 2)
    ) AS avg_score,
    max(raw._ingested_at) AS last_loaded
FROM bronze.students AS raw
JOIN silver.dim_students AS student USING (student_id)
JOIN gold.student_performance_summary AS summary USING (student_id)
GROUP BY student.grade_level, student.is_active
"""


def class_daily_dashboard(
    spark: SparkSession, location: str, limit: int = 20
) -> DataFrame:
    """Return the first `limit` class-days, with attendance as a percentage."""
    return class_reports.build_dashboard(open_layers(spark, location).class_days, limit)


def student_summary_preview(
    spark: SparkSession, location: str, limit: int = 20
) -> DataFrame:
    """Return the first `limit` student summaries by student ID."""
    return open_layers(spark, location).first_summaries(limit)


def class_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each class across all dates."""
    return class_reports.summarize_by_class(open_layers(spark, location).class_days)


def class_performance_lookup(
    spark: SparkSession, location: str, class_id: str | None = None
) -> DataFrame:
    """Return daily metrics for one class, or for all classes if `class_id` is None."""
    layers = open_layers(spark, location)
    class_days = (
        layers.class_days if class_id is None else layers.days_of_class(class_id)
    )
    return class_days.orderBy("class_id", "date")


def online_class_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return daily metrics for the online class, the largest in the school network."""
    return class_performance_lookup(spark, location, "CLASS-01")


def class_daily_report(
    spark: SparkSession, location: str, class_id: str = "CLASS-01"
) -> DataFrame:
    """Return the daily report for one class, newest first."""
    return class_reports.format_daily_report(
        open_layers(spark, location).days_of_class(class_id)
    )


def weekly_class_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Summarize attendance per class and week."""
    return class_reports.summarize_by_class_and_week(
        open_layers(spark, location).class_days
    )


def low_attendance_days(
    spark: SparkSession, location: str, threshold: float = 0.80
) -> DataFrame:
    """List class-days with an attendance rate below the threshold, lowest first."""
    return class_reports.find_low_attendance_days(
        open_layers(spark, location).class_days, threshold
    )


def best_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank classes by their mean score over days with assessments."""
    return class_reports.rank_classes_by_mean_score(
        open_layers(spark, location).assessed_days()
    )


def daily_trend(spark: SparkSession, location: str) -> DataFrame:
    """Summarize attendance and scores per date across all classes."""
    return class_reports.summarize_by_date(open_layers(spark, location).class_days)


def warehouse_overview(
    spark: SparkSession, location: str, table: str | None = None
) -> DataFrame:
    """Return the row count and preview row keys for one table, or for all eight core tables."""
    return overview.build_overview(open_layers(spark, location), table)


def adhoc_sql(
    spark: SparkSession, location: str, statement: str = GRADE_TOTALS_SQL
) -> DataFrame:
    """Run a SQL statement, first building a scratch warehouse if `location` is a load history."""
    warehouse = Warehouse(spark, location)
    if not warehouse.exists():
        warehouse = open_warehouse(spark, None)
        backfill(warehouse, location)
        transform(warehouse, allow_empty=True)
    return run_sql(warehouse, statement)
