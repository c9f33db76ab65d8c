"""Reports on the gold daily class performance table.

Averages are unweighted means over the stored class-day rows. Days without attendance records or
without assessments count as 0 unless a report states otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, trunc

from rollbook.functions.exact import decimal_literal, rounded_mean


def build_dashboard(class_days: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` class-days in key order, with attendance as a percentage."""
    report = class_days.selectExpr(
        "class_id",
        "date",
        "total_students",
        "present_count",
        "absent_count",
        "CAST(attendance_rate * 100 AS DECIMAL(5, 2)) AS attendance_rate_pct",
        "assessment_count",
        "avg_score",
    )
    return report.orderBy("class_id", "date").limit(limit)


def format_daily_report(class_days: DataFrame) -> DataFrame:
    """Return a class's daily metrics, newest first, with attendance formatted like '89.0%'."""
    report = class_days.selectExpr(
        "class_id",
        "date",
        "total_students",
        "students_with_attendance",
        "present_count",
        "absent_count",
        "CAST(attendance_rate * 100 AS DECIMAL(4, 1)) || '%' AS attendance_pct",
        "students_with_assessment",
        "assessment_count",
        "avg_score",
    )
    return report.orderBy(desc("date"))


def summarize_by_class(class_days: DataFrame) -> DataFrame:
    """Aggregate mean attendance, mean score and totals per class across all dates."""
    summary = class_days.groupBy("class_id").agg(
        expr("count(*) AS total_days"),
        rounded_mean("attendance_rate * 100").alias("avg_attendance_rate_pct"),
        rounded_mean("avg_score").alias("overall_avg_score"),
        *_attendance_totals(),
    )
    return summary.orderBy("class_id")


def summarize_by_class_and_week(class_days: DataFrame) -> DataFrame:
    """Aggregate attendance per class and week. Weeks start on Monday."""
    summary = class_days.groupBy(
        "class_id", trunc("date", "week").alias("week_start")
    ).agg(
        *_attendance_totals(),
        rounded_mean("attendance_rate").alias("avg_attendance_rate"),
    )
    return summary.orderBy("class_id", "week_start")


def summarize_by_date(class_days: DataFrame) -> DataFrame:
    """Aggregate attendance and scores per date across all classes."""
    summary = class_days.groupBy("date").agg(
        expr("count(*) AS active_classes"),
        *_attendance_totals(),
        rounded_mean("attendance_rate").alias("avg_attendance"),
        rounded_mean("avg_score").alias("avg_score"),
    )
    return summary.orderBy("date")


def find_low_attendance_days(class_days: DataFrame, threshold: float) -> DataFrame:
    """Return class-days with an attendance rate below the threshold, lowest first."""
    low_days = class_days.filter(col("attendance_rate") < decimal_literal(threshold))
    report = low_days.select(
        "class_id", "date", "attendance_rate", "present_count", "absent_count"
    )
    return report.orderBy("attendance_rate", "class_id", "date")


def rank_classes_by_mean_score(class_days: DataFrame) -> DataFrame:
    """Rank assessed classes by descending mean score, using only days with assessments."""
    summary = (
        class_days.filter("assessment_count > 0")
        .groupBy("class_id")
        .agg(
            rounded_mean("avg_score").alias("overall_avg_score"),
            expr("count(*) AS days_with_assessments"),
            expr("sum(assessment_count) AS total_assessments"),
        )
    )
    return summary.orderBy(desc("overall_avg_score"), "class_id")


def _attendance_totals() -> list[Column]:
    return [
        expr("sum(present_count) AS total_present"),
        expr("sum(absent_count) AS total_absent"),
    ]
