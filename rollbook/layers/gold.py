"""Gold layer: attendance and assessment metrics per class and day, and per student.

Facts are pre-aggregated per student before joining to the roster. Spark does not split skewed
partitions in a join that feeds an aggregation on the join key, so joining first would send all
rows for a shared student ID to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rollbook.functions.exact import (
    to_hundredths,
    mean_of_hundredths,
    rounded_mean,
    rounded_ratio,
)
from rollbook.layers.silver import with_current_class
from rollbook.layers.student_days import (
    compute_attendance_totals,
    pack_student_months,
    unpack_days_by_class,
)
from rollbook.operators.frames import union_all


def compute_class_sizes(students_df: DataFrame) -> DataFrame:
    """Count the active students in each class as `total_students`."""
    return students_df.groupBy("class_id").agg(
        expr("int(count_if(is_active)) AS total_students")
    )


def class_daily_performance(
    students_df: DataFrame, attendance_df: DataFrame, assessments_df: DataFrame
) -> DataFrame:
    """Compute metrics for each class and date with at least one fact. Missing metrics are 0.

    Daily attendance and assessment rows are unioned and aggregated together, which preserves
    dates that appear in only one input without an outer join.
    """
    daily_attendance_df = unpack_days_by_class(
        with_current_class(pack_student_months(attendance_df), students_df)
    )
    daily_scores_df = assessments_df.groupBy(
        "student_id", expr("assessment_date AS date")
    ).agg(
        expr("count(*) AS assessments"),
        expr("count(score_percentage) AS scores"),
        expr(f"sum({to_hundredths('score_percentage')}) AS score_total"),
    )
    class_days_df = (
        union_all(
            [daily_attendance_df, with_current_class(daily_scores_df, students_df)]
        )
        .groupBy("class_id", "date")
        .agg(
            expr("int(count(is_present)) AS students_with_attendance"),
            expr("int(count_if(is_present)) AS present_count"),
            expr("int(count(assessments)) AS students_with_assessment"),
            expr("sum(assessments) AS assessment_count"),
            mean_of_hundredths("sum(score_total)", "sum(scores)").alias("avg_score"),
        )
    )
    attendance_rate = rounded_ratio("present_count", "students_with_attendance")
    return class_days_df.join(compute_class_sizes(students_df), "class_id").select(
        "class_id",
        "date",
        "total_students",
        "students_with_attendance",
        "present_count",
        expr("students_with_attendance - present_count AS absent_count"),
        _metric_or_zero(attendance_rate, "attendance_rate"),
        "students_with_assessment",
        _count_or_zero("assessment_count"),
        _metric_or_zero(col("avg_score"), "avg_score"),
    )


def register_days(class_days_df: DataFrame) -> DataFrame:
    """Return attendance metrics for class-days with attendance records."""
    return class_days_df.filter("students_with_attendance > 0").selectExpr(
        "class_id",
        "date",
        "students_with_attendance",
        "present_count",
        "absent_count",
        "attendance_rate",
    )


def assessed_days(class_days_df: DataFrame) -> DataFrame:
    """Return assessment metrics for class-days with assessments."""
    assessed_df = class_days_df.filter("assessment_count > 0")
    return assessed_df.select("class_id", "date", "assessment_count", "avg_score")


def compute_student_metrics(
    students_df: DataFrame, attendance_df: DataFrame, assessments_df: DataFrame
) -> DataFrame:
    """Compute the student summary columns plus `grade_level`, `is_active` and `last_present`."""
    scores_df = assessments_df.groupBy("student_id").agg(
        expr("count(*) AS total_assessments"),
        rounded_mean("score_percentage").alias("avg_score"),
        expr("min(score) AS min_score"),
        expr("max(score) AS max_score"),
    )
    totals_df = students_df.join(
        compute_attendance_totals(attendance_df), "student_id", "left"
    )
    return totals_df.join(scores_df, "student_id", "left").select(
        "student_id",
        "class_id",
        "student_name",
        _count_or_zero("total_attendance_days"),
        _count_or_zero("present_days"),
        _count_or_zero("absent_days", "total_attendance_days - present_days"),
        _metric_or_zero(
            rounded_ratio("present_days", "total_attendance_days"), "attendance_rate"
        ),
        _count_or_zero("total_assessments"),
        _metric_or_zero(col("avg_score"), "avg_score"),
        "min_score",
        "max_score",
        "grade_level",
        "is_active",
        "last_present",
    )


def student_performance_summary(
    students_df: DataFrame, attendance_df: DataFrame, assessments_df: DataFrame
) -> DataFrame:
    """Return one summary row per student on the roster, including students with no facts."""
    metrics_df = compute_student_metrics(students_df, attendance_df, assessments_df)
    return metrics_df.drop("grade_level", "is_active", "last_present")


def _count_or_zero(name: str, value: str | None = None) -> Column:
    return expr(f"int(coalesce({value or name}, 0)) AS {name}")


def _metric_or_zero(value: Column, name: str) -> Column:
    return coalesce(value, expr("0.00")).alias(name)
