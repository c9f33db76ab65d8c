"""Monthly report cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, expr, first, lag, struct, trunc

from rollbook.functions.exact import to_hundredths, mean_of_hundredths
from rollbook.layers.silver import with_current_class
from rollbook.layers.student_days import pack_student_months
from rollbook.operators.frames import union_all


def build_monthly_report_cards(
    students: DataFrame, attendance: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute attendance, mean score, best subject and score change per student and month.

    Only months with attendance or assessment records are included. Both inputs are aggregated by
    month first, and all later steps reuse a single shuffle by student.
    """
    month_start = trunc("assessment_date", "month").alias("month_start")
    subject_scores = (
        assessments.groupBy("student_id", month_start, "subject")
        .agg(
            expr("count(*) AS assessments"),
            expr("count(score_percentage) AS scores"),
            expr(f"sum({to_hundredths('score_percentage')}) AS points"),
        )
        .withColumn("subject_mean", mean_of_hundredths("points", "scores"))
    )
    subject_rank_window = Window.partitionBy("student_id", "month_start").orderBy(
        desc_nulls_last("subject_mean"), "subject"
    )
    best_subject = first(expr("IF(subject_mean IS NULL, NULL, subject)")).over(
        subject_rank_window
    )
    monthly = (
        union_all([pack_student_months(attendance), subject_scores])
        .repartition("student_id")
        .withColumn("best_subject", best_subject)
        .groupBy("student_id", "month_start", "best_subject")
        .agg(
            expr("coalesce(max(bit_count(marked)), 0) AS attendance_days"),
            expr("coalesce(max(bit_count(present)), 0) AS present_days"),
            expr("coalesce(sum(assessments), 0) AS assessments"),
            mean_of_hundredths("sum(points)", "sum(scores)").alias("avg_score"),
        )
    )
    student_window = Window.partitionBy("student_id").orderBy("month_start")
    monthly = monthly.withColumn(
        "before", lag(struct("month_start", "avg_score")).over(student_window)
    )
    is_consecutive_month = "add_months(before.month_start, 1) = month_start"
    return with_current_class(monthly, students).selectExpr(
        "student_id",
        "month_start",
        "attendance_days",
        "present_days",
        "assessments",
        "avg_score",
        "best_subject",
        f"IF({is_consecutive_month}, avg_score - before.avg_score, NULL) AS score_change",
    )
