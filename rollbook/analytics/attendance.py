"""Attendance time-series analytics.

Every window is partitioned by student or class. Attendance records are aggregated by day first, so
window size is bounded by the date range regardless of the number of records or students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, median, unix_date

from rollbook.functions.exact import decimal_literal, to_hundredths, rounded_ratio
from rollbook.layers.silver import with_current_class
from rollbook.layers.student_days import (
    pack_student_months,
    unpack_days,
    unpack_days_by_class,
)
from rollbook.operators.skew import lookup_join


def rollup(students: DataFrame, attendance: DataFrame) -> DataFrame:
    """Roll up attendance by class and month, class, grade and overall, weighted by student days.

    Each student has one grade and class, so counting only their first month gives the distinct
    student count at every higher level without a distinct aggregation.
    """
    first_month = F.min("month_start").over(Window.partitionBy("student_id"))
    student_months = (
        pack_student_months(attendance)
        .withColumn("is_first_month", col("month_start") == first_month)
        .join(students.select("student_id", "grade_level", "class_id"), "student_id")
    )
    totals = student_months.rollup("grade_level", "class_id", "month_start").agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'month', 'class', 'grade', 'all') AS level"
        ),
        expr("IF(grouping_id() = 0, count(*), count_if(is_first_month)) AS students"),
        expr("sum(bit_count(marked)) AS student_days"),
        expr("sum(bit_count(present)) AS present_days"),
    )
    rate = rounded_ratio("present_days", "student_days", places=4)
    return totals.selectExpr("level", "* EXCEPT (level)").withColumn(
        "attendance_rate", rate
    )


def get_students_below_threshold(
    student_metrics: DataFrame, threshold: float
) -> DataFrame:
    """Return active students with an attendance rate below `threshold`, plus their class's rate.

    `student_metrics` is the output of `rollbook.layers.gold.compute_student_metrics`.
    """
    class_rates = student_metrics.groupBy("class_id").agg(
        rounded_ratio("sum(present_days)", "sum(total_attendance_days)").alias(
            "class_rate"
        )
    )
    below_threshold = student_metrics.filter(
        "is_active AND total_attendance_days > 0"
    ).filter(col("attendance_rate") < decimal_literal(threshold))
    return lookup_join(below_threshold, class_rates, ["class_id"]).select(
        "student_id",
        "class_id",
        "absent_days",
        "attendance_rate",
        "class_rate",
        "avg_score",
        "last_present",
    )


def find_absence_streaks(
    students: DataFrame, attendance: DataFrame, min_days: int
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive absences, ignoring dates with no record.

    Absences are grouped into streaks by the next date on which the student was present.
    """
    # Repartition the monthly bitmasks so the join, window and aggregation don't shuffle daily rows.
    days = unpack_days(
        with_current_class(
            pack_student_months(attendance).repartition("student_id"), students
        )
    )
    lookahead_window = Window.partitionBy("student_id").orderBy(desc("date"))
    next_present_date = expr("min(IF(is_present, date, NULL))").over(lookahead_window)
    streaks = (
        days.withColumn("return_date", next_present_date)
        .filter("NOT is_present")
        .groupBy("student_id", "class_id", "return_date")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("int(count(*)) AS absent_days"),
        )
    )
    return streaks.filter(col("absent_days") >= min_days).select(
        "student_id", "start_date", "end_date", "class_id", "absent_days", "return_date"
    )


def compute_rolling_rates(daily_attendance: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-calendar-day attendance rates per class and recorded date."""
    class_window = Window.partitionBy("class_id").orderBy("day_number")
    window_7d = class_window.rangeBetween(-6, 0)
    window_28d = class_window.rangeBetween(-27, 0)
    rolling_totals = daily_attendance.withColumn(
        "day_number", unix_date("date")
    ).withColumns(
        {
            "present_7d": F.sum("present_count").over(window_7d),
            "marked_7d": F.sum("students_with_attendance").over(window_7d),
            "present_28d": F.sum("present_count").over(window_28d),
            "marked_28d": F.sum("students_with_attendance").over(window_28d),
            "days_28d": count("*").over(window_28d).cast("int"),
        }
    )
    return rolling_totals.select(
        "class_id",
        "date",
        rounded_ratio("present_7d", "marked_7d", places=4).alias("rate_7d"),
        rounded_ratio("present_28d", "marked_28d", places=4).alias("rate_28d"),
        "days_28d",
    )


def detect_attendance_drops(
    daily_attendance: DataFrame, deviations: float
) -> DataFrame:
    """Return days more than `deviations` median absolute deviations below the class median rate.

    Rates are scaled to integer hundredths, so both medians are multiples of 0.25 and are exactly
    representable as doubles.
    """
    class_window = Window.partitionBy("class_id")
    daily_stats = (
        daily_attendance.withColumn("rate", expr(to_hundredths("attendance_rate")))
        .withColumn("middle", median("rate").over(class_window))
        .withColumn("deviation", median(expr("abs(rate - middle)")).over(class_window))
        .selectExpr(
            "class_id",
            "date",
            "attendance_rate",
            "absent_count",
            "CAST(middle / 100 AS DECIMAL(5, 4)) AS median_rate",
            "CAST(deviation / 100 AS DECIMAL(5, 4)) AS usual_deviation",
        )
    )
    shortfall = expr("median_rate - attendance_rate")
    return daily_stats.filter(
        shortfall > decimal_literal(deviations) * col("usual_deviation")
    )


def compute_point_in_time_class_attendance(
    class_periods: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Compute daily class attendance using each student's class as of that date.

    `class_periods` is the output of `rollbook.analytics.roster.build_class_periods`. Monthly
    bitmasks are joined to the few periods they overlap before being unpacked into daily rows.
    """
    days = unpack_days_by_class(
        pack_student_months(attendance)
        .join(class_periods, "student_id")
        .filter(
            "(last_day(month_start) < first_day OR month_start >= end_day) IS NOT TRUE"
        )
    )
    return (
        days.filter("(date < first_day OR date >= end_day) IS NOT TRUE")
        .groupBy("class_id", "date")
        .agg(
            expr("count(*) AS students"),
            expr("count_if(is_present) AS present_count"),
            expr("count_if(class_id <> current_class_id) AS moved_students"),
        )
        .withColumn("attendance_rate", rounded_ratio("present_count", "students"))
    )
