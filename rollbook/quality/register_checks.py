"""Attendance checks: duplicate records, missing records and sampling for manual audit."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, unhex

from rollbook.layers.silver import with_current_class
from rollbook.layers.student_days import (
    explode_mask_dates,
    first_date_in_mask,
    last_date_in_mask,
    pack_student_months,
)
from rollbook.operators.keyed import top_n_per_key
from rollbook.operators.sizing import estimate_task_count
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize


def find_duplicate_marks(students: DataFrame, attendance: DataFrame) -> DataFrame:
    """Find students with multiple attendance records on the same day, and flag conflicts."""
    student_days = attendance.groupBy("student_id", "attendance_date").agg(
        expr("count(*) AS marks"),
        expr("count_if(is_present) AS present_marks"),
        expr("min(attendance_id) AS first_id"),
        expr("max(attendance_id) AS last_id"),
    )
    return with_current_class(student_days.filter("marks > 1"), students).selectExpr(
        "student_id",
        "attendance_date",
        "class_id",
        "marks",
        "present_marks",
        "present_marks NOT IN (0, marks) AS contradictory",
        "first_id",
        "last_id",
    )


def find_missing_marks(students: DataFrame, attendance: DataFrame) -> DataFrame:
    """Find days when a class has attendance records but one of its active students has none.

    Only days between the student's first and last record count. Gaps are the bits set in the
    class's monthly bitmask but not in the student's, so only the gaps are exploded into rows.
    """
    roster = students.select("student_id", "class_id", "is_active")
    student_months = materialize(
        pack_student_months(attendance).join(roster, "student_id")
    )
    daily_counts = ", ".join(f"sum(getbit(marked, {offset}))" for offset in range(31))
    class_months = student_months.groupBy("class_id", "month_start").agg(
        expr("bit_or(marked) AS class_marked"),
        expr(f"array({daily_counts}) AS classmates"),
    )
    attendance_histories = (
        student_months.filter("is_active")
        .groupBy("student_id", "class_id")
        .agg(
            expr(f"min({first_date_in_mask('marked')}) AS first_date"),
            expr(f"max({last_date_in_mask('marked')}) AS last_date"),
            expr("map_from_entries(collect_list((month_start, marked))) AS own_months"),
        )
    )
    months_with_gaps = (
        lookup_join(attendance_histories, class_months, ["class_id"])
        .withColumn(
            "gaps", expr("class_marked & ~coalesce(own_months[month_start], 0)")
        )
        .filter("gaps <> 0")
    )
    return (
        explode_mask_dates(months_with_gaps, "gaps")
        .filter("date BETWEEN first_date AND last_date")
        .selectExpr(
            "student_id",
            "date AS attendance_date",
            "class_id",
            "element_at(classmates, day(date)) AS classmates_marked",
        )
    )


def sample_marks_for_audit(
    students: DataFrame,
    attendance: DataFrame,
    sample_size: int,
    hot_keys: Collection = (),
) -> DataFrame:
    """Return the `sample_size` records per class whose IDs have the smallest SHA-256 digests.

    The sample is deterministic, and a larger sample is a superset of a smaller one. `attendance`
    must include `_source_file`. Records for the student IDs in `hot_keys` are distributed across
    tasks to mitigate skew.
    """
    classes = students.select("student_id", "class_id")
    joined = lookup_join(
        attendance,
        classes,
        ["student_id"],
        hot=hot_keys,
        tasks=estimate_task_count(attendance),
    )
    hashed = joined.withColumn("digest", unhex(sha2("attendance_id", 256)))
    return top_n_per_key(
        hashed, ["class_id"], ["digest"], sample_size, "sample_no"
    ).select(
        "attendance_id",
        "class_id",
        "sample_no",
        "student_id",
        "attendance_date",
        "status",
        "_source_file",
    )
