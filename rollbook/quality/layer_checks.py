"""Data quality and reconciliation checks across the feeds, bronze and silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.functions.text import normalized_id
from rollbook.operators.frames import union_all
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, STUDENTS, Feed

# Source columns that are never null in silver.
REQUIRED_BY_SILVER = {
    STUDENTS: ("student_name", "class_id", "grade_level", "enrollment_status"),
    ATTENDANCE: ("attendance_date", "status"),
    ASSESSMENTS: ("subject", "score", "max_score", "assessment_date"),
}


def count_nulls(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count, null count and smallest key with a null value for each column."""
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count_if({name} IS NULL) AS null_count,"
        f" min({key}) FILTER (WHERE {name} IS NULL) AS first_key)"
        for name in columns
    )
    return df.selectExpr(f"array({stats_sql}) AS findings").selectExpr(
        "inline(findings)"
    )


def find_unknown_students(
    students: DataFrame, bronze_attendance: DataFrame, bronze_assessments: DataFrame
) -> DataFrame:
    """Return orphan student IDs in the facts, with a likely roster match by normalized ID."""
    references = union_all(
        [
            bronze_attendance.selectExpr(
                "student_id", "_ingested_at", "true AS is_mark"
            ),
            bronze_assessments.selectExpr(
                "student_id", "_ingested_at", "false AS is_mark"
            ),
        ]
    )
    orphans = (
        references.filter("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(
            expr("count_if(is_mark) AS attendance_rows"),
            expr("count_if(NOT is_mark) AS assessment_rows"),
            expr("min(_ingested_at) AS first_load"),
            expr("max(_ingested_at) AS last_load"),
        )
        .join(students, "student_id", "left_anti")
    )
    join_key = normalized_id("student_id").alias("spelling")
    candidates = students.groupBy(join_key).agg(
        expr("min(student_id) AS likely_student_id")
    )
    return (
        orphans.select("*", join_key)
        .join(candidates, "spelling", "left")
        .drop("spelling")
    )


def reconcile(loads: DataFrame, bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row reconciling a feed's record counts from source through bronze to silver.

    `bronze_df` must have a `reason` column that is null for rows promoted to silver.
    """
    source_counts = loads.selectExpr(
        "count(*) AS feed_rows", f"count_if({feed.key} IS NULL) AS null_keys"
    )
    bronze_counts = bronze_df.selectExpr(
        "count(*) AS bronze_rows", "count(reason) AS quarantined"
    )
    counts = union_all([source_counts, bronze_counts])
    return counts.selectExpr(
        *[f"sum({name}) AS {name}" for name in counts.columns]
    ).selectExpr(
        "feed_rows",
        "null_keys",
        "feed_rows - null_keys - bronze_rows AS superseded",
        "bronze_rows",
        "quarantined",
        "bronze_rows - quarantined AS silver_rows",
    )


def summarize_arrival_lags(bronze_df: DataFrame, date_column: str) -> DataFrame:
    """Count facts by days from event date to ingestion, with the cumulative share at each lag."""
    lags = (
        bronze_df.filter(f"{date_column} IS NOT NULL")
        .groupBy(expr(f"datediff(date(_ingested_at), {date_column}) AS lag_days"))
        .agg(expr("count(*) AS records"))
    )
    # The unpartitioned window is safe: it has one row per lag value, regardless of fact count.
    lag_window = Window.orderBy("lag_days")
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("records").over(lag_window) / F.sum("records").over(
        full_window
    )
    return lags.withColumn("share_arrived", cumulative_share)
