"""Sketch-based profiling. Memory per task is fixed, and only the sketches are shuffled.

A large table has too many input partitions for a single task to merge all their sketches, so
table-wide sketches are merged with a two-stage aggregation.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from rollbook.functions.exact import decimal_literal
from rollbook.schemas import Columns, Table

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Maximum items `approx_top_k` can track, and items tracked per potential heavy hitter.
_TOP_K_CAPACITY = 1_000_000
_TRACKED_PER_REPORTED = 50
_MERGE_GROUPS = 1024
_SKETCH_MERGE_EXPRS = (
    "coalesce(sum(records), 0) AS records",
    "hll_sketch_estimate(hll_union_agg(students_sketch)) AS students",
)

STUDENTS_SEEN = Table(
    "monitoring",
    "students_seen_daily",
    {"date": "date", "records": "bigint", "students_sketch": "binary"},
    key=("date",),
)


def profile_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Return each column's exact null count, max string length and approximate distinct count."""

    def build_profile_expr(name: str, sql_type: str) -> str:
        max_length = f"max(length({name}))" if sql_type == "string" else "int(NULL)"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count({name}) AS value_count,
            {max_length} AS max_length,
            {_hll_sketch_expr(name)} AS sketch)"""

    profiles = array(
        [expr(build_profile_expr(name, sql_type)) for name, sql_type in columns.items()]
    )
    return (
        _group_for_partial_merge(df.select(*columns))
        .agg(profiles.alias("profiles"))
        .select(inline("profiles"))
        # Add zero-count rows so every column is listed even if the table is empty.
        .unionByName(
            df.limit(0).agg(profiles.alias("profiles")).select(inline("profiles"))
        )
        .groupBy("column_name")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count - value_count) AS null_count"),
            expr("max(max_length) AS max_length"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_values"),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that occur in at least `min_share` of the non-null rows, in a single scan.

    Each value is returned with `estimated_records` and `total_records`. There are no false
    negatives, and counts are overestimated by at most a tenth of the threshold. Falls back to
    exact counts when `min_share` is too small for a frequent-items sketch.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"a share must be above 0 and at most 1, not {min_share}")
    values = df.select(col(column).alias("item")).dropna()
    capacity = math.ceil(1 / min_share) * _TRACKED_PER_REPORTED
    if capacity <= _TOP_K_CAPACITY:
        sketches = _group_for_partial_merge(values).agg(
            expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch"),
            expr("count(*) AS records"),
        )
        merged = sketches.groupBy(lit(True)).agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            expr("sum(records) AS records"),
        )
        counts = merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {capacity}))", "records"
        )
    else:
        total = values.agg(count("*")).scalar()
        counts = values.groupBy("item").count().withColumn("records", total)
    return counts.toDF(column, "estimated_records", "total_records").filter(
        col("estimated_records") >= col("total_records") * decimal_literal(min_share)
    )


def build_daily_student_sketches(attendance: DataFrame) -> DataFrame:
    """Build `STUDENTS_SEEN` rows: a record count and an HLL sketch of student IDs per date."""
    return (
        attendance.dropna(subset=["student_id", "attendance_date"])
        .groupBy(expr("attendance_date AS date"))
        .agg(
            expr("count(*) AS records"),
            expr(f"{_hll_sketch_expr('student_id')} AS students_sketch"),
        )
    )


def estimate_students_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct students per day, week, month and overall."""
    periods = """stack(4, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'),
        'all', NULL) AS (period, period_start)"""
    return (
        sketches.selectExpr("*", periods)
        .groupBy("period", "period_start")
        .agg(expr("min(date) AS first_date"), *map(expr, _SKETCH_MERGE_EXPRS))
        .selectExpr(
            "period",
            "coalesce(period_start, first_date) AS period_start",
            "records",
            "students",
        )
    )


def estimate_students_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Return the record count and estimated distinct students for an inclusive date range."""
    return sketches.filter(col("date").between(start, end)).selectExpr(
        *_SKETCH_MERGE_EXPRS
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy("group")


def _hll_sketch_expr(column: str) -> str:
    """Build the SQL expression that aggregates a column into an HLL sketch.

    Values are hashed first because the sketch ignores empty strings and does not support dates.
    """
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION})"
