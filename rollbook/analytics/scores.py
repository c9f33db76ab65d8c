"""Distributions, rankings and trends of score percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    unix_date,
)

from rollbook.functions.exact import (
    to_hundredths,
    mean_of_hundredths,
    rounded_mean,
    scaled_covariance,
)
from rollbook.layers.silver import filter_known_students, with_current_class
from rollbook.layers.student_days import explode_mask_dates, pack_student_months
from rollbook.operators.frames import union_all
from rollbook.operators.histograms import (
    median,
    build_cumulative_histogram,
    with_cumulative_counts,
)
from rollbook.operators.sizing import estimate_task_count
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize


def compute_distribution_by_class_and_subject(
    students: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute count, mean, min, max, exact median and standard deviation per class and subject.

    All statistics are derived from a score histogram. Counting each student only at their lowest
    score in the subject gives the distinct student count in the same pass.
    """
    student_min_points = F.min("points").over(
        Window.partitionBy("student_id", "subject")
    )
    student_histogram = (
        _with_score_points(assessments)
        .groupBy("student_id", "subject", "points")
        .agg(expr("count(*) AS frequency"))
        .repartition("student_id")
        .withColumn("is_lowest", col("points") == student_min_points)
    )
    group_keys = ["class_id", "subject"]
    histogram = (
        with_current_class(student_histogram, students)
        .groupBy(*group_keys, "points")
        .agg(
            expr("sum(frequency) AS frequency"), expr("count_if(is_lowest) AS students")
        )
    )
    denominator = expr("double(sum(frequency)) * (sum(frequency) - 1)")
    variance = try_divide(
        scaled_covariance("points", "points", weight="frequency"), denominator
    )
    return (
        with_cumulative_counts(histogram, group_keys, "points")
        .groupBy(*group_keys)
        .agg(
            expr("sum(frequency) AS assessments"),
            expr("sum(students) AS students"),
            mean_of_hundredths("sum(points * frequency)", "sum(frequency)").alias(
                "avg_score"
            ),
            expr("CAST(min(points) * 0.01 AS DECIMAL(5, 2)) AS lowest"),
            median("points * 0.01").cast("decimal(6,3)").alias("median_score"),
            expr("CAST(max(points) * 0.01 AS DECIMAL(5, 2)) AS highest"),
            (sqrt(variance) / 100).alias("score_stddev"),
        )
    )


def rank_students(students: DataFrame, assessments: DataFrame) -> DataFrame:
    """Rank active students by mean score within their class, their grade and overall.

    Ties share a rank. Ranks are looked up in cumulative score histograms to avoid sorting students.
    """
    means = assessments.groupBy("student_id").agg(
        rounded_mean("score_percentage").alias("avg_score")
    )
    active_students = students.filter("is_active").select(
        "student_id", "class_id", "grade_level"
    )
    student_scores = materialize(active_students.join(means.dropna(), "student_id"))

    ranked = student_scores
    for group_key, rank_column in (
        ("class_id", "class_rank"),
        ("grade_level", "grade_rank"),
    ):
        ranks = build_cumulative_histogram(student_scores, [group_key], "avg_score")
        ranks = ranks.selectExpr(group_key, "avg_score", f"above + 1 AS {rank_column}")
        ranked = lookup_join(ranked, ranks, [group_key, "avg_score"])
    overall_ranks = build_cumulative_histogram(
        student_scores, [], "avg_score"
    ).selectExpr(
        "avg_score",
        "above + 1 AS overall_rank",
        "below / (below + frequency + above) AS share_below",
    )
    # Safe to broadcast: one row per decimal(5,2) value, so fewer than 200,000 for any input size.
    return ranked.join(broadcast(overall_ranks), "avg_score").select(
        *student_scores.columns,
        "class_rank",
        "grade_rank",
        "overall_rank",
        "share_below",
    )


def compute_quantiles_by_subject(
    students: DataFrame, assessments: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute score percentiles per subject using the nearest-rank method.

    Scores have low cardinality, so an exact histogram is as compact as a quantile sketch.
    """
    scored = filter_known_students(
        _with_score_points(assessments).select("student_id", "subject", "points"),
        students,
    )
    return (
        build_cumulative_histogram(scored, ["subject"], "points")
        .withColumn("assessments", expr("below + frequency + above"))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn(
            "position", expr("greatest(ceil(assessments * percentile / 100.0), 1)")
        )
        .filter("position BETWEEN below + 1 AND below + frequency")
        .selectExpr(
            "subject",
            "percentile",
            "assessments",
            "CAST(points * 0.01 AS DECIMAL(5, 2)) AS score",
        )
    )


def compute_trends(
    students: DataFrame, assessments: DataFrame, min_dates: int
) -> DataFrame:
    """Compute the least-squares score slope per student and subject, in points per 30 days.

    Scores are pre-aggregated by day, so high-precision decimal sums are only held per student and
    subject.
    """
    scored = _with_score_points(assessments)
    group_keys = ["student_id", "subject", "assessment_date"]
    if num_partitions := estimate_task_count(scored):
        scored = scored.repartition(num_partitions, *group_keys)
    daily_totals = scored.groupBy(*group_keys).agg(
        expr("count(*) AS taken"), expr("sum(points) AS points")
    )
    day = "unix_date(assessment_date)"
    day_decimal = f"CAST({day} AS DECIMAL(19, 0))"
    numerator = expr(
        f"double(sum(taken) * sum({day_decimal} * points) - sum({day_decimal} * taken) * sum(points))"
    )
    slope = try_divide(numerator, scaled_covariance(day, day, "taken"))
    trends = daily_totals.groupBy("student_id", "subject").agg(
        expr("sum(taken) AS assessments"),
        expr("count(*) AS dates"),
        expr("min(assessment_date) AS first_date"),
        expr("max(assessment_date) AS last_date"),
        (slope * 30 / 100).alias("points_per_30_days"),
    )
    return filter_known_students(
        trends.filter(col("dates") >= min_dates).drop("dates"), students
    )


def compute_attendance_correlation(
    students: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute Pearson's r and the regression line of mean score on attendance rate, per grade."""
    observations = (
        summary.filter("total_attendance_days > 0 AND total_assessments > 0")
        .join(students.select("student_id", "grade_level"), "student_id")
        .selectExpr(
            "grade_level",
            f"{to_hundredths('attendance_rate')} AS x",
            f"{to_hundredths('avg_score')} AS y",
        )
    )
    grade_stats = observations.groupBy("grade_level").agg(
        expr("count(*) AS students"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        scaled_covariance("x", "x").alias("xx"),
        scaled_covariance("x", "y").alias("xy"),
        scaled_covariance("y", "y").alias("yy"),
    )
    return grade_stats.selectExpr(
        "grade_level",
        "students",
        "try_divide(xy, sqrt(xx * yy)) AS correlation",
        "try_divide(xy, xx) AS slope",
        "(mean_y - try_divide(xy, xx) * mean_x) / 100 AS intercept",
    )


def compute_scores_by_recent_absence(
    students: DataFrame, attendance: DataFrame, assessments: DataFrame, window_days: int
) -> DataFrame:
    """Compute mean score by subject and days absent in the `window_days` before each assessment.

    Absences and assessments are aggregated by day and unioned into one timeline per student.
    Absences are then counted with a sliding window, which avoids a range join.
    """
    absent_days = explode_mask_dates(
        pack_student_months(attendance), "marked & ~present"
    )
    absences = absent_days.selectExpr("student_id", "date", "true AS is_absence")
    daily_scores = (
        _with_score_points(assessments)
        .groupBy("student_id", expr("assessment_date AS date"), "subject")
        .agg(expr("count(*) AS assessments"), expr("sum(points) AS points"))
    )
    lookback_window = (
        Window.partitionBy("student_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    timeline = union_all([absences, daily_scores]).withColumn(
        "days_missed", count("is_absence").over(lookback_window).cast("int")
    )
    return (
        with_current_class(timeline.filter("is_absence IS NULL"), students)
        .groupBy("subject", "days_missed")
        .agg(
            expr("sum(assessments) AS assessments"),
            expr("count(DISTINCT student_id) AS students"),
            mean_of_hundredths("sum(points)", "sum(assessments)").alias("avg_score"),
        )
    )


def _with_score_points(assessments: DataFrame) -> DataFrame:
    """Drop rows with a null percentage and add `points`, the percentage in integer hundredths."""
    scored = assessments.filter("score_percentage IS NOT NULL")
    return scored.withColumn("points", expr(to_hundredths("score_percentage")))
