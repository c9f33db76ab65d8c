"""Analytics queries for attendance, scores and the roster.

`data_dir` is a directory containing the load history. `location` is either such a directory or a
warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import attendance, difficulty, report_cards, roster, scores
from rollbook.layers.access import DerivedLayers, open_layers
from rollbook.layers.gold import compute_student_metrics
from rollbook.schemas import STUDENTS
from rollbook.sources.history import read_history
from rollbook.storage.warehouse import open_warehouse


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect students added, removed or changed between consecutive full roster loads."""
    return roster.detect_changes_between_loads(read_history(spark, data_dir, STUDENTS))


def student_history_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 student history, with a validity period per version."""
    versions = roster.build_student_history(read_history(spark, data_dir, STUDENTS))
    with open_warehouse(spark, warehouse_dir).transaction() as transaction:
        transaction.replace(roster.STUDENT_HISTORY, versions)
    return transaction.read(roster.STUDENT_HISTORY).drop(roster.STUDENT_HISTORY.stamp)


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that likely belong to one person due to re-enrollment or duplicate entry."""
    return roster.cluster_duplicate_students(read_history(spark, data_dir, STUDENTS))


def class_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group classes linked by student transfers, whose history must be reprocessed together."""
    return roster.find_transfer_groups(read_history(spark, data_dir, STUDENTS))


def class_attendance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily class attendance using each student's class as of that date."""
    periods = roster.build_class_periods(read_history(spark, data_dir, STUDENTS))
    return attendance.compute_point_in_time_class_attendance(
        periods, DerivedLayers(spark, data_dir).marks
    )


def attendance_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate attendance by class and month, with class and grade subtotals and a grand total."""
    layers = open_layers(spark, location)
    return attendance.rollup(layers.students, layers.marks)


def low_attendance_students(
    spark: SparkSession, location: str, threshold: float = 0.80
) -> DataFrame:
    """Return active students with an attendance rate below `threshold`, plus their class's rate."""
    layers = open_layers(spark, location)
    student_metrics = compute_student_metrics(
        layers.students, layers.marks, layers.results
    )
    return attendance.get_students_below_threshold(student_metrics, threshold)


def absence_streaks(spark: SparkSession, location: str, min_days: int = 3) -> DataFrame:
    """Find each student's absence streaks of at least `min_days` consecutive school days."""
    layers = open_layers(spark, location)
    return attendance.find_absence_streaks(layers.students, layers.marks, min_days)


def rolling_class_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Compute rolling 7- and 28-day attendance rates for each class."""
    return attendance.compute_rolling_rates(
        open_layers(spark, location).register_days()
    )


def class_attendance_drops(
    spark: SparkSession, location: str, deviations: float = 3.0
) -> DataFrame:
    """Flag days on which a class's attendance rate fell far below its median."""
    return attendance.detect_attendance_drops(
        open_layers(spark, location).register_days(), deviations
    )


def class_subject_results(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the score distribution by class and subject."""
    layers = open_layers(spark, location)
    return scores.compute_distribution_by_class_and_subject(
        layers.students, layers.results
    )


def student_rankings(spark: SparkSession, location: str) -> DataFrame:
    """Rank active students by mean score within their class, their grade and overall."""
    layers = open_layers(spark, location)
    return scores.rank_students(layers.students, layers.results)


def student_monthly_report_cards(spark: SparkSession, location: str) -> DataFrame:
    """Return each student's monthly attendance, mean score and best subject."""
    layers = open_layers(spark, location)
    return report_cards.build_monthly_report_cards(
        layers.students, layers.marks, layers.results
    )


def approx_score_quantiles(
    spark: SparkSession,
    location: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute score percentiles per subject for use as grading benchmarks."""
    layers = open_layers(spark, location)
    return scores.compute_quantiles_by_subject(
        layers.students, layers.results, percentiles
    )


def student_score_trends(
    spark: SparkSession, location: str, min_dates: int = 3
) -> DataFrame:
    """Compute the linear score trend for each student and subject."""
    layers = open_layers(spark, location)
    return scores.compute_trends(layers.students, layers.results, min_dates)


def attendance_score_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the correlation between student attendance and mean score for each grade."""
    layers = open_layers(spark, location)
    return scores.compute_attendance_correlation(
        layers.students, layers.student_summary
    )


def scores_by_recent_absence(
    spark: SparkSession, location: str, window_days: int = 14
) -> DataFrame:
    """Compare scores per subject by days absent in the `window_days` before each assessment."""
    layers = open_layers(spark, location)
    return scores.compute_scores_by_recent_absence(
        layers.students, layers.marks, layers.results, window_days
    )


def difficulty_adjusted_scores(
    spark: SparkSession, location: str, iterations: int = 10
) -> DataFrame:
    """Estimate each student's score adjusted for test difficulty."""
    layers = open_layers(spark, location)
    return difficulty.compute_adjusted_scores(
        layers.students, layers.results, iterations
    )
