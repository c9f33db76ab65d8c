"""Test the analyses and audits against hand-calculated results for one week of synthetic data."""

from datetime import date
from hashlib import sha256

import pytest

from rollbook.catalog import QUERIES
from tests.support import mark, result, student, write_source_tables

# Bob changes class on the 8th. Cy is removed from the roster and re-added under a legacy ID.
ROSTER = [
    student("S-0001", student_name="Ann", ingested_at="2025-01-01"),
    student("S-0002", "CLASS-02", student_name="Bob", ingested_at="2025-01-01"),
    student("S-0003", "CLASS-02", student_name="Cy", ingested_at="2025-01-01"),
    student("S-0001", student_name="Ann", ingested_at="2025-01-08"),
    student("S-0002", student_name="Bob", ingested_at="2025-01-08"),
    student(
        "STU4",
        "CLASS-02",
        student_name="CY",
        grade_level=None,
        ingested_at="2025-01-08",
    ),
    student(None, ingested_at="2025-01-08"),
]
# Ann is absent from the 7th to the 9th, and has two records on the 6th. Bob has none on the 8th.
ATTENDANCE_RECORDS = [
    *(mark(f"A{day}", "S-0001", f"2025-01-{day:02}") for day in (6, 10)),
    *(mark(f"A{day}", "S-0001", f"2025-01-{day:02}", "ABSENT") for day in (7, 8, 9)),
    *(mark(f"B{day}", "S-0002", f"2025-01-{day:02}") for day in (6, 7, 9, 10)),
    mark("A6b", "S-0001", "2025-01-06", "LATE"),
    mark("B6", "S-0002", "2025-01-06", "ABSENT", ingested_at="2025-01-12"),
    mark("C6", "S-0003", "2025-01-06"),
    mark("X", "s-0001"),
    mark(None, "S-0001"),
]
ASSESSMENT_RESULTS = [
    result("R1", "S-0001", 50, "2025-01-06"),
    result("R2", "S-0001", 60, "2025-01-08"),
    result("R3", "S-0001", 70),
    result("R4", "S-0002", 80),
    result("R5", "S-0003", 110),
]

# Override the query's third argument where the default gives no rows or is hard to verify by hand.
QUERY_ARGS = {"class_attendance_drops": [0], "difficulty_adjusted_scores": [1]}
RESULT_FILTERS = {
    "attendance_latest_version": "corrected",
    "not_null_violations": "null_count > 0",
}
EXPECTED = {
    "absence_streaks": "S-0001 01-07 01-09 CLASS-01 3 01-10",
    "attendance_rollup": """
        month 10 CLASS-01 01-01 2 9 6 0.6667
        month 10 CLASS-02 01-01 1 1 1 1.0000
        class 10 CLASS-01 - 2 9 6 0.6667
        class 10 CLASS-02 - 1 1 1 1.0000
        grade 10 - - 3 10 7 0.7000
        all - - - 3 10 7 0.7000""",
    "attendance_score_correlation": "10 3 0.803 58.333 36.667",
    "class_attendance_as_of": """
        CLASS-01 01-06 1 1 0 1.00
        CLASS-01 01-07 1 0 0 0.00
        CLASS-01 01-08 1 0 0 0.00
        CLASS-01 01-09 2 1 0 0.50
        CLASS-01 01-10 2 2 0 1.00
        CLASS-02 01-06 2 2 1 1.00
        CLASS-02 01-07 1 1 1 1.00""",
    "class_attendance_drops": "CLASS-01 01-08 0.00 1 0.5000 0.5000",
    "class_subject_results": """
        CLASS-01 Math 4 2 65.00 50.00 65.000 80.00 12.910
        CLASS-02 Math 1 1 110.00 110.00 110.000 110.00 -""",
    "class_transfer_groups": """
        CLASS-01 CLASS-01 2 4
        CLASS-02 CLASS-01 2 4""",
    "difficulty_adjusted_scores": """
        S-0001 3 60.000 62.083
        S-0002 1 80.000 69.167""",
    "low_attendance_students": "S-0001 CLASS-01 3 0.40 0.67 60.00 01-10",
    "rolling_class_attendance": """
        CLASS-01 01-06 1.0000 1.0000 1
        CLASS-01 01-07 0.7500 0.7500 2
        CLASS-01 01-08 0.6000 0.6000 3
        CLASS-01 01-09 0.5714 0.5714 4
        CLASS-01 01-10 0.6667 0.6667 5
        CLASS-02 01-06 1.0000 1.0000 1""",
    "roster_changes": """
        S-0002 01-08 changed CLASS-02 CLASS-01 ACTIVE ACTIVE
        S-0003 01-08 removed CLASS-02 - ACTIVE -
        STU4 01-08 added - CLASS-02 - ACTIVE""",
    "scores_by_recent_absence": """
        Math 0 3 3 80.00
        Math 1 1 1 60.00
        Math 3 1 1 70.00""",
    "student_history_versions": """
        S-0001 1 Ann CLASS-01 10 ACTIVE 01-01 - True
        S-0002 1 Bob CLASS-02 10 ACTIVE 01-01 01-08 False
        S-0002 2 Bob CLASS-01 10 ACTIVE 01-08 - True
        S-0003 1 Cy CLASS-02 10 ACTIVE 01-01 - True
        STU4 1 CY CLASS-02 - ACTIVE 01-08 - True""",
    "student_identity_clusters": """
        S-0003 S-0003 2
        STU4 S-0003 2""",
    "student_monthly_report_cards": """
        S-0001 01-01 5 2 3 60.00 Math -
        S-0002 01-01 4 4 1 80.00 Math -
        S-0003 01-01 1 1 1 110.00 Math -""",
    "student_rankings": """
        S-0001 CLASS-01 10 60.00 2 3 3 0.000
        S-0002 CLASS-01 10 80.00 1 2 2 0.333
        S-0003 CLASS-02 10 110.00 1 1 1 0.667""",
    "student_score_trends": "S-0001 Math 3 01-06 01-10 150.000",
    "attendance_conflicts": "S-0001 01-06 CLASS-01 2 1 True A6 A6b",
    "attendance_latest_version": "B6 S-0002 01-06 ABSENT 01-10 01-12 site.csv 2 True",
    "duplicate_keys": "attendance B6 2 2 2",
    "invalid_attendance_statuses": "LATE 1 1 01-11 01-11",
    "late_arrival_profile": """
        attendance 1 3 0.250
        attendance 2 2 0.417
        attendance 3 1 0.500
        attendance 4 2 0.667
        attendance 5 4 1.000
        assessments 1 3 0.600
        assessments 3 1 0.800
        assessments 5 1 1.000""",
    "layer_reconciliation": """
        students 7 1 2 4 0 4
        attendance 14 1 1 12 1 11
        assessments 5 0 0 5 0 5""",
    "load_audit": """
        students 01-01 1 3 0 3 3
        students 01-08 1 4 1 1 4
        attendance 01-11 1 13 1 12 12
        attendance 01-12 1 1 0 0 12
        assessments 01-11 1 5 0 5 5""",
    "missing_attendance_marks": "S-0002 01-08 CLASS-01 1",
    "not_null_violations": "bronze_students grade_level 4 1 STU4",
    "score_range_violations": "R5 S-0003 110 100 site.csv True False False",
    "student_feed_checks": """
        01-01 3 0 0 0 0 3
        01-08 4 1 2 0 1 2""",
    "unknown_student_ids": "s-0001 1 0 01-11 01-11 S-0001",
}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("week")
    return write_source_tables(
        data_dir,
        student_feed=ROSTER,
        attendance_feed=ATTENDANCE_RECORDS,
        assessment_feed=ASSESSMENT_RESULTS,
    )


def written(value):
    if isinstance(value, date):
        return f"{value:%m-%d}"
    return (
        "-"
        if value is None
        else f"{value:.3f}" if isinstance(value, float) else str(value)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, week, name):
    result_df = QUERIES[name](spark, week, *QUERY_ARGS.get(name, [])).filter(
        RESULT_FILTERS.get(name, "true")
    )
    actual_lines = [" ".join(map(written, row)) for row in result_df.collect()]
    assert sorted(actual_lines) == sorted(
        map(str.strip, EXPECTED[name].strip().splitlines())
    )


def test_audit_sample_selects_lowest_hashes_per_class(spark, week):
    attendance_ids = {row["attendance_id"] for row in ATTENDANCE_RECORDS[:11]}
    first_id, second_id, *_ = sorted(
        attendance_ids, key=lambda x: sha256(x.encode()).hexdigest()
    )
    sample = QUERIES["attendance_audit_sample"](spark, week, 2).collect()
    assert {row.attendance_id: row.sample_no for row in sample} == {
        first_id: 1,
        second_id: 2,
        "C6": 1,
    }
