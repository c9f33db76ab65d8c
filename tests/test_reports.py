"""Tests for reports on a persisted warehouse, report parameters and ad hoc SQL."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from rollbook.analytics.difficulty import compute_adjusted_scores
from rollbook.catalog import QUERIES
from rollbook.layers.access import open_layers
from rollbook.plans.queries import transform_and_test_run
from rollbook.quality.queries import attendance_audit_sample, student_feed_checks
from rollbook.reports import queries
from rollbook.reports.free_sql import run_sql
from rollbook.session import run_in_parallel
from rollbook.sql_definitions import render_definition
from tests.support import (
    assert_matches_sql,
    collect_rows,
    student,
    collect_rows_as_text,
    write_source_tables,
)


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_data, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    transform_and_test_run(spark, awkward_data, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "name",
    [
        "class_statistics",
        "warehouse_overview",
        "adhoc_sql",
        "unknown_student_ids",
        "low_attendance_students",
        "student_monthly_report_cards",
    ],
)
def test_warehouse_query_matches_reference_sql_on_history(
    spark, awkward_warehouse, awkward_data, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_warehouse), render_definition(name), awkward_data
    )


def test_adjusted_scores_match_sql_when_classes_exceed_task_limit(
    spark, awkward_warehouse, awkward_data
):
    layers = open_layers(spark, awkward_warehouse)
    scores_df = compute_adjusted_scores(
        layers.students, layers.results, iterations=10, sittings_per_task=30
    )
    assert_matches_sql(
        scores_df, render_definition("difficulty_adjusted_scores"), awkward_data
    )


@pytest.mark.parametrize(
    ("class_id", "found"),
    [
        (None, ["CLASS-01", "CLASS-02"]),
        ("CLASS-02", ["CLASS-02"]),
        ("class-02", []),
        ("' OR '1'='1", []),
    ],
)
def test_class_lookup_treats_class_id_as_literal(spark, built_school, class_id, found):
    class_days_df = queries.class_performance_lookup(spark, str(built_school), class_id)
    assert [row.class_id for row in class_days_df.collect()] == found


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("class_daily_report", "date", True),
        ("low_attendance_days", "attendance_rate", False),
        ("best_classes", "overall_avg_score", True),
        ("daily_trend", "date", False),
    ],
)
def test_reports_have_expected_sort_order(
    spark, awkward_warehouse, name, column, descending
):
    values = [row[column] for row in QUERIES[name](spark, awkward_warehouse).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)


def test_warehouse_overview_filters_by_table(spark, built_school):
    overview_df = queries.warehouse_overview(
        spark, str(built_school), "fact_assessments"
    )
    assert collect_rows_as_text(overview_df) == [
        "fact_assessments 1 ASM-1 2",
        "fact_assessments 2 ASM-2 2",
    ]
    with pytest.raises(ValueError, match="there is no table teachers"):
        queries.warehouse_overview(spark, str(built_school), "teachers")


def test_larger_audit_sample_is_superset_of_smaller_sample(spark, awkward_warehouse):
    small, large = (
        collect_rows(attendance_audit_sample(spark, awkward_warehouse, n))
        for n in (2, 5)
    )
    assert set(small) < set(large)


def test_student_id_pattern_is_configurable(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path, student_feed=map(student, ["STU001", "STU002", "S-0001"])
    )
    assert student_feed_checks(spark, data_dir).first().bad_ids == 2
    assert (
        student_feed_checks(spark, data_dir, id_pattern="STU[0-9]+").first().bad_ids
        == 1
    )


def test_sql_binds_parameters_and_reads_audit_tables(school):
    statement = "SELECT sum(rows_added) + :extra FROM audit.attendance_files"
    assert collect_rows(run_sql(school, statement, {"extra": 10})) == [(13,)]


def test_concurrent_statements_are_isolated_per_warehouse(spark, school, warehouse):
    jobs = [
        partial(run_sql, target, "TABLE bronze.students")
        for target in (school, warehouse) * 2
    ]
    assert [df.count() for df in run_in_parallel(spark, jobs)] == [3, 0, 3, 0]


def test_sql_runs_statements_without_result_set(school):
    absences_sql = "SELECT * FROM silver.fact_attendance WHERE NOT is_present"
    assert (
        run_sql(school, f"CREATE OR REPLACE TEMP VIEW away AS {absences_sql}").collect()
        == []
    )
    assert collect_rows(run_sql(school, "SELECT student_id FROM away")) == [("S-0003",)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "TABLE gold.teachers",
        "INSERT INTO bronze.students TABLE bronze.students",
    ],
)
def test_sql_rejects_invalid_statements_and_direct_writes(school, statement):
    with pytest.raises(AnalysisException):
        run_sql(school, statement)
