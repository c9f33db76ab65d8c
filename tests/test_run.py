"""End-to-end tests of pipeline runs, quality gates and failure recovery on synthetic school data."""

from datetime import timedelta

import pytest

from rollbook.plans.ingest import ingest_landing
from rollbook.plans.recovery import (
    InjectedFailure,
    FailurePoint,
    FaultInjectingWarehouse,
)
from rollbook.plans.run import (
    run_ingestion,
    run_warehouse,
    transformation_is_due,
    with_retries,
)
from rollbook.plans.transform import check_silver, transform
from rollbook.quality.gates import QualityError, require_sound
from rollbook.schemas import (
    ATTENDANCE,
    BRONZE_TABLES,
    CLASS_DAYS,
    DIM_STUDENTS,
    FACT_ATTENDANCE,
    STUDENT_SUMMARY,
    STUDENTS,
)
from tests.support import (
    write_landing_files,
    collect_table_rows,
    student,
    collect_rows_as_text,
)


def test_gold_tables_match_expected_metrics(school):
    assert collect_rows_as_text(school.read(CLASS_DAYS), *CLASS_DAYS.columns) == [
        "CLASS-01 2025-01-10 2 2 2 0 1.00 2 2 87.50",
        "CLASS-02 2025-01-10 1 1 0 1 0.00 0 0 0.00",
    ]
    assert collect_rows_as_text(
        school.read(STUDENT_SUMMARY).drop("student_name", "_created_at")
    ) == [
        "S-0001 CLASS-01 1 1 0 1.00 1 85.00 85 85",
        "S-0002 CLASS-01 1 1 0 1.00 1 90.00 90 90",
        "S-0003 CLASS-02 1 0 1 0.00 0 0.00 None None",
    ]
    assert school.read(CLASS_DAYS).filter("_created_at IS NULL").isEmpty()


def test_pipeline_run_is_idempotent(school, school_landing):
    before = collect_table_rows(school)
    report = run_warehouse(school, school_landing)
    assert [load.rows_added for load in report.loads] == [0, 0, 0]
    assert report.layer_rows == {"bronze": 8, "silver": 8, "gold": 5}
    assert report.duration > timedelta(0)
    assert collect_table_rows(school) == before


def test_missing_landing_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        run_warehouse(warehouse, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    "table",
    [ATTENDANCE.bronze, FACT_ATTENDANCE, CLASS_DAYS],
    ids=lambda table: table.full_name,
)
def test_rerun_resumes_after_failure(warehouse, school, school_landing, table):
    expected_tables = collect_table_rows(school)
    with pytest.raises(InjectedFailure):
        run_warehouse(
            FaultInjectingWarehouse(warehouse, [FailurePoint(table)]), school_landing
        )

    tables_after_failure = collect_table_rows(warehouse)
    assert tables_after_failure[table.full_name] == []
    assert tables_after_failure[STUDENTS.bronze.full_name]
    assert all(
        rows in ([], expected_tables[name])
        for name, rows in tables_after_failure.items()
    )

    committed_parts = {
        name: parts for name, parts in warehouse.snapshot().tables.items() if parts
    }
    run_warehouse(warehouse, school_landing)
    assert collect_table_rows(warehouse) == expected_tables
    assert committed_parts.items() <= warehouse.snapshot().tables.items()


def test_with_retries_raises_after_two_retries():
    attempts = []

    def always_fail():
        attempts.append("attempt")
        raise OSError("no connection")

    with pytest.raises(OSError, match="no connection"):
        with_retries(always_fail, delay=timedelta(0))
    assert len(attempts) == 3


def test_transformation_is_due_only_after_all_feeds_are_loaded(
    warehouse, school_landing
):
    with pytest.raises(InjectedFailure):
        run_ingestion(
            FaultInjectingWarehouse(warehouse, [FailurePoint(ATTENDANCE.bronze)]),
            school_landing,
        )
    assert not transformation_is_due(warehouse)

    run_ingestion(warehouse, school_landing)
    assert transformation_is_due(warehouse)
    assert all(collect_table_rows(warehouse, BRONZE_TABLES).values())
    assert DIM_STUDENTS.full_name not in warehouse.snapshot().tables

    transform(warehouse)
    assert not transformation_is_due(warehouse)


def test_transform_fails_on_empty_table(warehouse, tmp_path):
    ingest_landing(
        warehouse, write_landing_files(tmp_path / "in", students=[student("S-0001")])
    )
    with pytest.raises(QualityError, match="silver.fact_attendance has no rows"):
        transform(warehouse)


def test_duplicate_key_aborts_transform_without_committing(school):
    with school.transaction() as transaction:
        transaction.append(
            ATTENDANCE.bronze, transaction.read(ATTENDANCE.bronze).limit(1)
        )
    version = school.snapshot().version
    with pytest.raises(
        QualityError, match="fact_attendance: 2 rows with a null or repeated key"
    ):
        transform(school)
    assert school.snapshot().version == version


def test_quality_gate_rejects_null_in_required_column(school):
    invalid_df = school.read(DIM_STUDENTS).replace("CLASS-02", None)
    with pytest.raises(
        QualityError, match="dim_students: 1 rows with a null in one of"
    ):
        require_sound(invalid_df, DIM_STUDENTS)


def test_orphan_fact_fails_referential_integrity_check(school):
    with school.transaction() as transaction:
        students_df = transaction.read(DIM_STUDENTS)
        transaction.replace(DIM_STUDENTS, students_df.filter("student_id <> 'S-0003'"))
    with pytest.raises(
        QualityError, match="fact_attendance: 1 students are not on the roster"
    ):
        check_silver(school.snapshot())
