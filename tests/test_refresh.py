"""Tests for incremental refreshes and manual corrections, using synthetic school data."""

import pytest

from rollbook.layers.silver import FACT_SPECS, ATTENDANCE_SPEC
from rollbook.operators.frames import create_literal_df
from rollbook.plans.backfill import backfill
from rollbook.plans.corrections import insert_class_days, roll_back_load
from rollbook.plans.ingest import ingest_landing
from rollbook.plans.maintenance import compact
from rollbook.plans.refresh import refresh
from rollbook.plans.transform import build_silver, transform
from rollbook.quality.gates import QualityError
from rollbook.schemas import (
    ATTENDANCE,
    CLASS_DAYS,
    GOLD_TABLES,
    SILVER_TABLES,
    STUDENT_SUMMARY,
)
from rollbook.sources.history import read_history
from tests.support import (
    write_landing_files,
    mark,
    result,
    collect_rows,
    collect_table_rows,
    student,
    collect_rows_as_text,
    write_source_tables,
)

DERIVED_TABLES = [
    *SILVER_TABLES,
    *GOLD_TABLES,
    *(fact.quarantine for fact in FACT_SPECS),
]


def assert_matches_full_rebuild(warehouse):
    refreshed = collect_table_rows(warehouse, DERIVED_TABLES)
    transform(warehouse, allow_empty=True)
    assert refreshed == collect_table_rows(warehouse, DERIVED_TABLES)


def test_refresh_preserves_unaffected_rows_and_partitions(school, tmp_path):
    before = school.snapshot()
    ingest_landing(
        school,
        write_landing_files(
            tmp_path / "a", attendance=[mark("A", "S-0001", "2025-02-03")]
        ),
    )
    refresh(school)
    assert school.snapshot().only_grew_since(before, CLASS_DAYS)

    ingest_landing(
        school, write_landing_files(tmp_path / "b", attendance=[mark("B", "S-0003")])
    )
    refresh(school)
    unchanged_days_df = school.read(CLASS_DAYS).intersect(before.read(CLASS_DAYS))
    unchanged_students_df = school.read(STUDENT_SUMMARY).intersect(
        before.read(STUDENT_SUMMARY)
    )
    assert collect_rows_as_text(unchanged_days_df, "class_id", "date") == [
        "CLASS-01 2025-01-10"
    ]
    assert collect_rows_as_text(unchanged_students_df, "student_id") == ["S-0002"]

    tables = school.snapshot().tables
    refresh(school)
    assert school.snapshot().tables == tables
    assert_matches_full_rebuild(school)


def test_class_change_reassigns_facts_and_deletes_empty_class_day(school, tmp_path):
    roster = [
        student("S-0003", "CLASS-01"),
        student("S-0002", enrollment_status="INACTIVE"),
    ]
    ingest_landing(school, write_landing_files(tmp_path / "in", students=roster))
    refresh(school)
    assert collect_rows_as_text(school.read(CLASS_DAYS), *CLASS_DAYS.columns) == [
        "CLASS-01 2025-01-10 2 3 2 1 0.67 2 2 87.50"
    ]
    assert_matches_full_rebuild(school)


def test_gold_catches_up_after_multiple_silver_refreshes(school, tmp_path):
    early_facts = {
        "attendance": [mark("A", "S-0004")],
        "assessments": [result("R", "S-0004", 40)],
    }
    ingest_landing(school, write_landing_files(tmp_path / "facts", **early_facts))
    refresh(school, gold_tables=[])
    assert collect_rows_as_text(school.read(ATTENDANCE_SPEC.quarantine), "reason") == [
        "unknown_student"
    ]

    for class_id in ("CLASS-03", "CLASS-04"):
        ingest_landing(
            school,
            write_landing_files(
                tmp_path / class_id, students=[student("S-0004", class_id)]
            ),
        )
        refresh(school, gold_tables=[])
    refresh(school)
    assert school.read(ATTENDANCE_SPEC.quarantine).isEmpty()
    assert collect_rows_as_text(school.read(CLASS_DAYS), "class_id", "avg_score")[
        2:
    ] == ["CLASS-04 40.00"]
    assert_matches_full_rebuild(school)


def build_attendance_alone(warehouse):
    with warehouse.transaction() as transaction:
        build_silver(transaction, [ATTENDANCE_SPEC])


@pytest.mark.parametrize("other_job", [compact, build_attendance_alone])
def test_job_between_load_and_refresh_creates_no_duplicates(
    school, tmp_path, other_job
):
    ingest_landing(
        school,
        write_landing_files(
            tmp_path / "in", attendance=[mark("A", "S-0001", "2025-01-13")]
        ),
    )
    other_job(school)
    refresh(school, [CLASS_DAYS])
    assert [
        school.snapshot().row_count(table)
        for table in (ATTENDANCE_SPEC.table, CLASS_DAYS)
    ] == [4, 3]


def test_refresh_after_compaction_rebuilds_only_stale_tables(school, tmp_path):
    ingest_landing(
        school,
        write_landing_files(
            tmp_path / "in", attendance=[mark("A", "S-0001", "2025-01-13")]
        ),
    )
    refresh(school, [CLASS_DAYS])
    compact(school)
    compacted = school.snapshot()
    assert len(compacted.parts(ATTENDANCE.bronze)) == 1

    refresh(school)
    assert not school.snapshot().changed_since(compacted, *SILVER_TABLES, CLASS_DAYS)
    assert (
        collect_rows_as_text(
            school.read(STUDENT_SUMMARY), "student_id", "present_days"
        )[0]
        == "S-0001 2"
    )


def test_rollback_refills_from_later_loads_and_skips_rolled_back_loads(
    spark, warehouse, tmp_path
):
    first = "2025-03-08T06:00:00"
    second = "2025-03-09T02:30:00"
    third = "2025-03-10T06:00:00"
    records = [
        mark("A", "S-1", ingested_at=first),
        mark("B", "S-1", ingested_at=first),
        mark("B", "S-1", status="LATE", ingested_at=second),
        mark("B", "S-1", status="ABSENT", ingested_at=third),
    ]
    data_dir = write_source_tables(
        tmp_path / "history", student_feed=[student("S-1")], attendance_feed=records
    )
    backfill(warehouse, data_dir)
    refresh(warehouse)

    def roll_back(ingested_at):
        result_df = roll_back_load(
            warehouse,
            ATTENDANCE,
            read_history(spark, data_dir, ATTENDANCE),
            ingested_at,
        )
        return collect_rows_as_text(result_df, "attendance_id", "action", "status")

    assert roll_back(first) == ["A deleted None", "B refilled LATE"]
    assert roll_back(first) == []
    assert roll_back(second) == ["B refilled ABSENT"]
    assert backfill(warehouse, data_dir, [ATTENDANCE])[0].rows_added == 0
    refresh(warehouse)
    assert collect_rows(
        warehouse.read(CLASS_DAYS), "present_count", "absent_count"
    ) == [(0, 1)]


def insert_test_class_days(warehouse, *days):
    rows = [("CLASS-01", day, 9, 8, 6, 2, "0.75", 0, 0, 0) for day in days]
    return insert_class_days(
        warehouse, create_literal_df(warehouse.spark, rows, CLASS_DAYS.columns)
    )


def test_manual_insert_skips_existing_keys(school, caplog):
    result_df = insert_test_class_days(school, "2025-01-10", "2025-01-12")
    assert collect_rows_as_text(result_df, "date", "total_students", "inserted") == [
        "2025-01-10 2 False",
        "2025-01-12 9 True",
    ]
    assert "CLASS-01 on 2025-01-10 is stored already" in caplog.text
    assert school.read(CLASS_DAYS).filter("_created_at IS NOT NULL").count() == 3


def test_manual_insert_rejects_duplicate_keys(school):
    with pytest.raises(QualityError, match="repeated key"):
        insert_test_class_days(school, "2025-01-12", "2025-01-12")
