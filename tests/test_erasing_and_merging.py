"""Tests for student erasure and student ID merging, using synthetic school data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.operators.frames import create_literal_df
from rollbook.plans.backfill import backfill
from rollbook.plans.erasure import erase_students
from rollbook.plans.ingest import ingest_landing
from rollbook.plans.merging import merge_student_ids
from rollbook.plans.queries import student_erasure_run, student_id_merge_run
from rollbook.plans.refresh import refresh
from rollbook.quality.gates import QualityError
from rollbook.schemas import ATTENDANCE, CLASS_DAYS, FACT_ATTENDANCE, MERGED_IDS
from rollbook.storage.warehouse import Warehouse
from tests.support import (
    to_csv_text,
    mark,
    result,
    collect_table_rows,
    student,
    collect_rows_as_text,
    write_source_tables,
)


def test_erased_student_is_removed_from_all_files_and_not_reingested(spark, tmp_path):
    later_load = {"ingested_at": "2025-01-20"}
    data_dir = write_source_tables(
        tmp_path / "in",
        student_feed=[student("S-1"), student("GONE", enrollment_status="INACTIVE")],
        attendance_feed=[
            mark("A", "S-1"),
            mark("B", "GONE", status="ABSENT"),
            mark("B", "S-1", "2025-01-15", **later_load),
            mark("C", "GONE", "2025-01-13"),
            mark("D", "S-1", "2025-01-14"),
            mark("E", "GONE", None),
            mark("F", None),
            mark(None, "GONE"),
        ],
        attendance_files=[to_csv_text([mark("G", "GONE"), mark("C", "S-1")])],
    )
    assert collect_rows_as_text(
        student_erasure_run(spark, data_dir, str(tmp_path / "warehouse"))
    ) == [
        "bronze_assessments 0 0 0 0",
        "bronze_attendance 6 3 0 3",
        "bronze_students 2 1 0 1",
        "class_daily_performance 3 1 1 2",
        "dim_students 2 1 0 1",
        "fact_assessments 0 0 0 0",
        "fact_attendance 4 2 0 2",
        "student_performance_summary 2 1 0 1",
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert collect_rows_as_text(warehouse.read(CLASS_DAYS), "attendance_rate") == [
        "1.00",
        "1.00",
    ]

    rows_after_erasure = collect_table_rows(warehouse)
    backfill(warehouse, data_dir)
    ingest_landing(warehouse, data_dir)
    refresh(warehouse)
    assert collect_table_rows(warehouse) == rows_after_erasure
    for path in Path(tmp_path / "warehouse").rglob("*.parquet"):
        assert "GONE" not in pq.read_table(path).to_pydict().get("student_id", [])


def test_erasure_reports_directories_from_earlier_runs_without_deleting_them(
    spark, school
):
    (old_part,) = school.snapshot().parts(ATTENDANCE.bronze)
    erasure = erase_students(
        school, create_literal_df(spark, [["S-0003"]], {"student_id": "string"})
    )
    assert str(school.root / old_part) in erasure.old_copies
    assert (school.root / old_part).exists()
    assert collect_rows_as_text(school.read(CLASS_DAYS), "class_id") == ["CLASS-01"]


def test_duplicate_and_misspelled_ids_map_to_surviving_id_across_loads(spark, tmp_path):
    shared_fields = {"student_name": "Ann Lee"}
    data_dir = write_source_tables(
        tmp_path / "in",
        student_feed=[
            student("S-0001", enrollment_status="INACTIVE", **shared_fields),
            student("S-0002", **shared_fields),
            student("S-0003"),
        ],
        attendance_feed=[
            mark("A", "S-0001"),
            mark("B", "S-0002", status="ABSENT"),
            mark("C", " s-0001", "2025-01-13", "ABSENT"),
        ],
        assessment_feed=[result("R", "s-0003", 80)],
        attendance_files=[to_csv_text([mark("D", "S-0001", "2025-01-14")])],
    )
    summary_df = student_id_merge_run(spark, data_dir, str(tmp_path / "warehouse"))
    columns = ("student_id", "present_days", "absent_days", "avg_score", "merged_ids")
    assert collect_rows_as_text(summary_df, *columns) == [
        "S-0002 1 1 0.00 2",
        "S-0003 0 0 80.00 1",
    ]

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    ingest_landing(warehouse, data_dir)
    refresh(warehouse)
    assert (
        collect_rows_as_text(warehouse.read(FACT_ATTENDANCE), "student_id")
        == ["S-0002"] * 4
    )
    assert (
        warehouse.read(ATTENDANCE.bronze).filter("student_id = 'S-0002'").count() == 1
    )

    version = warehouse.snapshot().version
    merge_student_ids(warehouse, warehouse.read(MERGED_IDS))
    reverse_mapping_df = create_literal_df(
        spark, [("S-0002", "S-0001")], MERGED_IDS.columns
    )
    with pytest.raises(QualityError, match="circle"):
        merge_student_ids(warehouse, reverse_mapping_df)
    assert warehouse.snapshot().version == version
