"""Tests for ingesting files and staged records into bronze. All records are synthetic."""

import pytest

from rollbook.plans.backfill import backfill
from rollbook.plans.corrections import roll_back_load
from rollbook.plans.ingest import ingest_files, ingest_landing
from rollbook.plans.queries import ingest_students_csv
from rollbook.quality.gates import QualityError
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, FEEDS, STUDENTS
from rollbook.sources.history import read_history
from rollbook.sources.landing import read_landed_files
from tests.support import (
    DEFAULT_LOAD_METADATA,
    to_csv_text,
    write_landing_files,
    mark,
    result,
    collect_rows,
    collect_table_rows,
    student,
    write_source_tables,
)


def load(warehouse, feed, path, **options):
    files_df = read_landed_files(warehouse.spark, str(path), feed)
    return ingest_files(warehouse, feed, files_df, **options)


def test_roster_upsert_replaces_entire_row_even_with_older_record(school, tmp_path):
    updated_student = student("S-0001", student_name="", updated_at="2020-01-01")
    report = load(
        school,
        STUDENTS,
        write_landing_files(
            tmp_path / "in", students_b=[updated_student, student("STU004")]
        ),
    )

    assert (report.records_read, report.rows_added, report.table_rows) == (2, 1, 4)
    assert report.warnings == {"bad_student_id": 1, "bad_class_id": 0, "bad_grade": 0}
    assert collect_rows(
        school.read(STUDENTS.bronze), "student_id", "student_name", "_source_file"
    ) == [
        ("S-0001", None, "students_b.csv"),
        ("S-0002", "Pupil S-0002", "students.csv"),
        ("S-0003", "Pupil S-0003", "students.csv"),
        ("STU004", "Pupil STU004", "students_b.csv"),
    ]


def test_attendance_is_insert_only_and_accepts_unexpected_statuses(
    school, tmp_path, caplog
):
    records = [
        mark("ATT-1", "S-0001", status="ABSENT"),
        mark("ATT-4", "S-9999", status="LATE"),
    ]
    write_landing_files(tmp_path, export=records)
    report = load(
        school, ATTENDANCE, tmp_path / "export.csv", source_name="gate readers"
    )

    assert (report.rows_added, report.table_rows) == (1, 4)
    assert "unexpected statuses ['LATE']" in caplog.text
    bronze_rows = collect_rows(
        school.read(ATTENDANCE.bronze), "attendance_id", "status", "_source_file"
    )
    assert bronze_rows[0] == ("ATT-1", "PRESENT", "attendance.csv")
    assert bronze_rows[3] == ("ATT-4", "LATE", "gate readers")


def test_out_of_range_scores_are_loaded_with_warning(warehouse, tmp_path):
    records = [
        result("A", "S-1", 110),
        result("B", "S-1", -1),
        result("C", "S-1", 0, max_score=0),
    ]
    report = load(
        warehouse,
        ASSESSMENTS,
        write_landing_files(tmp_path / "in", assessments=records),
    )
    assert report.rows_added == 3
    assert report.warnings == {"above_max": 1, "below_zero": 1, "bad_max": 1}


@pytest.fixture
def faulty_files(tmp_path):
    """Create one file with two intentionally invalid records and one missing two columns."""
    records = [
        mark("ATT-1", "S-1"),
        mark("", "S-1"),
        mark("ATT-2", "S-1", day="2025-13-40"),
    ]
    missing_columns_csv = to_csv_text(
        records, ["attendance_id", "student_id", "attendance_date"]
    )
    return write_source_tables(
        tmp_path / "in", attendance_files=[to_csv_text(records), missing_columns_csv]
    )


def test_invalid_files_and_records_are_quarantined_once(
    warehouse, faulty_files, caplog
):
    first_report, rerun_report = (
        load(warehouse, ATTENDANCE, faulty_files) for _ in range(2)
    )

    assert (
        first_report.files_rejected,
        first_report.records_quarantined,
        first_report.rows_added,
    ) == (1, 2, 1)
    assert (
        rerun_report.files_received,
        rerun_report.rows_added,
        rerun_report.table_rows,
    ) == (0, 0, 1)
    assert "landing/file_2: missing_columns created_at,status" in caplog.text
    assert collect_rows(
        warehouse.read(ATTENDANCE.refused_records), "problem", "raw_text"
    ) == [
        ("bad_date", "ATT-2,S-1,2025-13-40,PRESENT,2025-01-10T08:00:00"),
        ("null_key", ",S-1,2025-01-10,PRESENT,2025-01-10T08:00:00"),
    ]
    (rejected_file,) = warehouse.read(ATTENDANCE.refused_files).collect()
    assert rejected_file.raw_text.startswith(
        "attendance_id,student_id,attendance_date\r\nATT-1"
    )


def test_strict_load_reports_missing_columns_and_commits_nothing(
    warehouse, faulty_files
):
    with pytest.raises(QualityError, match="created_at,status"):
        load(warehouse, ATTENDANCE, faulty_files, strict=True)
    assert warehouse.snapshot().tables == {}


def test_empty_and_misencoded_files_are_quarantined_unchanged(warehouse, tmp_path):
    write_landing_files(
        tmp_path / "in", students_good=[student("S-1", student_name="José")]
    )
    # Intentionally encode as Latin-1 instead of UTF-8.
    latin1_bytes = to_csv_text([student("S-2", student_name="José")]).encode("latin-1")
    (tmp_path / "in" / "students_latin.csv").write_bytes(latin1_bytes)
    (tmp_path / "in" / "students_empty.csv").touch()
    report = load(warehouse, STUDENTS, tmp_path / "in")

    assert (report.files_received, report.files_rejected, report.rows_added) == (
        3,
        2,
        1,
    )
    columns = ("problem", "missing_columns", "raw_text", "raw_bytes")
    assert collect_rows(warehouse.read(STUDENTS.refused_files), *columns) == [
        ("missing_columns", ",".join(sorted(STUDENTS.columns)), "", None),
        ("not_utf8", "", None, latin1_bytes),
    ]


def test_rerun_does_not_open_already_ingested_files(spark, warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in", attendance_old=[mark("A", "S-1")]
    )
    load(warehouse, ATTENDANCE, landing_dir)
    write_landing_files(tmp_path / "in", attendance_new=[mark("B", "S-1")])
    files_df = read_landed_files(spark, landing_dir, ATTENDANCE)
    (tmp_path / "in" / "attendance_old.csv").unlink()
    report = ingest_files(warehouse, ATTENDANCE, files_df)
    assert (files_df.count(), report.files_received, report.table_rows) == (2, 1, 2)


def test_repeated_backfill_preserves_updates_from_earlier_received_file(
    spark, tmp_path
):
    early_file = {
        "file_text": to_csv_text([student("S-1", "CLASS-09")]),
        "received_at": "2020-01-01",
    }
    data_dir = write_source_tables(
        tmp_path / "in", student_feed=[student("S-1")], student_files=[early_file]
    )
    for _ in range(2):
        students_df = ingest_students_csv(spark, data_dir, str(tmp_path / "warehouse"))
        assert collect_rows(students_df, "class_id") == [("CLASS-09",)]


def test_rollback_refills_keys_from_duplicates_in_ingested_files(
    spark, warehouse, tmp_path
):
    files = [to_csv_text([mark("A", student_id)]) for student_id in ("S-3", "S-2")]
    history = [mark("A", "S-1"), mark("B", "S-1")]
    data_dir = write_source_tables(
        tmp_path / "in", attendance_feed=history, attendance_files=files
    )
    backfill(warehouse, data_dir, [ATTENDANCE])
    load(warehouse, ATTENDANCE, data_dir)
    history_df = read_history(spark, data_dir, ATTENDANCE)
    report_df = roll_back_load(
        warehouse, ATTENDANCE, history_df, DEFAULT_LOAD_METADATA["ingested_at"]
    )
    assert collect_rows(report_df, "action", "student_id") == [
        ("deleted", None),
        ("refilled", "S-3"),
    ]


def test_missing_source_is_skipped_with_warning(warehouse, tmp_path, caplog):
    reports = ingest_landing(
        warehouse, write_landing_files(tmp_path / "in", students=[student("S-0001")])
    )
    assert [report.table_rows for report in reports] == [1, 0, 0]
    assert "skipping attendance" in caplog.text
    assert "skipping assessments" in caplog.text


def test_backfill_is_idempotent(warehouse, awkward_data):
    tables = [table for feed in FEEDS for table in (feed.bronze, feed.refused_records)]
    first_reports = backfill(warehouse, awkward_data)
    rows_by_table = collect_table_rows(warehouse, tables)
    reported_counts = [
        count
        for report in first_reports
        for count in (report.rows_added, report.rows_quarantined)
    ]
    assert all(reported_counts)
    assert reported_counts == [len(rows) for rows in rows_by_table.values()]

    rerun_reports = backfill(warehouse, awkward_data)
    assert {
        (report.rows_added, report.rows_quarantined) for report in rerun_reports
    } == {(0, 0)}
    assert collect_table_rows(warehouse, tables) == rows_by_table
