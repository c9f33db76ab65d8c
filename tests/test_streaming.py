"""Test the streaming jobs with late data, duplicates and failed batches. All data is synthetic."""

import dataclasses
import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.plans.backfill import backfill
from rollbook.plans.recovery import (
    InjectedFailure,
    FailurePoint,
    FaultInjectingWarehouse,
)
from rollbook.schemas import (
    ASSESSMENTS,
    ATTENDANCE,
    CLASS_DAYS,
    DIM_STUDENTS,
    FACT_ASSESSMENTS,
    STUDENTS,
)
from rollbook.sql_definitions import render_definition
from rollbook.storage.warehouse import Warehouse
from rollbook.streaming import ingestion
from rollbook.streaming.absence_alerts import ABSENCE_ALERTS, absence_alerts
from rollbook.streaming.hourly_quality import HOURLY_QUALITY, hourly_quality
from rollbook.streaming.queries import (
    stream_attendance_ingest,
    stream_attendance_quality,
)
from rollbook.streaming.runner import Inbox
from rollbook.streaming.unattended_results import UNATTENDED_RESULTS, unattended_results
from tests.support import (
    assert_matches_sql,
    write_landing_files,
    mark,
    result,
    student,
    collect_rows_as_text,
    write_source_tables,
    write_loads,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    file_numbers = count()

    def write_to_inbox(feed, *records):
        write_loads(
            inbox / feed.history_table / f"{next(file_numbers)}.parquet", feed, records
        )

    return write_to_inbox


def fail_before_commit(job):
    """Process a full micro-batch, then fail before Spark commits it to the checkpoint."""

    def apply_and_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise InjectedFailure("before the commit")

    with pytest.raises(StreamingQueryException, match="before the commit"):
        dataclasses.replace(job, apply_batch=apply_and_fail).catch_up()


def test_ingestion_is_exactly_once_across_batch_failures(warehouse, inbox, deliver):
    deliver(ATTENDANCE, mark("A", "S-1"), mark(None, "S-1"), mark(None, "S-1"))
    failing_warehouse = FaultInjectingWarehouse(
        warehouse, [FailurePoint(ATTENDANCE.bronze)]
    )
    with pytest.raises(StreamingQueryException, match="stopped at bronze.attendance"):
        ingestion.attendance_to_bronze(failing_warehouse, Inbox(str(inbox))).catch_up()
    assert warehouse.read(ATTENDANCE.bronze).isEmpty()

    job = ingestion.attendance_to_bronze(warehouse, Inbox(str(inbox)))
    fail_before_commit(job)
    deliver(
        ATTENDANCE,
        mark("A", "S-2", ingested_at="2030-01-01"),
        mark("B", "S-1", "2015-01-01"),
    )
    job.catch_up()
    bronze_df = warehouse.read(ATTENDANCE.bronze)
    assert collect_rows_as_text(bronze_df, "attendance_id", "student_id") == [
        "A S-1",
        "B S-1",
    ]
    assert warehouse.read(ATTENDANCE.refused_records).count() == 2


@pytest.mark.parametrize("batches", [1, 5])
def test_ingestion_result_is_independent_of_batch_count(spark, awkward_data, batches):
    bronze_df = stream_attendance_ingest(spark, awkward_data, batches=batches)
    assert_matches_sql(bronze_df, render_definition("bronze_attendance"), awkward_data)


def test_interrupted_or_repeated_replay_counts_each_record_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_publish = Warehouse.publish

    def publish_once_then_fail(warehouse, transaction):
        if transaction.base.version:
            raise InjectedFailure("after the first delivery")
        original_publish(warehouse, transaction)

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Warehouse, "publish", publish_once_then_fail)
        stream_attendance_quality(spark, awkward_data, str(tmp_path))
    for _ in range(2):
        hourly_df = stream_attendance_quality(spark, awkward_data, str(tmp_path))
        assert_matches_sql(
            hourly_df, render_definition("stream_attendance_quality"), awkward_data
        )


def test_backlog_runs_in_multiple_batches_and_deduplicates_across_the_load(
    warehouse, inbox
):
    load_dir = inbox / ATTENDANCE.history_table / "monday"
    for hour in (7, 9, 8):
        record = mark("A", f"S-{hour}", created_at=f"2025-01-10T{hour:02}:00:00")
        write_loads(
            load_dir / f"{hour}.parquet", ATTENDANCE, [record, mark(None, "S-1")]
        )
    ingestion.attendance_to_bronze(
        warehouse, Inbox(str(inbox), batch_bytes=1)
    ).catch_up()

    assert list(warehouse.snapshot().batches.values()) == [2]
    assert collect_rows_as_text(warehouse.read(ATTENDANCE.bronze), "student_id") == [
        "S-9"
    ]
    assert warehouse.read(ATTENDANCE.refused_records).count() == 3


def test_single_student_batch_rewrites_one_file_per_table(warehouse, inbox, deliver):
    def ingest_and_get_file_stats(student_ids, day):
        deliver(
            STUDENTS,
            *(student(sid, student_name=day, ingested_at=day) for sid in student_ids),
        )
        deliver(ATTENDANCE, *(mark(sid + day, sid, day) for sid in student_ids))
        for build_job in (ingestion.roster_to_silver, absence_alerts):
            build_job(warehouse, Inbox(str(inbox))).catch_up()
        table_dfs = map(warehouse.read, (STUDENTS.bronze, DIM_STUDENTS, ABSENCE_ALERTS))
        return [(set(df.inputFiles()), df.count()) for df in table_dfs]

    before = ingest_and_get_file_stats(
        [f"S-{number}" for number in range(80)], "2025-01-10"
    )
    for (old_files, _), (new_files, row_count) in zip(
        before, ingest_and_get_file_stats(["S-1"], "2025-01-13")
    ):
        assert (len(old_files - new_files), len(old_files & new_files), row_count) == (
            1,
            7,
            80,
        )


def test_live_ingestion_continues_after_history_replay(
    spark, warehouse, inbox, deliver, tmp_path
):
    history_dir = write_source_tables(
        tmp_path / "history", attendance_feed=[mark("A", "S-1")]
    )
    stream_attendance_ingest(spark, history_dir, str(warehouse.root), batches=1)
    deliver(ATTENDANCE, mark("A", "S-2"), mark("B", "S-2"))
    ingestion.attendance_to_bronze(warehouse, Inbox(str(inbox))).catch_up()
    bronze_df = warehouse.read(ATTENDANCE.bronze)
    assert collect_rows_as_text(bronze_df, "attendance_id", "student_id") == [
        "A S-1",
        "B S-2",
    ]


def test_roster_ingestion_handles_out_of_order_records(
    warehouse, inbox, deliver, awkward_data
):
    records = pq.read_table(f"{awkward_data}/student_feed.parquet").to_pylist()
    random.Random(2).shuffle(records)
    for start in range(3):
        deliver(STUDENTS, *records[start::3])
        ingestion.roster_to_silver(warehouse, Inbox(str(inbox))).catch_up()
    students_df = warehouse.read(DIM_STUDENTS).drop(DIM_STUDENTS.stamp)
    assert_matches_sql(students_df, render_definition("dim_students"), awkward_data)


def test_json_ingestion_loads_valid_files_and_rejects_malformed_files(school, inbox):
    job = ingestion.documents_to_silver(school, Inbox(str(inbox)))
    assessments = [
        result("ASM-1", "S-0001", 1),
        result("NEW", "S-0003", 50),
        result("X", "S-9", 50),
    ]
    write_landing_files(inbox, assessments_a=assessments)
    # Intentionally truncated JSON.
    (inbox / "assessments_b.json").write_text('{"data": [')
    (inbox / "assessments_c.json").touch()
    fail_before_commit(job)
    job.catch_up()

    fact_rows = collect_rows_as_text(
        school.read(FACT_ASSESSMENTS), "assessment_id", "class_id", "score"
    )
    assert fact_rows == ["ASM-1 CLASS-01 85", "ASM-2 CLASS-01 90", "NEW CLASS-02 50"]
    assert (
        collect_rows_as_text(school.read(ASSESSMENTS.refused_files), "problem")
        == ["not_json"] * 2
    )


def test_later_present_record_overrides_absence_in_class_days(school, inbox, deliver):
    job = ingestion.facts_to_class_days(school, Inbox(str(inbox)))
    deliver(ATTENDANCE, mark("NEW", "S-0003"), mark("ATT-1", "S-0001", "2025-01-13"))
    deliver(ASSESSMENTS, result("OLD", "S-0003", 61, day="2015-06-01"))
    fail_before_commit(job)
    job.catch_up()
    assert collect_rows_as_text(school.read(CLASS_DAYS), *CLASS_DAYS.columns) == [
        "CLASS-01 2025-01-10 2 2 2 0 1.00 2 2 87.50",
        "CLASS-02 2015-06-01 1 0 0 0 0.00 1 1 61.00",
        "CLASS-02 2025-01-10 1 1 1 0 1.00 0 0 0.00",
    ]


def test_late_arriving_attendance_raises_and_clears_alert(
    warehouse, inbox, deliver, tmp_path
):
    def enrol_student(student_id):
        roster_dir = write_source_tables(
            tmp_path / student_id, student_feed=[student(student_id)]
        )
        backfill(warehouse, roster_dir, [STUDENTS])

    def ingest_and_get_alerts(*records):
        deliver(ATTENDANCE, *records)
        absence_alerts(warehouse, Inbox(str(inbox))).catch_up()
        columns = ("student_id", "current_streak", "streak_start", "alert")
        return collect_rows_as_text(warehouse.read(ABSENCE_ALERTS), *columns)

    enrol_student("S-1")
    absences = [mark(day, "S-1", day, "ABSENT") for day in ("2025-01-31", "2025-02-03")]
    assert ingest_and_get_alerts(*absences, mark("early", "S-2", status="ABSENT")) == [
        "S-1 2 2025-01-31 False"
    ]
    assert ingest_and_get_alerts(mark("late", "S-1", "2025-01-30", "ABSENT")) == [
        "S-1 3 2025-01-30 True"
    ]
    enrol_student("S-2")
    assert ingest_and_get_alerts(mark("correction", "S-1", "2025-01-31")) == [
        "S-1 1 2025-02-03 False",
        "S-2 1 2025-01-10 False",
    ]


def test_hourly_counts_survive_restart_and_include_late_data(warehouse, inbox, deliver):
    job = hourly_quality(warehouse, Inbox(str(inbox)), late_after_hours=22)
    deliver(ATTENDANCE, mark("A", "S-1"), mark("B", "S-1", created_at=None))
    fail_before_commit(job)
    deliver(ATTENDANCE, mark(None, "S-1", status="late", ingested_at="2030-01-01"))
    job.catch_up()
    hourly_rows = collect_rows_as_text(
        warehouse.read(HOURLY_QUALITY), *HOURLY_QUALITY.columns
    )
    assert hourly_rows == ["2025-01-10 08:00:00 2 1 1 1"]


def test_finding_updates_when_attendance_arrives_after_assessment(
    school, inbox, deliver
):
    def ingest_and_get_findings(feed, record):
        deliver(feed, record)
        unattended_results(school, Inbox(str(inbox))).catch_up()
        return collect_rows_as_text(
            school.read(UNATTENDED_RESULTS), "assessment_id", "marks", "finding"
        )

    day = "2025-02-03"
    assert ingest_and_get_findings(ASSESSMENTS, result("R", "S-0001", 70, day)) == [
        "R 0 unmarked"
    ]
    assert ingest_and_get_findings(ATTENDANCE, mark("A", "S-0001", day, "ABSENT")) == [
        "R 1 absent"
    ]
    assert ingest_and_get_findings(ATTENDANCE, mark("B", "S-0001", day)) == []
