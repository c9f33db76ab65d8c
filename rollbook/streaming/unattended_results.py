"""Find assessment results for students who were not marked present on the assessment date.

Either record may arrive first, with unbounded delay, and a late attendance record must retract a
finding. A stream-stream join supports neither without a watermark, so the dates affected by each
batch are recomputed from the stored silver tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, trunc

from rollbook.layers.silver import ATTENDANCE_SPEC, ASSESSMENT_SPEC
from rollbook.layers.student_days import pack_student_months
from rollbook.operators.frames import union_all
from rollbook.operators.skew import lookup_join
from rollbook.plans.refresh import Changes, update_silver
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, Table
from rollbook.storage.warehouse import Transaction, Warehouse, collect_distinct_months
from rollbook.streaming.ingestion import build_ingestion_job
from rollbook.streaming.runner import Inbox, StreamJob

UNATTENDED_RESULTS = Table(
    "monitoring",
    "unattended_results",
    {
        "assessment_id": "string",
        "student_id": "string",
        "class_id": "string",
        "assessment_date": "date",
        "marks": "bigint",
        "finding": "string",
    },
    key=("assessment_id",),
    stamp="_updated_at",
    month_column="assessment_date",
)

_STUDENT_DAY_KEY = ["student_id", "assessment_date"]


def unattended_results(warehouse: Warehouse, inbox: Inbox) -> StreamJob:
    """Build a job that ingests attendance and assessment records and updates the findings."""
    steps = [update_silver, update_findings]
    return build_ingestion_job(
        warehouse, "unattended_results", inbox, [ATTENDANCE, ASSESSMENTS], steps
    )


def find_unattended(attendance_df: DataFrame, assessments_df: DataFrame) -> DataFrame:
    """Return the assessment results of students who were not marked present that day.

    The finding is 'absent' if the student has any attendance record that day, otherwise 'unmarked'.
    Present records, the majority, are only needed as monthly bitmaps. The others are counted.
    """
    presence_bitmaps_df = pack_student_months(attendance_df.filter("is_present")).drop(
        "marked"
    )
    absences_df = attendance_df.filter("is_present IS NOT TRUE")
    absence_counts_df = absences_df.groupBy(
        "student_id", expr("attendance_date AS assessment_date")
    ).agg(expr("count(*) AS marks"))
    assessments_df = assessments_df.withColumn(
        "month_start", trunc("assessment_date", "month")
    )
    unattended_df = lookup_join(
        assessments_df, presence_bitmaps_df, ["student_id", "month_start"], "left"
    ).filter("present IS NULL OR getbit(present, day(assessment_date) - 1) = 0")
    return lookup_join(
        unattended_df, absence_counts_df, _STUDENT_DAY_KEY, "left"
    ).selectExpr(
        "assessment_id",
        "student_id",
        "class_id",
        "assessment_date",
        "coalesce(marks, 0) AS marks",
        "IF(marks IS NULL, 'unmarked', 'absent') AS finding",
    )


def update_findings(transaction: Transaction) -> None:
    """Recompute the findings for dates that have changed. Silver must be up to date."""
    changes = Changes.since(transaction, UNATTENDED_RESULTS.full_name)
    transaction.set_bookmark(UNATTENDED_RESULTS.full_name)
    if changes is None:
        findings_df = find_unattended(
            transaction.read(ATTENDANCE_SPEC.table),
            transaction.read(ASSESSMENT_SPEC.table),
        )
        transaction.replace(UNATTENDED_RESULTS, findings_df)
        return

    changed_dates_df = transaction.stage(changes.touched_dates())
    months = collect_distinct_months(changed_dates_df, "date")
    if not months:
        return

    def filter_by_changed_dates(table: Table, how: str = "left_semi") -> DataFrame:
        # Safe to broadcast: the size is bounded by the number of calendar dates.
        dates_df = broadcast(changed_dates_df.toDF(table.month_column))
        return transaction.read_months(table, months).join(
            dates_df, table.month_column, how
        )

    recomputed_df = find_unattended(
        filter_by_changed_dates(ATTENDANCE_SPEC.table),
        filter_by_changed_dates(ASSESSMENT_SPEC.table),
    )
    # Join to the existing rows so that unchanged findings keep their `_updated_at` timestamp.
    existing_df = filter_by_changed_dates(UNATTENDED_RESULTS)
    recomputed_df = recomputed_df.join(
        existing_df, list(UNATTENDED_RESULTS.columns), "left"
    )
    findings_df = union_all(
        [filter_by_changed_dates(UNATTENDED_RESULTS, "left_anti"), recomputed_df]
    )
    transaction.replace(
        UNATTENDED_RESULTS, findings_df, transaction.parts(UNATTENDED_RESULTS, months)
    )
