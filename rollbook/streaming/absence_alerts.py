"""Track each student's current absence streak as attendance records arrive.

The state of a student is their latest present day and the absent days after it. A present day
never changes back to absent, so days up to the latest present one can be dropped permanently, and
the state size is bounded by the length of the streak.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.layers.silver import ATTENDANCE_SPEC
from rollbook.layers.student_days import pack_student_months, unpack_days
from rollbook.operators.frames import union_all
from rollbook.operators.keyed import upsert
from rollbook.operators.skew import salted_join
from rollbook.schemas import ATTENDANCE, ERASED_KEYS, STUDENTS, Table
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse
from rollbook.streaming.ingestion import build_ingestion_job
from rollbook.streaming.runner import Inbox, StreamJob

STATE_COLUMNS = {"last_present": "date", "absent_dates": "array<date>"}

ABSENCE_ALERTS = Table(
    "monitoring",
    "absence_alerts",
    {
        "student_id": "string",
        "last_date": "date",
        "current_streak": "int",
        "streak_start": "date",
        "alert": "boolean",
        **STATE_COLUMNS,
    },
    key=("student_id",),
    stamp="_updated_at",
    by_student=True,
)


def absence_alerts(warehouse: Warehouse, inbox: Inbox, min_days: int = 3) -> StreamJob:
    """Ingest attendance records, and flag students absent on all their latest `min_days` days."""
    update_step = partial(update_alerts, min_days=min_days)
    return build_ingestion_job(
        warehouse, "absence_alerts", inbox, [ATTENDANCE], then=[update_step]
    )


def update_alerts(transaction: Transaction, min_days: int) -> None:
    """Merge unprocessed attendance records into each student's absence state."""
    previous = transaction.at_bookmark(ABSENCE_ALERTS.full_name)
    is_append_only = previous is not None and transaction.only_grew_since(
        previous, ATTENDANCE.bronze
    )
    if not is_append_only or transaction.changed_since(previous, ERASED_KEYS):
        previous = transaction.warehouse.snapshot(version=0)
    state_df = previous.read(ABSENCE_ALERTS)

    # One shuffle of the packed months is reused by the roster join, aggregation and state join.
    months_df = pack_student_months(
        ATTENDANCE_SPEC.cleaned(_get_unprocessed_marks(transaction, previous))
    )
    roster_df = transaction.read(STUDENTS.bronze).select("student_id")
    months_df = months_df.repartition("student_id").join(
        roster_df.hint("shuffle_hash"), "student_id"
    )
    updates_df = transaction.stage(
        _update_absence_state(state_df.hint("merge"), unpack_days(months_df), min_days)
    )
    parts = (
        transaction.parts_of_students(ABSENCE_ALERTS, updates_df)
        if previous.version
        else None
    )
    new_state_df = upsert(
        previous.read(ABSENCE_ALERTS, parts), updates_df, ABSENCE_ALERTS.key
    )
    transaction.replace(ABSENCE_ALERTS, new_state_df, parts)
    transaction.set_bookmark(ABSENCE_ALERTS.full_name)


def _get_unprocessed_marks(current: Snapshot, previous: Snapshot) -> DataFrame:
    """Return new attendance records, plus previously unmatched ones if the roster has changed."""
    new_records_df = current.written_since(previous, ATTENDANCE.bronze)
    if not current.changed_since(previous, STUDENTS.bronze):
        return new_records_df
    attendance_df = previous.read(ATTENDANCE.bronze)
    roster_df = previous.read(STUDENTS.bronze)
    return union_all(
        [
            new_records_df,
            salted_join(attendance_df, roster_df, ["student_id"], "left_anti"),
        ]
    )


def _update_absence_state(
    state_df: DataFrame, days_df: DataFrame, min_days: int
) -> DataFrame:
    """Return updated state for students with new days. Array sizes are bounded by the date range."""
    new_attendance_df = days_df.groupBy("student_id").agg(
        expr("max(IF(is_present, date, NULL)) AS new_present"),
        expr("collect_list(IF(is_present, NULL, date)) AS new_absences"),
    )
    merged_df = new_attendance_df.join(state_df, "student_id", "left").selectExpr(
        "student_id",
        "greatest(last_present, new_present) AS last_present",
        "array_sort(array_union(new_absences, coalesce(absent_dates, array()))) AS absences",
    )
    streak_dates_expr = (
        "filter(absences, day -> last_present IS NULL OR day > last_present)"
    )
    return merged_df.withColumn("absent_dates", expr(streak_dates_expr)).selectExpr(
        "student_id",
        "greatest(last_present, array_max(absent_dates)) AS last_date",
        "size(absent_dates) AS current_streak",
        "array_min(absent_dates) AS streak_start",
        f"size(absent_dates) >= {int(min_days)} AS alert",
        *STATE_COLUMNS,
    )
