"""Erase students from every layer and prevent later loads from reingesting them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from rollbook.layers import gold
from rollbook.layers.access import StoredLayers
from rollbook.layers.silver import FACT_SPECS
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.skew import salted_join
from rollbook.plans import transform
from rollbook.plans.maintenance import find_unreferenced_folders
from rollbook.plans.refresh import refresh
from rollbook.reports.overview import TABLES_BY_NAME
from rollbook.schemas import CLASS_DAYS, CORE_TABLES, ERASED_KEYS, FEEDS, Feed, Table
from rollbook.session import run_in_parallel
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse
from rollbook.streaming.absence_alerts import ABSENCE_ALERTS
from rollbook.streaming.unattended_results import UNATTENDED_RESULTS

log = logging.getLogger(__name__)

_TABLES_WITH_STUDENT_ID = (
    *(table for table in CORE_TABLES if "student_id" in table.columns),
    *(feed.refused_records for feed in FEEDS),
    *(table for fact in FACT_SPECS for table in (fact.quarantine, fact.feed.repeats)),
    ABSENCE_ALERTS,
    UNATTENDED_RESULTS,
)
_AUDIT_COLUMNS = {
    "table_name": "string",
    **dict.fromkeys(
        ("rows_before", "rows_deleted", "rows_changed", "rows_after"), "bigint"
    ),
}


@dataclass(frozen=True)
class ErasureReport:
    """Summary of an erasure run.

    Attributes:
        account: Audit row counts (before, deleted, changed, after) for each of the eight tables.
        old_copies: Unreferenced folders from earlier runs that may still contain erased rows.
            The library only deletes what the current run wrote, so the warehouse owner must
            delete these to complete the erasure.
    """

    account: DataFrame
    old_copies: list[str]


def erase_students(warehouse: Warehouse, students: DataFrame) -> ErasureReport:
    """Atomically delete all rows for each `student_id` and recompute the affected class-days.

    Only the keys are retained, as tombstones, so later or replayed loads cannot reinsert them.
    Files quarantined in full are not searched. Must not run concurrently with other writers.
    """
    refresh(warehouse)
    with warehouse.transaction() as transaction:
        ids = transaction.stage(students.select("student_id").dropna().distinct())
        keys = union_all(
            _get_keys_to_erase(transaction.base, feed, ids) for feed in FEEDS
        )
        keys = keys.join(transaction.read(ERASED_KEYS), keys.columns, "left_anti")
        jobs = [
            partial(_recompute_class_days, transaction, ids),
            partial(transaction.append, ERASED_KEYS, keys),
            *(
                partial(_delete_rows, transaction, table, ids)
                for table in _TABLES_WITH_STUDENT_ID
            ),
        ]
        changed_days = run_in_parallel(warehouse.spark, jobs)[0]
        for bookmark in (
            transform.SILVER_BOOKMARK,
            transform.CLASS_DAYS_BOOKMARK,
            transform.SUMMARY_BOOKMARK,
        ):
            transaction.set_bookmark(bookmark)

    def build_audit_row(name: str, table: Table) -> tuple:
        before = transaction.base.row_count(table)
        after = transaction.row_count(table)
        return (
            name,
            before,
            before - after,
            changed_days if table is CLASS_DAYS else 0,
            after,
        )

    jobs = [partial(build_audit_row, *item) for item in TABLES_BY_NAME.items()]
    audit_df = create_literal_df(
        warehouse.spark, run_in_parallel(warehouse.spark, jobs), _AUDIT_COLUMNS
    )
    # After new erasures, every job restarts from scratch instead of resuming from its bookmark.
    is_rerun = not transaction.changed_since(transaction.base, ERASED_KEYS)
    stale_folders = warehouse.remove_own(
        find_unreferenced_folders(warehouse, keep_bookmarked=is_rerun)
    )
    if stale_folders:
        log.warning(
            "%d folders of earlier runs may still hold erased rows", len(stale_folders)
        )
    return ErasureReport(audit_df, stale_folders)


def _get_keys_to_erase(snapshot: Snapshot, feed: Feed, ids: DataFrame) -> DataFrame:
    if not feed.is_full_load:
        ids = salted_join(snapshot.read(feed.bronze), ids, ["student_id"], "left_semi")
    return ids.selectExpr(f"'{feed.name}' AS feed", f"{feed.key} AS record_key")


def _delete_rows(transaction: Transaction, table: Table, ids: DataFrame) -> None:
    if not transaction.parts(table):
        return
    df = transaction.read(table)
    if not df.select("student_id").distinct().join(ids, "student_id").isEmpty():
        transaction.rewrite(table, salted_join(df, ids, ["student_id"], "left_anti"))


def _recompute_class_days(transaction: Transaction, ids: DataFrame) -> int:
    """Recompute the erased students' classes and count the class-days updated but not deleted."""
    silver = StoredLayers(transaction.base)
    affected_classes = (
        silver.students.join(ids, "student_id").select("class_id").distinct()
    )
    if (affected_classes := transaction.stage(affected_classes)).isEmpty():
        return 0
    class_students = salted_join(
        silver.students, affected_classes, ["class_id"], "left_semi"
    )
    remaining_students = class_students.join(ids, "student_id", "left_anti")
    recomputed_df = gold.class_daily_performance(
        remaining_students, silver.marks, silver.results
    )

    existing_df = transaction.read(CLASS_DAYS)
    # Class-days with unchanged metrics match their existing row and keep its timestamp.
    restated_df = transaction.stage(
        recomputed_df.join(existing_df, list(CLASS_DAYS.columns), "left")
    )
    unaffected_df = existing_df.join(affected_classes, "class_id", "left_anti")
    transform.write_and_validate(
        transaction, CLASS_DAYS, union_all([unaffected_df, restated_df])
    )
    return restated_df.filter(isnull(CLASS_DAYS.stamp)).count()
