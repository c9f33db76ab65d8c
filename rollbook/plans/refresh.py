"""Incrementally refresh the silver and gold rows affected by new facts and roster changes.

Each derived table has a bookmark: the version in which it was last up to date. New facts are read
from the parts appended to bronze since then, and roster changes are found by diffing the two
versions of the student dimension. A table is fully rebuilt if it has no bookmark, or after a
rollback, an erasure or an id merge. Silver is also fully rebuilt if another job has written to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from rollbook.layers import gold
from rollbook.layers.silver import (
    FACT_SPECS,
    ATTENDANCE_SPEC,
    ASSESSMENT_SPEC,
    FactSpec,
)
from rollbook.operators.frames import union_all
from rollbook.operators.skew import salted_join, will_be_broadcast
from rollbook.plans import transform
from rollbook.schemas import (
    CLASS_DAYS,
    DIM_STUDENTS,
    ERASED_KEYS,
    GOLD_TABLES,
    MERGED_IDS,
    STUDENT_SUMMARY,
    STUDENTS,
    Table,
)
from rollbook.session import run_in_parallel
from rollbook.storage.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    collect_distinct_months,
    section_of,
)


class Changes:
    """Changes to bronze and the student dimension since an earlier version."""

    def __init__(self, transaction: Transaction, then: Snapshot):
        self._now = transaction
        self._then = then

    @classmethod
    def since(cls, transaction: Transaction, bookmark: str) -> Changes | None:
        """Return the changes a bookmarked table has not processed, or None if it needs a rebuild."""
        last_build = transaction.at_bookmark(bookmark)
        baseline = last_build and last_build.at_bookmark(transform.SILVER_BOOKMARK)
        if not baseline or transaction.changed_since(baseline, ERASED_KEYS, MERGED_IDS):
            return None
        if all(
            transaction.only_grew_since(baseline, fact.feed.bronze)
            for fact in FACT_SPECS
        ):
            return cls(transaction, baseline)
        return None

    @property
    def roster_was_loaded(self) -> bool:
        return self._now.changed_since(self._then, STUDENTS.bronze)

    @property
    def silver_was_written(self) -> bool:
        return self._now.changed_since(self._then, *transform.SILVER_OUTPUTS)

    def affect(self, fact: FactSpec) -> bool:
        """Return whether a fact table may be stale."""
        bronze = fact.feed.bronze
        has_rows = bool(self._now.parts(bronze))
        return self._now.changed_since(self._then, bronze) or (
            has_rows and self.roster_was_loaded
        )

    def arrivals(self, fact: FactSpec) -> DataFrame:
        """Return the rows appended to a bronze fact table, with merged ids remapped."""
        appended = self._now.written_since(self._then, fact.feed.bronze)
        return transform.remap_merged_ids(self._now, appended)

    def reloaded_shares(self) -> set[int] | None:
        """Return the student buckets rewritten by roster loads, or None if they are unknown."""
        changed_parts = {*self._now.parts(STUDENTS.bronze)} ^ {
            *self._then.parts(STUDENTS.bronze)
        }
        is_partitioned = all(
            "=" in part for part in [*changed_parts, *self._now.parts(DIM_STUDENTS)]
        )
        return set(map(section_of, changed_parts)) if is_partitioned else None

    @cached_property
    def moves(self) -> DataFrame:
        """Students who changed class or are new: `student_id`, `old_class_id`, `new_class_id`.

        The result is staged so that Spark knows it is small when planning joins with the facts.
        """
        new = self._now.read(DIM_STUDENTS).selectExpr(
            "student_id", "class_id AS new_class_id"
        )
        old = self._then.read(DIM_STUDENTS).selectExpr(
            "student_id", "class_id AS old_class_id"
        )
        joined = new.join(old, "student_id", "left")
        return self._now.stage(
            joined.filter("old_class_id IS DISTINCT FROM new_class_id")
        )

    def resized_classes(self) -> DataFrame:
        """Return the classes whose active student count has changed."""
        new_sizes, old_sizes = (
            gold.compute_class_sizes(snapshot.read(DIM_STUDENTS))
            for snapshot in (self._now, self._then)
        )
        return new_sizes.subtract(old_sizes).select("class_id")

    def touched_days(self) -> DataFrame:
        """Return `student_id`, `class_id` and `date` for each fact that is new or changed class.

        A fact that changed class is listed under both classes. Silver must be up to date.
        """
        students = self._now.read(DIM_STUDENTS)
        affected_dfs = []
        for fact in FACT_SPECS:
            date_expr = f"{fact.date_column} AS date"
            if self._now.only_grew_since(self._then, fact.table):
                added = self._now.written_since(self._then, fact.table)
            else:
                added = fact.accepted(self.arrivals(fact), students)
            affected_dfs.append(added.selectExpr("student_id", "class_id", date_expr))
            if self.roster_was_loaded:
                class_expr = "explode(array_compact(array(old_class_id, new_class_id))) AS class_id"
                reassigned = salted_join(
                    self._now.read(fact.table), self.moves, ["student_id"]
                )
                affected_dfs.append(
                    reassigned.selectExpr("student_id", class_expr, date_expr)
                )
        return union_all(affected_dfs)

    def touched_students(self) -> DataFrame:
        """Return the `student_id` of students who have new facts, are new or have changed class."""
        new_fact_ids = union_all(
            fact.cleaned(self.arrivals(fact)).select("student_id")
            for fact in FACT_SPECS
        )
        known_ids = new_fact_ids.distinct().join(
            self._now.read(DIM_STUDENTS), "student_id", "left_semi"
        )
        return (
            known_ids.union(self.moves.select("student_id"))
            if self.roster_was_loaded
            else known_ids
        )

    def touched_dates(self) -> DataFrame:
        """Return each distinct `date` with new or reassigned facts. Silver must be up to date."""
        affected_dfs = []
        for fact in FACT_SPECS:
            fact_dfs = [fact.cleaned(self.arrivals(fact))]
            if self.roster_was_loaded:
                existing = self._now.read(fact.table)
                fact_dfs.append(
                    salted_join(existing, self.moves, ["student_id"], "left_semi")
                )
            affected_dfs += [
                df.selectExpr(f"{fact.date_column} AS date") for df in fact_dfs
            ]
        return union_all(affected_dfs).distinct()


def refresh(warehouse: Warehouse, gold_tables: Iterable[Table] = GOLD_TABLES) -> None:
    """Update silver and the given gold tables atomically."""
    updaters = {CLASS_DAYS: update_class_days, STUDENT_SUMMARY: update_student_summary}
    with warehouse.transaction() as transaction:
        update_silver(transaction)
        jobs = [partial(updaters[table], transaction) for table in gold_tables]
        run_in_parallel(warehouse.spark, jobs)


def update_silver(transaction: Transaction) -> None:
    """Append new facts, apply class changes, and reprocess quarantined facts for new students."""
    changes = Changes.since(transaction, transform.SILVER_BOOKMARK)
    if changes is None or changes.silver_was_written:
        transform.build_silver(transaction)
        return
    if changes.roster_was_loaded:
        buckets = changes.reloaded_shares()
        students = transform.build_student_dimension(
            transaction, transaction.parts(STUDENTS.bronze, buckets)
        )
        replaced_parts = transaction.parts(DIM_STUDENTS, buckets)
        transform.write_and_validate(
            transaction, DIM_STUDENTS, students, replaced_parts
        )
    facts = [fact for fact in FACT_SPECS if changes.affect(fact)]
    moves = changes.moves if facts and changes.roster_was_loaded else None
    jobs = [
        partial(_update_facts, transaction, fact, changes.arrivals(fact), moves)
        for fact in facts
    ]
    run_in_parallel(transaction.spark, jobs)
    transaction.set_bookmark(transform.SILVER_BOOKMARK)


def update_class_days(transaction: Transaction) -> None:
    """Insert, update or delete the affected rows of the gold class-day table.

    Only month partitions containing affected rows are read and rewritten. Unaffected rows in those
    partitions keep their `_created_at`. Silver must be up to date.
    """
    changes = Changes.since(transaction, transform.CLASS_DAYS_BOOKMARK)
    if changes is None:
        transform.build_class_days(transaction)
        return
    transaction.set_bookmark(transform.CLASS_DAYS_BOOKMARK)

    key_columns = list(CLASS_DAYS.key)
    affected = changes.touched_days().select(key_columns)
    if changes.roster_was_loaded:
        resized = transaction.read(CLASS_DAYS).join(
            changes.resized_classes(), "class_id"
        )
        affected = affected.unionByName(resized.select(key_columns))
    affected = transaction.stage(_pack_class_days_by_month(affected))
    months = collect_distinct_months(affected, "month_start")
    if not months:
        return

    def read_affected_facts(fact: FactSpec) -> DataFrame:
        flagged = _flag_affected_rows(
            transaction.read_months(fact.table, months), fact.date_column, affected
        )
        return flagged.filter("is_affected").drop("class_id", "is_affected")

    students = transaction.read(DIM_STUDENTS)
    recomputed = gold.class_daily_performance(
        students, *map(read_affected_facts, (ATTENDANCE_SPEC, ASSESSMENT_SPEC))
    )
    parts = transaction.parts(CLASS_DAYS, months)
    existing = _flag_affected_rows(
        transaction.read(CLASS_DAYS, parts), "date", affected
    )
    unaffected = existing.filter("NOT is_affected").drop("is_affected")
    transform.write_and_validate(
        transaction, CLASS_DAYS, union_all([unaffected, recomputed]), parts
    )


def update_student_summary(transaction: Transaction) -> None:
    """Recompute summaries for students with new facts or attributes. Silver must be up to date."""
    changes = Changes.since(transaction, transform.SUMMARY_BOOKMARK)
    if changes is None:
        transform.build_student_summary(transaction)
        return
    transaction.set_bookmark(transform.SUMMARY_BOOKMARK)

    existing = transaction.read(STUDENT_SUMMARY)
    compare_columns = ["student_id", "class_id", "student_name"]
    students = transaction.read(DIM_STUDENTS)
    changed_ids = students.join(existing, compare_columns, "left_anti").select(
        "student_id"
    )
    affected = transaction.stage(
        changes.touched_students().union(changed_ids).distinct()
    )
    if affected.isEmpty():
        return

    fact_dfs = [
        transaction.read(fact.table) for fact in (ATTENDANCE_SPEC, ASSESSMENT_SPEC)
    ]
    # Without a broadcast, aggregating all facts and then filtering is cheaper than shuffling them.
    if will_be_broadcast(affected):
        fact_dfs = [df.join(affected, "student_id", "left_semi") for df in fact_dfs]
    inputs = [students.join(affected, "student_id", "left_semi"), *fact_dfs]
    parts = transaction.parts_of_students(STUDENT_SUMMARY, affected)
    unaffected = transaction.read(STUDENT_SUMMARY, parts).join(
        affected, "student_id", "left_anti"
    )
    summary = union_all([unaffected, gold.student_performance_summary(*inputs)])
    transform.write_and_validate(transaction, STUDENT_SUMMARY, summary, parts)


def _pack_class_days_by_month(class_days: DataFrame) -> DataFrame:
    """Aggregate dates into a `days` bitmask per `class_id` and `month_start`. Bit 0 is day 1."""
    return class_days.groupBy(
        "class_id", expr("trunc(date, 'month') AS month_start")
    ).agg(expr("bit_or(shiftleft(1, day(date) - 1)) AS days"))


def _flag_affected_rows(
    df: DataFrame, date_column: str, day_masks: DataFrame
) -> DataFrame:
    """Add `is_affected`, true when the row's day is set in the bitmask for its class and month."""
    with_month = df.withColumn("month_start", trunc(date_column, "month"))
    return salted_join(
        with_month, day_masks, ["class_id", "month_start"], "left"
    ).selectExpr(
        *df.columns, f"getbit(days, day({date_column}) - 1) <=> 1 AS is_affected"
    )


def _update_facts(
    transaction: Transaction,
    fact: FactSpec,
    arrivals: DataFrame,
    moves: DataFrame | None,
) -> None:
    """Append new facts. After a roster load, also retry quarantined rows and reassign classes."""
    students = transaction.read(DIM_STUDENTS)
    retried_parts = [] if moves is None else transaction.parts(fact.quarantine)
    candidates = arrivals.unionByName(
        transaction.read(fact.quarantine, retried_parts).drop("reason")
    )
    if moves is not None:
        to_reassign = salted_join(
            transaction.read(fact.table), moves, ["student_id"], "left_semi"
        )
        if parts := transaction.parts(
            fact.table, collect_distinct_months(to_reassign, fact.date_column)
        ):
            existing = transaction.read(fact.table, parts)
            transaction.rewrite(
                fact.table, _reassign_fact_classes(existing, moves), parts
            )
    validated = fact.judged(candidates, students)
    transaction.replace_judged(fact.table, fact.quarantine, validated, retried_parts)


def _reassign_fact_classes(facts: DataFrame, moves: DataFrame) -> DataFrame:
    """Assign facts to their student's new class, clearing `_processed_at` only on updated rows."""
    return salted_join(facts, moves, ["student_id"], "left").selectExpr(
        "* EXCEPT (class_id, _processed_at)",
        "coalesce(new_class_id, class_id) AS class_id",
        "IF(new_class_id IS NULL, _processed_at, NULL) AS _processed_at",
    )
