"""Rebuild silver and gold, using write-audit-publish for each layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rollbook.layers import gold
from rollbook.layers.access import StoredLayers
from rollbook.layers.silver import FACT_SPECS, ASSESSMENT_SPEC, FactSpec, dim_students
from rollbook.operators.skew import salted_join
from rollbook.quality.gates import (
    TableCheck,
    require_known_students,
    require_rows,
    require_sound,
)
from rollbook.schemas import (
    BRONZE_TABLES,
    CLASS_DAYS,
    DIM_STUDENTS,
    MERGED_IDS,
    SILVER_TABLES,
    STUDENT_SUMMARY,
    STUDENTS,
    Table,
)
from rollbook.session import run_in_parallel
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Each bookmark records the last version in which its target was up to date with the upstream layer.
SILVER_BOOKMARK = "silver"
CLASS_DAYS_BOOKMARK = CLASS_DAYS.full_name
SUMMARY_BOOKMARK = STUDENT_SUMMARY.full_name

SILVER_OUTPUTS = (*SILVER_TABLES, *(fact.quarantine for fact in FACT_SPECS))


def transform(
    warehouse: Warehouse, allow_empty: bool = False, resume: bool = False
) -> list[TableCheck]:
    """Build and validate silver from the stored bronze tables, then gold from silver.

    A layer that fails validation is not published, and its tables keep their previous contents.
    With `resume`, silver is only validated if an earlier attempt built it but stopped before gold.

    Raises:
        QualityError: for a null or duplicate key, a null in a required column, a fact referencing
            an unknown student or, unless `allow_empty`, an empty table.
    """
    reuse_silver = resume and _stopped_before_gold(warehouse.snapshot())
    checks = []
    for step in (check_silver if reuse_silver else build_silver, build_gold):
        with warehouse.transaction() as transaction:
            for check in step(transaction):
                if not allow_empty:
                    require_rows(check)
                checks.append(check)
    return checks


def get_gold_version(snapshot: Snapshot) -> int:
    """Return the build version of the older gold table, or 0 if either has never been built."""
    return min(
        snapshot.bookmarks.get(name, 0)
        for name in (CLASS_DAYS_BOOKMARK, SUMMARY_BOOKMARK)
    )


def build_silver(
    transaction: Transaction, facts: Sequence[FactSpec] = FACT_SPECS
) -> list[TableCheck]:
    """Overwrite and validate the student dimension and fact tables.

    Every bronze fact is written either to its fact table or to that table's quarantine.
    """
    students = build_student_dimension(transaction)

    def write_facts(fact: FactSpec) -> None:
        df = remap_merged_ids(transaction, transaction.read(fact.feed.bronze))
        transaction.replace_judged(
            fact.table, fact.quarantine, fact.judged(df, students)
        )

    jobs = [partial(write_facts, fact) for fact in facts]
    run_in_parallel(
        transaction.spark, [*jobs, partial(transaction.replace, DIM_STUDENTS, students)]
    )
    if set(facts) == set(FACT_SPECS):
        transaction.set_bookmark(SILVER_BOOKMARK)
    return check_silver(transaction, facts)


def check_silver(
    snapshot: Snapshot, facts: Sequence[FactSpec] = FACT_SPECS
) -> list[TableCheck]:
    """Validate the stored student dimension and fact tables, including referential integrity."""
    tables = [DIM_STUDENTS, *(fact.table for fact in facts)]
    table_dfs = {table: snapshot.read(table) for table in tables}
    checks = [partial(require_sound, df, table) for table, df in table_dfs.items()]
    for table in tables[1:]:
        checks.append(
            partial(
                require_known_students, table_dfs[table], table_dfs[DIM_STUDENTS], table
            )
        )
    if ASSESSMENT_SPEC in facts:
        checks.append(
            partial(_report_oversized_percentages, table_dfs[ASSESSMENT_SPEC.table])
        )
    return run_in_parallel(snapshot.spark, checks)[: len(tables)]


def build_student_dimension(
    snapshot: Snapshot, parts: Sequence[str] | None = None
) -> DataFrame:
    """Build the student dimension from all or selected bronze parts, excluding superseded ids."""
    students = dim_students(snapshot.read(STUDENTS.bronze, parts))
    if not snapshot.parts(MERGED_IDS):
        return students
    return students.join(snapshot.read(MERGED_IDS), "student_id", "left_anti")


def remap_merged_ids(snapshot: Snapshot, facts: DataFrame) -> DataFrame:
    """Replace each merged `student_id` in the stored bronze facts with its surviving id."""
    if not snapshot.parts(MERGED_IDS):
        return facts
    joined = salted_join(facts, snapshot.read(MERGED_IDS), ["student_id"], "left")
    return joined.withColumn(
        "student_id", coalesce("surviving_id", "student_id")
    ).select(facts.columns)


def build_gold(transaction: Transaction) -> list[TableCheck]:
    """Overwrite and validate both gold tables."""
    jobs = [
        partial(build, transaction)
        for build in (build_class_days, build_student_summary)
    ]
    return run_in_parallel(transaction.spark, jobs)


def build_class_days(transaction: Transaction) -> TableCheck:
    silver = StoredLayers(transaction)
    df = gold.class_daily_performance(silver.students, silver.marks, silver.results)
    transaction.set_bookmark(CLASS_DAYS_BOOKMARK)
    return write_and_validate(transaction, CLASS_DAYS, df)


def build_student_summary(transaction: Transaction) -> TableCheck:
    silver = StoredLayers(transaction)
    df = gold.student_performance_summary(silver.students, silver.marks, silver.results)
    transaction.set_bookmark(SUMMARY_BOOKMARK)
    return write_and_validate(transaction, STUDENT_SUMMARY, df)


def write_quarantine(
    transaction: Transaction,
    fact: FactSpec,
    bronze: DataFrame,
    unknown_ids: DataFrame,
    hot_keys: Sequence = (),
) -> None:
    """Overwrite a fact table's quarantine with the rejected bronze rows."""
    write_result = transaction.replace(
        fact.quarantine, fact.refused(bronze, unknown_ids, hot_keys)
    )
    log.info("%s: %d rows", fact.quarantine.full_name, write_result.row_count)


def write_and_validate(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    parts: Sequence[str] | None = None,
) -> TableCheck:
    """Overwrite a table or the given parts, and validate the newly written files."""
    write_result = transaction.replace(table, df, parts)
    return require_sound(transaction.read(table, write_result.parts), table)


def silver_is_current(snapshot: Snapshot) -> bool:
    """Return whether silver has been built and neither it nor bronze has changed since."""
    last_build = snapshot.at_bookmark(SILVER_BOOKMARK)
    tables = (*BRONZE_TABLES, *SILVER_OUTPUTS)
    return last_build is not None and not snapshot.changed_since(last_build, *tables)


def _stopped_before_gold(snapshot: Snapshot) -> bool:
    return (
        silver_is_current(snapshot)
        and get_gold_version(snapshot) < snapshot.bookmarks[SILVER_BOOKMARK]
    )


def _report_oversized_percentages(results: DataFrame) -> None:
    overflow_count = results.filter(
        "score_percentage IS NULL AND max_score <> 0"
    ).count()
    if overflow_count:
        log.warning(
            "%d score percentages are too large to store and were left null",
            overflow_count,
        )
