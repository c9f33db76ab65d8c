"""Merge student ids that refer to the same person. Bronze tables are not modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rollbook.layers.silver import FACT_SPECS, FactSpec, dim_students
from rollbook.operators.keyed import first_per_key, upsert
from rollbook.operators.skew import lookup_join, salted_join
from rollbook.plans import transform
from rollbook.quality.gates import QualityError, require_sound
from rollbook.quality.layer_checks import find_unknown_students
from rollbook.schemas import BRONZE_TABLES, DIM_STUDENTS, MERGED_IDS, STUDENT_SUMMARY
from rollbook.session import run_in_parallel
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse


def merge_student_ids(warehouse: Warehouse, mapping: DataFrame) -> None:
    """Merge each `student_id` into its `surviving_id`, and update silver and gold.

    The mapping is upserted into the stored mapping, which every later rebuild and refresh applies.
    Chained merges are resolved transitively. All changes are committed atomically.

    Raises:
        QualityError: if an id is null or has multiple surviving ids, or the mapping has a cycle.
    """
    with warehouse.transaction() as transaction:
        incoming = mapping.select(*MERGED_IDS.columns).filter(
            "NOT student_id <=> surviving_id"
        )
        existing = transaction.read(MERGED_IDS)
        combined = transaction.stage(
            upsert(existing, incoming.distinct(), MERGED_IDS.key)
        )
        resolved = _resolve_id_chains(
            transaction, combined, require_sound(combined, MERGED_IDS).row_count
        )
        if not (changed := resolved.subtract(existing)).isEmpty():
            transaction.replace(MERGED_IDS, resolved)
            if transform.silver_is_current(transaction.base):
                _merge_in_silver(transaction, changed.select("student_id"), existing)
            else:
                transform.build_silver(transaction)
            transform.build_gold(transaction)


def suggest_merges(snapshot: Snapshot, clusters: DataFrame) -> DataFrame:
    """Build a merge mapping for clusters of duplicate students and for misspelt roster ids.

    Each cluster's surviving id is chosen by active status, then latest ingestion, then smallest id.
    """
    students, *facts = map(snapshot.read, BRONZE_TABLES)
    members = clusters.select("student_id", "person_id").join(students, "student_id")
    priority_order = [
        expr("enrollment_status <=> 'ACTIVE'").desc(),
        desc("_ingested_at"),
    ]
    survivors = first_per_key(members, ["person_id"], [*priority_order, "student_id"])
    survivors = survivors.selectExpr("person_id", "student_id AS surviving_id")
    duplicates = lookup_join(members, survivors, ["person_id"]).select(
        *MERGED_IDS.columns
    )
    unknown_students = find_unknown_students(dim_students(students), *facts)
    return duplicates.union(
        unknown_students.select("student_id", "likely_student_id").dropna()
    )


def get_summary_with_merge_counts(snapshot: Snapshot) -> DataFrame:
    """Return the stored student summary with `merged_ids`, the count of ids merged per student."""
    merge_counts = (
        snapshot.read(MERGED_IDS).groupBy(expr("surviving_id AS student_id")).count()
    )
    return (
        snapshot.read(STUDENT_SUMMARY)
        .join(merge_counts, "student_id", "left")
        .selectExpr(*STUDENT_SUMMARY.columns, "int(coalesce(count, 0)) AS merged_ids")
    )


def _merge_in_silver(
    transaction: Transaction, changed_ids: DataFrame, previous_mapping: DataFrame
) -> None:
    """Reprocess only the facts stored under the silver ids that `changed_ids` used to map to."""
    old_ids = changed_ids.join(previous_mapping, "student_id", "left")
    old_ids = old_ids.selectExpr("coalesce(surviving_id, student_id) AS student_id")
    old_ids = transaction.stage(old_ids.distinct())
    previously_merged = lookup_join(
        previous_mapping, old_ids.toDF("surviving_id"), ["surviving_id"]
    )
    bronze_ids = transaction.stage(
        old_ids.union(previously_merged.select("student_id"))
    )
    students = transform.build_student_dimension(transaction)

    def reprocess_facts(fact: FactSpec) -> None:
        for table in (fact.table, fact.quarantine):
            unaffected = salted_join(
                transaction.read(table), old_ids, ["student_id"], "left_anti"
            )
            transaction.rewrite(table, unaffected)
        bronze = transaction.read(fact.feed.bronze)
        df = salted_join(bronze, bronze_ids, ["student_id"], "left_semi")
        df = transform.remap_merged_ids(transaction, transaction.stage(df))
        transaction.replace_judged(
            fact.table, fact.quarantine, fact.judged(df, students), []
        )

    jobs = [partial(reprocess_facts, fact) for fact in FACT_SPECS]
    run_in_parallel(
        transaction.spark, [*jobs, partial(transaction.replace, DIM_STUDENTS, students)]
    )
    transaction.set_bookmark(transform.SILVER_BOOKMARK)
    transform.check_silver(transaction)


def _resolve_id_chains(
    transaction: Transaction, mapping: DataFrame, row_count: int
) -> DataFrame:
    """Resolve each id to its final surviving id. Each iteration doubles the hops covered."""
    for _ in range(row_count.bit_length() + 1):
        next_hops = mapping.selectExpr(
            "student_id AS surviving_id", "surviving_id AS next_id"
        )
        joined = lookup_join(mapping, next_hops, ["surviving_id"], "left")
        if joined.dropna(subset="next_id").isEmpty():
            return mapping
        next_mapping = joined.selectExpr(
            "student_id", "coalesce(next_id, surviving_id) AS surviving_id"
        )
        mapping = transaction.stage(next_mapping)
    raise QualityError(f"{MERGED_IDS.full_name}: the mapping goes round in a circle")
