"""Reconstruct the roster history that the bronze upsert overwrites.

`roster` holds the staged records from all full loads. They are deduplicated to one row per student
and load before any window is applied, so window size is bounded by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, last, lead, row_number, struct, when
from pyspark.sql.window import WindowSpec

from rollbook.functions.text import normalized_name
from rollbook.layers.bronze import deduplicate_per_load
from rollbook.layers.silver import UNKNOWN
from rollbook.operators.components import connected_components_by_link
from rollbook.operators.skew import lookup_join
from rollbook.schemas import STUDENTS, Table
from rollbook.storage.scratch import materialize

_TRACKED_COLUMNS = ("student_name", "class_id", "grade_level", "enrollment_status")

STUDENT_HISTORY = Table(
    "silver",
    "student_history",
    {
        "student_id": "string",
        "version_no": "int",
        **{name: STUDENTS.columns[name] for name in _TRACKED_COLUMNS},
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=("student_id", "version_no"),
    required=("valid_from", "is_current"),
    stamp="_processed_at",
)


def detect_changes_between_loads(roster: DataFrame) -> DataFrame:
    """Return the students added, removed or changed between consecutive loads.

    A per-student window avoids joining each load to the previous one: a gap in a student's rows
    means the student was missing from that load.
    """
    load_window = Window.orderBy("ingested_at")
    loads = (
        roster.filter("student_id IS NOT NULL")
        .select("ingested_at")
        .distinct()
        .withColumns(
            {
                "previous_load": lag("ingested_at").over(load_window),
                "next_load": lead("ingested_at").over(load_window),
            }
        )
    )
    snapshots = _get_attributes_per_load(roster).withColumns(
        {
            "before": lag("details").over(_student_load_window()),
            "seen_before": lag("ingested_at").over(_student_load_window()),
            "seen_next": lead("ingested_at").over(_student_load_window()),
        }
    )
    change_type_expr = """CASE
        WHEN seen_before IS DISTINCT FROM previous_load THEN 'added'
        WHEN before <> details THEN 'changed'
    END"""
    events_expr = f"""stack(2,
        ingested_at, {change_type_expr}, IF(seen_before = previous_load, before, NULL), details,
        next_load, IF(seen_next IS DISTINCT FROM next_load, 'removed', NULL), details, NULL
    ) AS (ingested_at, change_type, old, new)"""
    return (
        snapshots.join(loads, "ingested_at")
        .selectExpr("student_id", events_expr)
        .filter("change_type IS NOT NULL")
        .selectExpr(
            "student_id",
            "ingested_at",
            "change_type",
            "old.class_id AS old_class_id",
            "new.class_id AS new_class_id",
            "old.enrollment_status AS old_status",
            "new.enrollment_status AS new_status",
        )
    )


def build_student_history(roster: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows for `STUDENT_HISTORY`, adding a version when tracked columns change."""
    changes = _drop_consecutive_duplicates(_get_attributes_per_load(roster), "details")
    versions = changes.withColumns(
        {
            "version_no": row_number().over(_student_load_window()),
            "valid_to": lead("ingested_at").over(_student_load_window()),
        }
    )
    return versions.selectExpr(
        "student_id",
        "version_no",
        "details.*",
        "ingested_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_class_periods(roster: DataFrame) -> DataFrame:
    """Return each student's class periods as [`first_day`, `end_day`), with `current_class_id`.

    The first period has a null start and the last a null end, so every date falls in exactly one.
    """
    enrollments = deduplicate_per_load(roster.drop("source_file"), STUDENTS).selectExpr(
        "student_id", "ingested_at", f"coalesce(class_id, '{UNKNOWN}') AS class_id"
    )
    full_window = _student_load_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load_date = expr("date(ingested_at)")
    return _drop_consecutive_duplicates(enrollments, "class_id").select(
        "student_id",
        "class_id",
        when(row_number().over(_student_load_window()) > 1, load_date).alias(
            "first_day"
        ),
        lead(load_date).over(_student_load_window()).alias("end_day"),
        last("class_id").over(full_window).alias("current_class_id"),
    )


def cluster_duplicate_students(roster: DataFrame) -> DataFrame:
    """Cluster student IDs that are transitively linked by the same normalized name and class."""
    match_keys = (
        roster.select("student_id", "class_id", "student_name")
        .dropna()
        .distinct()
        .select("student_id", "class_id", normalized_name("student_name").alias("name"))
    )
    # Filter after materializing, or predicate pushdown would normalize every duplicate in the scan.
    match_keys = materialize(match_keys).filter("name <> ''")
    clusters = connected_components_by_link(
        match_keys, "student_id", ["name", "class_id"]
    )
    clusters = clusters.withColumnRenamed("component", "person_id")
    sizes = clusters.groupBy("person_id").agg(expr("count(*) AS cluster_size"))
    return lookup_join(clusters, sizes, ["person_id"]).select(
        *clusters.columns, "cluster_size"
    )


def find_transfer_groups(roster: DataFrame) -> DataFrame:
    """Group classes into connected components, linking any two that have shared a student."""
    enrollments = materialize(
        roster.select("student_id", "class_id").dropna().distinct()
    )
    components = connected_components_by_link(enrollments, "class_id", ["student_id"])

    # A student's classes are all in one group, so count each student once, at their lowest class ID.
    min_classes = enrollments.groupBy("student_id").agg(
        expr("min(class_id) AS class_id")
    )
    classes = (
        min_classes.unionByName(
            enrollments.select("class_id"), allowMissingColumns=True
        )
        .groupBy("class_id")
        .agg(expr("count(student_id) AS students"))
        .join(components, "class_id", "left")
        .selectExpr("class_id", "students", "coalesce(component, class_id) AS group_id")
    )
    sizes = classes.groupBy("group_id").agg(
        expr("count(*) AS group_classes"), expr("sum(students) AS group_students")
    )
    return lookup_join(classes, sizes, ["group_id"]).select(
        "class_id", "group_id", "group_classes", "group_students"
    )


def _student_load_window() -> WindowSpec:
    return Window.partitionBy("student_id").orderBy("ingested_at")


def _get_attributes_per_load(roster: DataFrame) -> DataFrame:
    """Return the tracked columns per student and load as a struct, for null-safe comparison."""
    return deduplicate_per_load(roster.drop("source_file"), STUDENTS).select(
        "student_id", "ingested_at", struct(*_TRACKED_COLUMNS).alias("details")
    )


def _drop_consecutive_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Keep each student's first row and every row where `column` differs from the previous row."""
    with_previous = df.withColumn("previous", lag(column).over(_student_load_window()))
    return with_previous.filter(f"previous IS DISTINCT FROM {column}").drop("previous")
