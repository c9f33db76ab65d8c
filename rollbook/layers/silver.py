"""Silver layer: the current student dimension, and facts for known students with `class_id`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.exact import rounded_ratio
from rollbook.operators.skew import lookup_join, salted_join
from rollbook.schemas import (
    ASSESSMENTS,
    ATTENDANCE,
    FACT_ASSESSMENTS,
    FACT_ATTENDANCE,
    Feed,
    Table,
)

UNKNOWN = "UNKNOWN"


def dim_students(bronze_df: DataFrame) -> DataFrame:
    """Build the student dimension, filling nulls with defaults and adding an `is_active` flag."""
    return bronze_df.selectExpr(
        "student_id",
        f"coalesce(student_name, '{UNKNOWN}') AS student_name",
        f"coalesce(class_id, '{UNKNOWN}') AS class_id",
        "coalesce(grade_level, 0) AS grade_level",
        f"coalesce(enrollment_status, '{UNKNOWN}') AS enrollment_status",
        "enrollment_status <=> 'ACTIVE' AS is_active",
        "updated_at",
    )


def _transform_attendance(attendance: DataFrame) -> DataFrame:
    return attendance.selectExpr(
        "* EXCEPT (status)",
        f"coalesce(status, '{UNKNOWN}') AS status",
        "status <=> 'PRESENT' AS is_present",
    )


def _transform_assessments(assessments: DataFrame) -> DataFrame:
    return assessments.withColumns(
        {
            "subject": expr(f"coalesce(subject, '{UNKNOWN}')"),
            "score_percentage": rounded_ratio("100L * score", "max_score"),
        }
    )


@dataclass(frozen=True, eq=False)
class FactSpec:
    """Validation and transformation rules for building a silver fact table from bronze.

    Attributes:
        faults: Maps rejection reasons to SQL conditions, checked in order for known students.
        derive: Fills defaults and adds derived columns.
    """

    feed: Feed
    table: Table
    date_column: str
    faults: Mapping[str, str]
    derive: Callable[[DataFrame], DataFrame]

    @cached_property
    def quarantine(self) -> Table:
        """The table for rejected rows: all bronze columns plus the rejection reason."""
        columns = {**self.feed.bronze.columns, "reason": "string"}
        return Table("quarantine", self.table.name, columns, self.table.key)

    def cleaned(self, bronze_df: DataFrame) -> DataFrame:
        """Drop invalid rows and add derived columns, without joining to the roster."""
        invalid_condition = " OR ".join(["student_id IS NULL", *self.faults.values()])
        return self.derive(bronze_df.filter(f"NOT ({invalid_condition})"))

    def accepted(
        self, bronze_df: DataFrame, students_df: DataFrame, is_stored: bool = True
    ) -> DataFrame:
        """Build the fact table rows. Stored bronze input is first scanned for hot student IDs."""
        fact_cols = [name for name in self.table.columns if name != "class_id"]
        facts_df = self.cleaned(bronze_df).selectExpr(*fact_cols)
        class_lookup_df = students_df.select("student_id", "class_id")
        join_fn = salted_join if is_stored else lookup_join
        return join_fn(facts_df, class_lookup_df, ["student_id"]).selectExpr(
            *self.table.columns
        )

    def judged(self, bronze_df: DataFrame, students_df: DataFrame) -> DataFrame:
        """Validate all stored bronze rows using a single join.

        Valid rows are transformed into facts. Rejected rows keep their raw values and get a
        `reason`.
        """
        class_lookup_df = students_df.select("student_id", "class_id")
        df = salted_join(bronze_df, class_lookup_df, ["student_id"], "left")
        df = df.selectExpr(
            "*", self._reason("class_id IS NULL"), "struct(*) AS delivered"
        )
        restore_raw_exprs = {
            name: expr(f"IF(reason IS NULL, {name}, delivered.{name})")
            for name in self.feed.columns
        }
        return self.derive(df).withColumns(restore_raw_exprs).drop("delivered")

    def with_reason(
        self, bronze_df: DataFrame, orphan_ids_df: DataFrame, hot_keys: Sequence = ()
    ) -> DataFrame:
        """Add a `reason` column with the rejection reason, or null for valid rows.

        `orphan_ids_df` comes from `find_orphan_student_ids`. It is much smaller than the roster,
        so Spark can usually broadcast it and avoid shuffling the facts. Otherwise, rows for the
        student IDs in `hot_keys` are spread across multiple tasks.
        """
        flags_df = orphan_ids_df.selectExpr("student_id", "true AS is_unknown")
        return lookup_join(
            bronze_df, flags_df, ["student_id"], "left", hot_keys
        ).selectExpr("* EXCEPT (is_unknown)", self._reason("is_unknown"))

    def refused(
        self, bronze_df: DataFrame, orphan_ids_df: DataFrame, hot_keys: Sequence = ()
    ) -> DataFrame:
        """Return the rejected rows for the quarantine table."""
        return self.with_reason(bronze_df, orphan_ids_df, hot_keys).filter(
            "reason IS NOT NULL"
        )

    def _reason(self, orphan_condition: str) -> str:
        reasons = {
            "null_student": "student_id IS NULL",
            "unknown_student": orphan_condition,
            **self.faults,
        }
        cases = " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in reasons.items()
        )
        return f"CASE {cases} END AS reason"


ATTENDANCE_SPEC = FactSpec(
    ATTENDANCE,
    FACT_ATTENDANCE,
    date_column="attendance_date",
    faults={"null_date": "attendance_date IS NULL"},
    derive=_transform_attendance,
)
ASSESSMENT_SPEC = FactSpec(
    ASSESSMENTS,
    FACT_ASSESSMENTS,
    date_column="assessment_date",
    faults={
        "null_date": "assessment_date IS NULL",
        "null_score": "score IS NULL OR max_score IS NULL",
    },
    derive=_transform_assessments,
)
FACT_SPECS = (ATTENDANCE_SPEC, ASSESSMENT_SPEC)


def with_current_class(totals_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Add each student's current class, dropping students who are not on the roster.

    Intended for aggregates with few rows per student. For unaggregated facts, use
    `rollbook.operators.skew`.
    """
    return totals_df.join(students_df.select("student_id", "class_id"), "student_id")


def filter_known_students(df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Filter facts or aggregates to students on the roster."""
    return lookup_join(df, students_df.select("student_id"), ["student_id"]).select(
        df.columns
    )


def find_orphan_student_ids(facts_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Return the distinct `student_id` values in the facts that are missing from the roster.

    Avoids an anti join, which Spark would push below the `distinct`, shuffling and sorting one ID
    per fact row.
    """
    known_df = students_df.selectExpr("student_id", "true AS is_known")
    ids_df = (
        facts_df.select("student_id").distinct().join(known_df, "student_id", "left")
    )
    return ids_df.filter("is_known IS NULL").drop("is_known")
