"""Soft validation rules.

Rows that violate a rule are reported but still loaded. Conditions never evaluate to null.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from rollbook.functions.text import matches_fully
from rollbook.schemas import (
    ATTENDANCE,
    DIM_STUDENTS,
    FACT_ASSESSMENTS,
    FACT_ATTENDANCE,
    GOLD_TABLES,
    STUDENTS,
    Feed,
    Table,
)

# ID formats and attendance statuses expected from the source systems.
STUDENT_ID_PATTERN = "S-[0-9]{4}"
CLASS_ID_PATTERN = "CLASS-[0-9]{2,}"
VALID_STATUSES = ("PRESENT", "ABSENT")


def bad_student_id(pattern: str = STUDENT_ID_PATTERN) -> Column:
    return ~matches_fully(col("student_id"), pattern)


def bad_class_id() -> Column:
    return ~matches_fully(col("class_id"), CLASS_ID_PATTERN)


def bad_grade() -> Column:
    return expr("coalesce(grade_level < 1, true)")


def is_invalid_status() -> Column:
    return col("status").isNull() | ~col("status").isin(*VALID_STATUSES)


def score_range_violations() -> dict[str, Column]:
    """Return out-of-range score conditions by name. A null operand is not a violation."""
    return {
        "above_max": expr("coalesce(score > max_score, false)"),
        "below_zero": expr("coalesce(score < 0, false)"),
        "bad_max": expr("coalesce(max_score <= 0, false)"),
    }


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def get_warning_rules(feed: Feed) -> dict[str, Column]:
    """Return the warning conditions for a feed's source records, keyed by rule name."""
    if feed is STUDENTS:
        return {
            "bad_student_id": bad_student_id(),
            "bad_class_id": bad_class_id(),
            "bad_grade": bad_grade(),
        }
    return (
        {"bad_status": is_invalid_status()}
        if feed is ATTENDANCE
        else score_range_violations()
    )


def breaks_soft_rule(table: Table) -> Column:
    """Return a condition that is true for silver or gold rows that violate a soft rule."""
    if table is DIM_STUDENTS:
        return bad_grade() | bad_class_id()
    if table is FACT_ATTENDANCE:
        return is_invalid_status()
    if table is FACT_ASSESSMENTS:
        return any_of(score_range_violations().values())
    if table in GOLD_TABLES:
        return expr("coalesce(avg_score NOT BETWEEN 0 AND 100, false)")
    return lit(False)
