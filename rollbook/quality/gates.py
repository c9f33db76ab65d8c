"""Blocking quality gates.

Parquet does not enforce key constraints, so written tables are validated before publishing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from rollbook.layers.silver import find_orphan_student_ids
from rollbook.quality.rules import breaks_soft_rule
from rollbook.schemas import Table

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when data fails a blocking quality check. The message names the table or file."""


@dataclass(frozen=True)
class TableCheck:
    """Validation results for a table.

    Attributes:
        key_errors: Number of rows with a null or duplicate key.
        incomplete_rows: Number of rows with a null in a required column.
        warning_rows: Number of rows that violate a soft rule.
    """

    table: Table
    row_count: int
    key_errors: int
    incomplete_rows: int
    warning_rows: int


def check_table(rows: DataFrame, table: Table) -> TableCheck:
    """Check keys, required columns and soft rules in one pass."""
    per_key = rows.groupBy(*table.key).agg(
        expr("count(*) AS copies"),
        expr(f"count_if({_any_null(table.required)}) AS incomplete"),
        count_if(breaks_soft_rule(table)).alias("warnings"),
    )
    (totals,) = per_key.selectExpr(
        "sum(copies)",
        f"sum(copies) FILTER (WHERE copies > 1 OR {_any_null(table.key)})",
        "sum(incomplete)",
        "sum(warnings)",
    ).collect()
    return TableCheck(table, *(total or 0 for total in totals))


def require_sound(rows: DataFrame, table: Table) -> TableCheck:
    """Validate a table, raising `QualityError` on key or not-null violations.

    Soft rule violations are only logged as warnings.
    """
    result = check_table(rows, table)
    if result.key_errors:
        raise QualityError(
            f"{table.full_name}: {result.key_errors} rows with a null or repeated key"
        )
    if result.incomplete_rows:
        raise QualityError(
            f"{table.full_name}: {result.incomplete_rows} rows with a null in one of"
            f" {', '.join(table.required)}"
        )
    if result.warning_rows:
        log.warning(
            "%s: %d rows break a soft rule", table.full_name, result.warning_rows
        )
    return result


def require_known_students(facts: DataFrame, students: DataFrame, table: Table) -> None:
    """Raise `QualityError` if a fact references a student who is not on the roster."""
    orphan_count = find_orphan_student_ids(facts, students).count()
    if orphan_count:
        raise QualityError(
            f"{table.full_name}: {orphan_count} students are not on the roster"
        )


def require_rows(result: TableCheck) -> None:
    """Raise `QualityError` if the validated table is empty."""
    if not result.row_count:
        raise QualityError(f"{result.table.full_name} has no rows")


def _any_null(columns: tuple[str, ...]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns) or "false"
