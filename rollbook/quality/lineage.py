"""Lineage for gold metrics: their source files and the changes caused by later loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from rollbook.layers.silver import FactSpec
from rollbook.operators.sizing import estimate_task_count
from rollbook.operators.skew import lookup_join
from rollbook.schemas import CLASS_DAYS

_KEY_METRICS = ("total_students", "attendance_rate", "avg_score")


def find_contributing_files(
    bronze_df: DataFrame, students: DataFrame, spec: FactSpec, hot_keys: Collection = ()
) -> DataFrame:
    """Return the loads and source files of each class-day, with their fact counts as `records`.

    Facts for the student IDs in `hot_keys` are distributed across tasks to mitigate skew.
    """
    facts = spec.cleaned(bronze_df)
    classes = students.select("student_id", "class_id")
    facts = lookup_join(
        facts, classes, ["student_id"], hot=hot_keys, tasks=estimate_task_count(facts)
    )
    date = col(spec.date_column).alias("date")
    return facts.groupBy("class_id", date, "_ingested_at", "_source_file").agg(
        expr("count(*) AS records")
    )


def diff_class_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return class-days 'added', 'removed' or 'changed' in any metric between two versions.

    Includes the old and new class size, attendance rate and mean score.
    """
    key = list(CLASS_DAYS.key)
    metrics = struct(*[name for name in CLASS_DAYS.columns if name not in key])
    old = before.select(*key, metrics.alias("old"))
    new = after.select(*key, metrics.alias("new"))
    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    metric_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in _KEY_METRICS
        for side in ("old", "new")
    ]
    diff = old.join(new, key, "full").filter("old IS DISTINCT FROM new")
    return diff.selectExpr(*key, f"{change} AS change_type", *metric_exprs)
