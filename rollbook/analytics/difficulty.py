"""Student scores adjusted for test difficulty.

The model is score = overall mean + student effect (ability) + test effect (easiness), fitted by
alternating regularized means. Each test and student belongs to one class, so classes can be fitted
independently. A class within the size limit is fitted in a single task after one shuffle. Only
larger classes require joins and aggregations on every iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rollbook.functions.exact import to_hundredths
from rollbook.layers.silver import with_current_class
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize

SITTINGS_PER_TASK = 2_000_000

_ITERATIONS_PER_CHECKPOINT = 5


def compute_adjusted_scores(
    students: DataFrame,
    assessments: DataFrame,
    iterations: int,
    sittings_per_task: int = SITTINGS_PER_TASK,
) -> DataFrame:
    """Return one row per student with the assessment count, `raw_score` and `adjusted_score`.

    A test is identified by class, subject and date. A sitting aggregates one student's results for
    one test. Only percentages from 0 to 100 are included. `sittings_per_task` limits the size of a
    class fitted in a single task and does not affect the result.
    """
    sittings = materialize(
        with_current_class(_aggregate_sittings(assessments), students)
    )
    class_totals = sittings.groupBy("class_id").agg(
        expr("count(*) AS size"), *_build_sum_exprs()
    )
    mean, max_class_size = class_totals.selectExpr(
        "coalesce(sum(points) / sum(results) / 100, 0)", "coalesce(max(size), 0)"
    ).first()
    sittings = sittings.withColumn(
        "residual", col("points") / 100 - col("results") * mean
    )

    if max_class_size <= sittings_per_task:
        fitted = _fit_per_class(sittings, iterations)
    else:
        large_classes = materialize(
            class_totals.filter(col("size") > sittings_per_task)
        )
        small_class_sittings, large_class_sittings = (
            lookup_join(sittings, large_classes, ["class_id"], how)
            for how in ("left_anti", "left_semi")
        )
        fitted = _fit_per_class(small_class_sittings, iterations).unionByName(
            _fit_distributed(materialize(large_class_sittings), iterations)
        )
    return fitted.select(
        "student_id",
        expr("results AS assessments"),
        expr("points / results / 100 AS raw_score"),
        (col("effect") + mean).alias("adjusted_score"),
    )


def _aggregate_sittings(assessments: DataFrame) -> DataFrame:
    test_key = expr("concat(unix_date(assessment_date), ' ', subject) AS test")
    return (
        assessments.filter("score_percentage BETWEEN 0 AND 100")
        .groupBy("student_id", test_key)
        .agg(
            expr("count(*) AS results"),
            expr(f"sum({to_hundredths('score_percentage')}) AS points"),
        )
    )


def _build_sum_exprs() -> list[Column]:
    return [expr("sum(results) AS results"), expr("sum(points) AS points")]


def _fit_per_class(sittings: DataFrame, iterations: int) -> DataFrame:
    def fit_class(table: pa.Table) -> pa.Table:
        student_ids = table["student_id"].combine_chunks().dictionary_encode()
        student_idx = student_ids.indices.to_numpy()
        test_idx = table["test"].combine_chunks().dictionary_encode().indices.to_numpy()
        result_counts, points, residual = (
            table[name].to_numpy() for name in ("results", "points", "residual")
        )

        def compute_regularized_means(
            group_idx: np.ndarray, other_effects: np.ndarray
        ) -> np.ndarray:
            residual_sums = np.bincount(
                group_idx, residual - result_counts * other_effects
            )
            return residual_sums / (np.bincount(group_idx, result_counts) + 1)

        student_effects = np.zeros(len(student_ids.dictionary))
        for _ in range(iterations):
            test_effects = compute_regularized_means(
                test_idx, student_effects[student_idx]
            )
            student_effects = compute_regularized_means(
                student_idx, test_effects[test_idx]
            )
        return pa.table(
            {
                "student_id": student_ids.dictionary,
                "results": np.bincount(student_idx, result_counts).astype("int64"),
                "points": np.bincount(student_idx, points).astype("int64"),
                "effect": student_effects,
            }
        )

    schema = "student_id string, results bigint, points bigint, effect double"
    return sittings.groupBy("class_id").applyInArrow(fit_class, schema)


def _fit_distributed(sittings: DataFrame, iterations: int) -> DataFrame:
    student_keys = ["student_id"]
    test_keys = ["class_id", "test"]

    def compute_regularized_means(
        group_keys: list[str], join_keys: list[str], other_effects: DataFrame
    ) -> DataFrame:
        effect = expr("sum(residual - results * effect) / (sum(results) + 1) AS effect")
        return (
            lookup_join(sittings, other_effects, join_keys)
            .groupBy(group_keys)
            .agg(effect)
        )

    totals = sittings.groupBy(student_keys).agg(*_build_sum_exprs())
    student_effects = totals.selectExpr("student_id", "0D AS effect")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            student_effects = materialize(student_effects)
        test_effects = compute_regularized_means(
            test_keys, student_keys, student_effects
        )
        student_effects = compute_regularized_means(
            student_keys, test_keys, test_effects
        )
    return totals.join(student_effects, student_keys)
