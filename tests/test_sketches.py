"""Tests that compare sketch estimates with exact results computed by DuckDB."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from rollbook.analytics.queries import approx_score_quantiles
from rollbook.quality import queries
from rollbook.quality.sketches import (
    STUDENTS_SEEN,
    find_heavy_hitters,
    estimate_students_between,
)
from rollbook.schemas import FEEDS
from rollbook.sql_definitions import expand_placeholders
from tests.support import collect_rows, run_duckdb

VALID_ATTENDANCE_CLAUSE = (
    "FROM attendance_feed WHERE student_id IS NOT NULL AND attendance_date IS NOT NULL"
)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_exact_results(statement, data_dir):
    return run_duckdb(expand_placeholders(statement), data_dir)[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_feed_profile_is_within_tolerance(spark, data):
    expected = []
    for feed in FEEDS:
        for name, sql_type in feed.columns.items():
            max_length_sql = f"max(length({name}))" if sql_type == "string" else "NULL"
            aggregates_sql = f"count(*), count(*) - count({name}), {max_length_sql}, count(DISTINCT {name})"
            ((*counts, distinct_count),) = query_exact_results(
                f"SELECT {aggregates_sql} FROM {feed.history_table}", data
            )
            expected.append(
                (feed.history_table, name, *counts, approx_count(distinct_count))
            )
    assert collect_rows(queries.approx_feed_profile(spark, data)) == sorted(expected)


def test_distinct_students_per_period_are_within_tolerance(spark, data):
    period_starts = {
        unit: f"date_trunc('{unit}', attendance_date)"
        for unit in ("day", "week", "month")
    }
    expected = [
        (period, start, record_count, approx_count(student_count))
        for period, start_sql in (
            period_starts | {"all": "min(attendance_date)"}
        ).items()
        for start, record_count, student_count in query_exact_results(
            f"SELECT {start_sql}::DATE, count(*), count(DISTINCT student_id) {VALID_ATTENDANCE_CLAUSE} GROUP BY ALL",
            data,
        )
        if record_count
    ]
    assert collect_rows(queries.approx_students_seen(spark, data)) == sorted(expected)


def test_stored_sketches_merge_over_arbitrary_date_range(spark, warehouse, sample_data):
    queries.approx_students_seen(spark, sample_data, str(warehouse.root))
    start_date = date(2024, 12, 18)
    end_date = date(2025, 1, 8)
    range_clause = f"{VALID_ATTENDANCE_CLAUSE} AND attendance_date BETWEEN '{start_date}' AND '{end_date}'"
    ((record_count, student_count),) = query_exact_results(
        f"SELECT count(*), count(DISTINCT student_id) {range_clause}", sample_data
    )
    estimate_df = estimate_students_between(
        warehouse.read(STUDENTS_SEEN), start_date, end_date
    )
    assert collect_rows(estimate_df) == [(record_count, approx_count(student_count))]


def test_heavy_hitter_student_ids_are_within_error_bounds(spark, data):
    counts_sql = (
        "SELECT student_id, count(student_id) FROM attendance_feed GROUP BY ALL"
    )
    counts = dict(query_exact_results(counts_sql, data))
    total = sum(counts.values())
    heavy_hitters = queries.approx_heavy_student_ids(spark, data).collect()

    required_ids = {
        student_id for student_id, count in counts.items() if count >= total / 100
    }
    assert required_ids <= {row.student_id for row in heavy_hitters}
    for student_id, estimate, total_records in heavy_hitters:
        assert total_records == total
        assert counts[student_id] >= total / 200
        assert estimate == pytest.approx(counts[student_id], abs=total / 200)


@pytest.mark.parametrize("share", [0.01, 0.00002])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, share):
    """Use a skewed column: 1/3 of the values are 0, 1/33 are 1, a few are null, the rest unique."""
    value_sql = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 33 = 1 THEN 1 WHEN id % 300 <> 2 THEN id END"
    skewed_df = spark.range(90_000).selectExpr(f"{value_sql} AS value")
    counts = Counter(value for (value,) in skewed_df.dropna().collect())

    heavy_hitters = collect_rows(find_heavy_hitters(skewed_df, "value", share))
    assert [value for value, _, _ in heavy_hitters] == [0, 1]
    for value, estimate, total in heavy_hitters:
        assert total == counts.total()
        assert counts[value] <= estimate <= counts[value] + total * share / 10


def test_score_quantiles_are_within_rank_error_bound(spark, data):
    statement = """SELECT subject, list(score_percentage ORDER BY score_percentage)
        FROM {{fact_assessments}} WHERE score_percentage IS NOT NULL GROUP BY ALL"""
    scores_by_subject = dict(query_exact_results(statement, data))
    quantiles = collect_rows(approx_score_quantiles(spark, data))

    assert len(quantiles) == 5 * len(scores_by_subject)
    for subject, percentile, assessment_count, score in quantiles:
        values = scores_by_subject[subject]
        ranks = range(bisect_left(values, score) + 1, bisect_right(values, score) + 1)
        rank_error = min(abs(rank - len(values) * percentile / 100) for rank in ranks)
        assert assessment_count == len(values)
        assert rank_error <= len(values) / 100 + 1
