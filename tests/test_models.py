"""Tests for holdout accuracy, temporal data leakage and scoring with saved models."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.layers.access import DerivedLayers
from rollbook.models import queries, scoring
from rollbook.models.evaluation import MetricComparison
from rollbook.models.expected_scores import ScoreModel
from rollbook.operators.frames import create_literal_df
from rollbook.schemas import FEEDS
from rollbook.sql_definitions import render_definition
from tests.support import (
    assert_matches_sql,
    mark,
    result,
    collect_rows,
    student,
    write_source_tables,
)

CUTOFF = date.fromisoformat(queries.CUTOFF)

# Query name -> (prediction column, its upper bound, SQL definition for the other columns).
PREDICTIONS = {
    "predict_low_attendance": ("risk", 1, "low_attendance_outcomes"),
    "predict_withdrawal": ("risk", 1, "withdrawal_outcomes"),
    "predict_assessment_scores": ("predicted", 100, "later_scores_with_baseline"),
    "forecast_class_attendance": ("forecast", 1, "later_class_rates_with_baseline"),
}


def compute_pairwise_auc(labels, scores):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return np.mean((np.sign(differences) + 1) / 2)


def error(pdf, label_col, prediction_col, weights=None):
    squared_errors = (pdf[label_col].astype(float) - pdf[prediction_col]) ** 2
    return np.sqrt(np.average(squared_errors, weights=weights))


def assert_scores_match(expected_pdf, actual_df, key_col, score_col):
    expected = dict(zip(expected_pdf[key_col], expected_pdf[score_col]))
    actual = dict(collect_rows(actual_df, key_col, score_col))
    assert expected
    assert {key: actual[key] for key in expected} == pytest.approx(expected)


@pytest.mark.parametrize("name", PREDICTIONS)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_every_row_has_prediction_within_bounds(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    prediction_col, upper_bound, definition_name = PREDICTIONS[name]
    predictions_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop(prediction_col),
        render_definition(definition_name),
        data_dir,
    )
    assert all(
        0 <= row[prediction_col] <= upper_bound for row in predictions_df.collect()
    )


@pytest.mark.parametrize("name", ["predict_low_attendance", "predict_withdrawal"])
def test_risk_auc_is_comparable_to_absence_baseline(spark, sample_data, tmp_path, name):
    pdf = getattr(queries, name)(spark, sample_data, model_dir=str(tmp_path)).toPandas()
    labels = pdf.iloc[:, 1]
    model_auc, baseline_auc = (
        compute_pairwise_auc(labels, pdf[column]) for column in ("risk", "baseline")
    )
    assert labels.sum() >= 10
    assert model_auc >= max(baseline_auc - 0.05, 0.6)
    saved_metrics = MetricComparison.load(spark, str(tmp_path))
    assert (saved_metrics.model, saved_metrics.baseline) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )


@pytest.mark.parametrize(
    ("name", "allowance"),
    [("predict_low_attendance", 0.03), ("predict_withdrawal", 0.05)],
)
def test_risk_auc_is_comparable_to_baseline_on_large_dataset(
    spark, large_data, name, allowance
):
    pdf = getattr(queries, name)(spark, large_data).toPandas()
    labels = pdf.iloc[:, 1]
    model_auc, baseline_auc = (
        compute_pairwise_auc(labels, pdf[column]) for column in ("risk", "baseline")
    )
    assert min(labels.sum(), (~labels).sum()) >= 100
    assert model_auc >= baseline_auc - allowance


def test_score_model_outperforms_student_mean_baseline(spark, sample_data, tmp_path):
    pdf = queries.predict_assessment_scores(
        spark, sample_data, model_dir=str(tmp_path)
    ).toPandas()
    model_rmse, baseline_rmse = (
        error(pdf, "score_percentage", column) for column in ("predicted", "baseline")
    )
    assert model_rmse < baseline_rmse
    assert MetricComparison.load(spark, str(tmp_path)).model == pytest.approx(
        model_rmse
    )

    rescored_df = scoring.expected_scores(spark, sample_data, str(tmp_path), CUTOFF)
    assert_scores_match(pdf, rescored_df, "assessment_id", "predicted")

    known_row = pdf.iloc[0]
    input_rows = [
        (known_row.student_id, known_row.subject),
        ("someone new", "a new subject"),
    ]
    saved_model = ScoreModel.load(spark, str(tmp_path))
    schema = {"student_id": "string", "subject": "string"}
    predictions_df = saved_model.predict(create_literal_df(spark, input_rows, schema))
    assert dict(
        collect_rows(predictions_df, "student_id", "predicted")
    ) == pytest.approx(
        {known_row.student_id: known_row.predicted, "someone new": saved_model.mean}
    )


def test_forecast_model_outperforms_class_rate_baseline_and_is_saved(
    spark, sample_data, tmp_path
):
    pdf = queries.forecast_class_attendance(
        spark, sample_data, model_dir=str(tmp_path)
    ).toPandas()
    rmse = {
        column: error(pdf, "actual_rate", column, pdf.students)
        for column in ("forecast", "baseline")
    }
    assert rmse["forecast"] < rmse["baseline"]

    rescored_df = scoring.class_forecasts(spark, sample_data, str(tmp_path), CUTOFF)
    assert_scores_match(pdf[pdf.date == CUTOFF], rescored_df, "class_id", "forecast")


@pytest.mark.parametrize("name", ["predict_low_attendance", "predict_withdrawal"])
def test_saved_risk_model_scores_all_active_students(spark, small_data, tmp_path, name):
    predictions_df = getattr(queries, name)(spark, small_data, model_dir=str(tmp_path))
    rescored_df = scoring.student_risks(spark, small_data, str(tmp_path), CUTOFF)
    active_students_df = DerivedLayers(spark, small_data).students.where("is_active")
    assert rescored_df.dropna().count() == active_students_df.count()
    active_predictions_pdf = predictions_df.join(
        active_students_df, "student_id", "left_semi"
    ).toPandas()
    assert_scores_match(active_predictions_pdf, rescored_df, "student_id", "risk")


@pytest.fixture(scope="module")
def another_future(awkward_data, tmp_path_factory):
    """Copy `awkward_data`, overwriting statuses and scores dated on or after the cutoff."""
    table_names = [feed.history_table for feed in FEEDS]
    tables = {
        name: pq.read_table(f"{awkward_data}/{name}.parquet").to_pylist()
        for name in table_names
    }
    roster, attendance, assessments = tables.values()
    for rows, date_col, cutoff, overrides in [
        (
            roster,
            "ingested_at",
            datetime.fromisoformat(queries.CUTOFF),
            {"enrollment_status": ""},
        ),
        (attendance, "attendance_date", CUTOFF, {"status": "PRESENT"}),
        (assessments, "assessment_date", CUTOFF, {"score": 1}),
    ]:
        for row in rows:
            if row[date_col] and row[date_col] >= cutoff:
                row.update(overrides)
    return write_source_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_have_no_temporal_leakage(
    spark, awkward_data, another_future, name
):
    def get_predictions(data_dir):
        df = getattr(queries, name)(spark, data_dir)
        if name == "forecast_class_attendance":
            # Later forecasts may use data between the cutoff and the forecast date.
            df = df.where(df.date == CUTOFF)
        return dict(collect_rows(df, df.columns[0], PREDICTIONS[name][0]))

    original = get_predictions(awkward_data)
    perturbed = get_predictions(another_future)
    common_keys = sorted(original.keys() & perturbed.keys())
    assert common_keys
    assert [perturbed[key] for key in common_keys] == pytest.approx(
        [original[key] for key in common_keys], 1e-9
    )


def test_segments_are_compact_and_ordered_by_score(spark, sample_data, tmp_path):
    segments_df = queries.student_segments(spark, sample_data, model_dir=str(tmp_path))
    pdf = segments_df.toPandas()
    features = pdf[["attendance_rate", "avg_score"]].astype(float)
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.sort_values("avg_score").index) == [1, 2, 3, 4]
    assert np.allclose(
        centroids.loc[pdf.segment], pdf[["centre_attendance", "centre_score"]]
    )

    offsets = (features.to_numpy()[:, None] - centroids.to_numpy()) / features.std(
        ddof=0
    ).to_numpy()
    squared_distances = (offsets**2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert np.mean(assigned_squared_distances <= squared_distances.min(axis=1)) >= 0.98
    # The mean squared distance to the overall mean is 2, one for each standardized feature.
    assert assigned_squared_distances.mean() <= 1

    rescored_df = scoring.assign_current_segments(spark, sample_data, str(tmp_path))
    assert collect_rows(rescored_df) == collect_rows(segments_df)


@pytest.mark.parametrize(
    ("scores", "segments"),
    [
        ([], []),
        ([50, 50], [1, 1]),
        ([90, 10, 90], [2, 1, 2]),
        ([4, 3, 3, 2, 99], [3, 2, 2, 1, 4]),
    ],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, scores, segments
):
    ids = [f"S-{n}" for n in range(len(scores))]
    data_dir = write_source_tables(
        tmp_path,
        student_feed=map(student, ids),
        attendance_feed=map(mark, ids, ids),
        assessment_feed=map(result, ids, ids, scores),
    )
    assignments = collect_rows(
        queries.student_segments(spark, data_dir), "student_id", "segment"
    )
    assert assignments == list(zip(ids, segments))


def test_students_added_after_cutoff_do_not_affect_existing_risk_scores(
    spark, tmp_path
):
    days = [f"2025-{month:02}-{day}" for month in (1, 2, 3) for day in (10, 14, 21)]
    attendance = [
        mark(f"{n} {day}", f"S-{n}", day, "ABSENT" if n * i % 5 == 1 else "PRESENT")
        for n in range(12)
        for i, day in enumerate(days)
    ]
    roster = [student(f"S-{n}") for n in range(7)]
    post_cutoff_students = [
        student(f"S-{n}", ingested_at="2025-03-01") for n in range(7, 12)
    ]

    def get_risk_scores(dir_name, students):
        data_dir = write_source_tables(
            tmp_path / dir_name, student_feed=students, attendance_feed=attendance
        )
        return dict(
            collect_rows(
                queries.predict_low_attendance(spark, data_dir), "student_id", "risk"
            )
        )

    before = get_risk_scores("before", roster)
    after = get_risk_scores("after", roster + post_cutoff_students)
    assert (len(before), len(after)) == (7, 12)
    assert {student_id: after[student_id] for student_id in before} == pytest.approx(
        before
    )
