"""Early-warning models for low attendance and student withdrawal.

To prevent data leakage, data on or after the cutoff must not affect risk scores. Training uses
features as of five weeks before the cutoff (the training origin) and outcomes observed by the
cutoff. The model is then applied to features as of the cutoff (the scoring origin).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, expr

from rollbook.layers.bronze import deduplicate_per_load
from rollbook.layers.student_days import pack_student_months, unpack_days
from rollbook.models.stored import LinearModel
from rollbook.operators.frames import create_literal_df
from rollbook.schemas import STUDENTS

_TRAINING_WINDOW = timedelta(weeks=5)
_HALF_LIFE_DAYS = 14

# Priors for students with little history.
_PRIOR_ABSENCE_RATE = 0.1
_PRIOR_SCORE = 70
_PRIOR_DAYS = 5

_FEATURES = ("absence", "recent_absence", "mean_score")
# Two synthetic examples: a negative with no absences and a positive with many. Training always
# includes both, so the model is reasonable even if the history is empty or has only one label.
_PRIOR_EXAMPLES = [(0.0, 0.0, _PRIOR_SCORE, 0.0), (0.8, 0.8, _PRIOR_SCORE, 1.0)]


def build_low_attendance_examples(
    students: DataFrame, marks: DataFrame, results: DataFrame, cutoff: date
) -> DataFrame:
    """Build examples for students with attendance data on both sides of an origin date.

    `outcome` is true if attendance from the origin onward is below 80 percent. Rows with
    `is_training` use the training origin; the rest use the cutoff. Only the latter are filtered by
    the roster, which would otherwise leak future information into the choice of training rows.
    """
    profiles = _build_student_profiles(marks, results, cutoff).filter(
        "earlier_days > 0 AND later_days > 0"
    )
    roster = students.selectExpr("student_id", "true AS known")
    profiles = profiles.join(roster, "student_id", "left")
    outcomes = profiles.filter("is_training OR known").selectExpr(
        "*",
        "later_present < 0.8 * later_days AS outcome",
        "absences / earlier_days AS baseline",
    )
    return _to_examples(outcomes)


def build_withdrawal_examples(
    roster: DataFrame, marks: DataFrame, results: DataFrame, cutoff: date
) -> DataFrame:
    """Build examples for students who were active in the last load before an origin date.

    `outcome` is true if the student is not active in the latest load (the latest before the cutoff
    for training rows). Rows with `is_training` use the training origin; the rest use the cutoff.
    """
    loads = _expand_by_origin(
        roster.filter("student_id IS NOT NULL"), "ingested_at", cutoff
    )
    boundary_loads = loads.groupBy("is_training").agg(
        expr("max(ingested_at) FILTER (WHERE ingested_at < origin) AS first_load"),
        expr("max(ingested_at) AS last_load"),
    )
    load_timestamp = expr("explode(array_distinct(array(first_load, last_load)))")
    boundary_loads = boundary_loads.withColumn("ingested_at", load_timestamp)
    # Safe to broadcast: `boundary_loads` has at most four rows, two loads for each of two origins.
    snapshots = roster.drop("source_file").join(
        broadcast(boundary_loads), "ingested_at", "left_semi"
    )
    outcomes = (
        deduplicate_per_load(snapshots, STUDENTS)
        .filter("enrollment_status = 'ACTIVE'")
        .join(broadcast(boundary_loads), "ingested_at")
        .groupBy("student_id", "is_training")
        .agg(
            expr("bool_or(ingested_at = first_load) AS was_active"),
            expr("bool_and(ingested_at <> last_load) AS outcome"),
        )
        .filter("was_active")
    )
    absence_rates = (
        marks.filter(col("attendance_date") < cutoff)
        .groupBy("student_id")
        .agg(expr("count_if(NOT is_present) / count(*) AS baseline"))
    )
    return _to_examples(
        outcomes.join(
            _build_student_profiles(marks, results, cutoff),
            ["student_id", "is_training"],
            "left",
        )
        .join(absence_rates, "student_id", "left")
        .fillna({"baseline": 0.0})
    )


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression to the training examples."""
    train_df = examples.filter("is_training").selectExpr(
        *_FEATURES, "double(outcome) AS label"
    )
    prior_df = create_literal_df(
        examples.sparkSession, _PRIOR_EXAMPLES, dict(train_df.dtypes)
    )
    regression = LogisticRegression(regParam=0.003)
    return LinearModel.fit(regression, train_df.unionByName(prior_df), _FEATURES)


def score_examples(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return `outcome`, `baseline` and predicted `risk` for each student at the cutoff."""
    test_df = examples.filter("NOT is_training")
    return test_df.select("student_id", "outcome", "baseline", _risk_probability(model))


def predict_risk_as_of(
    day: date,
    model: LinearModel,
    students: DataFrame,
    marks: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Predict each student's `risk` from data before `day`, without requiring known outcomes."""
    profiles = _build_student_profiles(marks, results, day).filter("NOT is_training")
    features_df = _with_features(students.join(profiles, "student_id", "left"))
    return features_df.select("student_id", "class_id", _risk_probability(model))


def _risk_probability(model: LinearModel) -> Column:
    return (1 / (1 + exp(-model.value(_FEATURES)))).alias("risk")


def _expand_by_origin(df: DataFrame, time_column: str, cutoff: date) -> DataFrame:
    """Duplicate rows for each `origin`, restricting training rows to before the cutoff."""
    origins = (
        f"stack(2, true, DATE '{cutoff - _TRAINING_WINDOW}', false, DATE '{cutoff}')"
    )
    expanded_df = df.selectExpr("*", f"{origins} AS (is_training, origin)")
    return expanded_df.filter(f"NOT is_training OR {time_column} < DATE '{cutoff}'")


def _build_student_profiles(
    marks: DataFrame, results: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate prior attendance and scores, and subsequent attendance, per student and origin."""
    decay_weight = (
        f"IF(date < origin, pow(0.5, datediff(origin, date) / {_HALF_LIFE_DAYS}), 0)"
    )
    attendance = (
        _expand_by_origin(unpack_days(pack_student_months(marks)), "date", cutoff)
        .groupBy("student_id", "is_training")
        .agg(
            expr("count_if(date < origin) AS earlier_days"),
            expr("count_if(date < origin AND NOT is_present) AS absences"),
            expr(f"sum({decay_weight}) AS recent_days"),
            expr(f"sum(IF(is_present, 0, {decay_weight})) AS recent_absences"),
            expr("count_if(date >= origin) AS later_days"),
            expr("count_if(date >= origin AND is_present) AS later_present"),
        )
    )
    scores = (
        _expand_by_origin(results, "assessment_date", cutoff)
        .filter("assessment_date < origin AND score_percentage BETWEEN 0 AND 100")
        .groupBy("student_id", "is_training")
        .agg(expr("avg(double(score_percentage)) AS mean_score"))
    )
    return attendance.join(scores, ["student_id", "is_training"], "left")


def _to_examples(profiles: DataFrame) -> DataFrame:
    features_df = _with_features(profiles)
    return features_df.select(
        "student_id", "is_training", "outcome", "baseline", *_FEATURES
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add features. Absence rates are shrunk toward the prior; a square root dampens outliers."""
    counts = profiles.fillna(
        0, ["earlier_days", "absences", "recent_days", "recent_absences"]
    )
    smoothed_rate = f"(absences + {_PRIOR_ABSENCE_RATE * _PRIOR_DAYS}D) / (earlier_days + {_PRIOR_DAYS})"
    return counts.selectExpr(
        "* EXCEPT (mean_score)",
        f"sqrt({smoothed_rate}) AS absence",
        f"sqrt((recent_absences + {smoothed_rate}) / (recent_days + 1)) AS recent_absence",
        f"coalesce(mean_score, {_PRIOR_SCORE}) AS mean_score",
    )
