"""Score the current tables with a saved model, without retraining.

`model_dir` is the directory where one of this package's queries saved its model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.layers.access import open_layers
from rollbook.models.attendance_forecast import forecast_for_day
from rollbook.models.expected_scores import ScoreModel
from rollbook.models.segments import SegmentationModel, build_student_features
from rollbook.models.stored import LinearModel
from rollbook.models.student_risk import predict_risk_as_of
from rollbook.schemas import FACT_ASSESSMENTS


def student_risks(
    spark: SparkSession, location: str, model_dir: str, day: date
) -> DataFrame:
    """Score each active student as of `day` with a saved low-attendance or withdrawal model."""
    layers = open_layers(spark, location)
    model = LinearModel.load(spark, model_dir)
    return predict_risk_as_of(
        day, model, layers.students.filter("is_active"), layers.marks, layers.results
    )


def class_forecasts(
    spark: SparkSession, location: str, model_dir: str, day: date
) -> DataFrame:
    """Forecast each class's attendance rate on `day`."""
    register_days = open_layers(spark, location).register_days()
    return forecast_for_day(day, LinearModel.load(spark, model_dir), register_days)


def expected_scores(
    spark: SparkSession, location: str, model_dir: str, day: date
) -> DataFrame:
    """Return assessment results on or after `day` with their predicted scores."""
    results = open_layers(spark, location).table(FACT_ASSESSMENTS)
    return ScoreModel.load(spark, model_dir).predict(
        results.filter(col("assessment_date") >= day)
    )


def assign_current_segments(
    spark: SparkSession, location: str, model_dir: str
) -> DataFrame:
    """Assign active students, including new ones, to the nearest saved segment."""
    students = build_student_features(open_layers(spark, location))
    return SegmentationModel.load(spark, model_dir).assign(students)
