"""Train, save and apply each model, and evaluate it against its baseline.

`data_dir` is a directory containing the load history. `location` is either such a directory or a
warehouse. Models are saved to `model_dir`, which must not already contain one and defaults to a new
directory under `spark.checkpoint.dir`. Training uses only data from before `cutoff`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.layers.access import DerivedLayers, open_layers
from rollbook.layers.silver import filter_known_students
from rollbook.models import attendance_forecast, student_risk
from rollbook.models.evaluation import area_under_roc, root_mean_squared_error
from rollbook.models.expected_scores import ScoreModel
from rollbook.models.segments import SegmentationModel, build_student_features
from rollbook.schemas import STUDENTS
from rollbook.sources.history import read_history
from rollbook.storage.scratch import materialize, new_scratch_path

CUTOFF = "2025-02-24"


def predict_low_attendance(
    spark: SparkSession,
    location: str,
    cutoff: str = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which students will have attendance below 80 percent from the cutoff onward."""
    layers = open_layers(spark, location)
    examples = student_risk.build_low_attendance_examples(
        layers.students, layers.marks, layers.results, date.fromisoformat(cutoff)
    )
    return _risks(examples, model_dir).withColumnRenamed("outcome", "low_attendance")


def predict_withdrawal(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict withdrawal risk for students who are active at the cutoff."""
    layers = DerivedLayers(spark, data_dir)
    roster = read_history(spark, data_dir, STUDENTS)
    examples = student_risk.build_withdrawal_examples(
        roster, layers.marks, layers.results, date.fromisoformat(cutoff)
    )
    return _risks(examples, model_dir).withColumnRenamed("outcome", "withdrew")


def predict_assessment_scores(
    spark: SparkSession,
    location: str,
    cutoff: str = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Add a predicted score to each result on or after the cutoff to help identify outliers."""
    model_dir = model_dir or new_scratch_path(spark, "model")
    layers = open_layers(spark, location)
    is_before_cutoff = (col("assessment_date") < date.fromisoformat(cutoff)).alias(
        "is_earlier"
    )
    results = layers.results.filter("score_percentage BETWEEN 0 AND 100").select(
        "assessment_id", "student_id", "subject", "score_percentage", is_before_cutoff
    )
    results = materialize(filter_known_students(results, layers.students))

    model = ScoreModel.fit(results.filter("is_earlier"), model_dir)
    predictions = materialize(
        model.predict(results.filter("NOT is_earlier").drop("is_earlier"))
    )
    root_mean_squared_error(predictions, "score_percentage", "predicted").report(
        spark, model_dir
    )
    return predictions


def forecast_class_attendance(
    spark: SparkSession,
    location: str,
    cutoff: str = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast attendance for each class-day on or after the cutoff using its preceding days.

    If there is no attendance data before the cutoff, no model is trained and the result is empty.
    """
    model_dir = model_dir or new_scratch_path(spark, "model")
    cutoff_date = date.fromisoformat(cutoff)
    register_days = open_layers(spark, location).register_days()
    examples = materialize(attendance_forecast.build_forecast_examples(register_days))
    train_df = examples.filter(col("date") < cutoff_date)
    if train_df.isEmpty():
        output_columns = [
            "class_id",
            "date",
            "students",
            "actual_rate",
            "0D AS baseline",
            "0D AS forecast",
        ]
        return train_df.selectExpr(*output_columns)

    model = attendance_forecast.fit_forecast_model(train_df)
    model.save(spark, model_dir)
    forecasts = attendance_forecast.forecast_from_cutoff(model, examples, cutoff_date)
    rmse = root_mean_squared_error(
        forecasts, "actual_rate", "forecast", weight="students"
    )
    rmse.report(spark, model_dir)
    return forecasts


def student_segments(
    spark: SparkSession, location: str, count: int = 4, model_dir: str | None = None
) -> DataFrame:
    """Cluster active students with attendance and results into segments ordered by mean score."""
    students = materialize(build_student_features(open_layers(spark, location)))
    model = SegmentationModel.fit(students, count)
    model.save(spark, model_dir or new_scratch_path(spark, "model"))
    return model.assign(students)


def _risks(examples: DataFrame, model_dir: str | None) -> DataFrame:
    spark = examples.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "model")
    examples = materialize(examples)
    model = student_risk.fit_risk_model(examples)
    model.save(spark, model_dir)
    risk_scores = student_risk.score_examples(model, examples)
    area_under_roc(risk_scores, "outcome", "risk").report(spark, model_dir)
    return risk_scores
