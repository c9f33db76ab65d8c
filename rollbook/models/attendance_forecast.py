"""Forecast each class's attendance rate one school day ahead.

Absences are autocorrelated and have weekly seasonality, so the model is a linear regression on the
class's cumulative rate, its rates on recent school days, and the day of the week.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, lag, least, lit

from rollbook.models.stored import LinearModel
from rollbook.operators.frames import union_all

# Smoothing for classes with little history: add this many student-days at the prior rate.
_PRIOR_RATE = 0.9
_PRIOR_STUDENT_DAYS = 50

_FEATURES = (
    "rate_so_far",
    "last_surprise",
    "fresh_surprise",
    "week_surprise",
    "is_monday",
    "is_friday",
)


def build_forecast_examples(register_days: DataFrame) -> DataFrame:
    """Return each recorded class-day with `actual_rate` and features from earlier dates only."""
    class_window = Window.partitionBy("class_id").orderBy("date")
    history_window = class_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_rates = register_days.selectExpr(
        "class_id",
        "date",
        "students_with_attendance AS students",
        "present_count",
        "present_count / students_with_attendance AS actual_rate",
    )
    cumulative_present = (
        F.sum("present_count").over(history_window) + _PRIOR_RATE * _PRIOR_STUDENT_DAYS
    )
    cumulative_students = F.sum("students").over(history_window) + _PRIOR_STUDENT_DAYS
    history = daily_rates.withColumns(
        {
            "rate_so_far": coalesce(
                cumulative_present / cumulative_students, lit(_PRIOR_RATE)
            ),
            "last_rate": lag("actual_rate").over(class_window),
            "last_date": lag("date").over(class_window),
            "week_rate": avg("actual_rate").over(class_window.rowsBetween(-5, -1)),
        }
    )
    return history.selectExpr(
        *daily_rates.columns,
        "rate_so_far",
        "coalesce(last_rate - rate_so_far, 0) AS last_surprise",
        "coalesce((last_rate - rate_so_far) / datediff(date, last_date), 0) AS fresh_surprise",
        "coalesce(week_rate - rate_so_far, 0) AS week_surprise",
        "double(weekday(date) = 0) AS is_monday",
        "double(weekday(date) = 4) AS is_friday",
    )


def fit_forecast_model(train_df: DataFrame) -> LinearModel:
    """Fit the regression in one pass, weighting each class-day by its student count."""
    regression = LinearRegression(
        labelCol="actual_rate", weightCol="students", regParam=1e-4
    )
    return LinearModel.fit(regression, train_df, _FEATURES)


def forecast_from_cutoff(
    model: LinearModel, examples: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast class-days on or after the cutoff, using the pre-cutoff rate as `baseline`."""
    train_df = examples.filter(col("date") < cutoff)
    rate = expr("sum(present_count) / sum(students) AS class_rate")
    test_df = examples.filter(col("date") >= cutoff)
    return test_df.join(
        train_df.groupBy("class_id").agg(rate), "class_id", "left"
    ).select(
        "class_id",
        "date",
        "students",
        "actual_rate",
        coalesce("class_rate", train_df.agg(rate).scalar()).alias("baseline"),
        _forecast_column(model),
    )


def forecast_for_day(
    day: date, model: LinearModel, register_days: DataFrame
) -> DataFrame:
    """Forecast `day`, which may be in the future, for each class with earlier attendance data."""
    history = register_days.filter(col("date") < day)
    target_rows = history.select("class_id", lit(day).alias("date")).distinct()
    examples = build_forecast_examples(union_all([history, target_rows]))
    return examples.filter(col("date") == day).select(
        "class_id", "date", _forecast_column(model)
    )


def _forecast_column(model: LinearModel) -> Column:
    return least(greatest(model.value(_FEATURES), lit(0)), lit(1)).alias("forecast")
