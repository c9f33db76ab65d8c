"""Evaluate model predictions against a simple baseline on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.models.stored import JsonModelMixin
from rollbook.operators.histograms import with_cumulative_counts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MetricComparison(JsonModelMixin):
    """Metric values for a model and its baseline; None if the metric is undefined for the data."""

    file_name = "quality.json"

    metric: str
    model: float | None
    baseline: float | None

    def report(self, spark: SparkSession, model_dir: str) -> None:
        """Log the metric values and save them in the model directory."""
        log.info(
            "%s: %s, against %s for the baseline",
            self.metric,
            self.model,
            self.baseline,
        )
        self.save(spark, model_dir)


def root_mean_squared_error(
    df: DataFrame, label_col: str, prediction_col: str, weight: str = "1"
) -> MetricComparison:
    """Compute the weighted RMSE of `prediction_col` and the `baseline` column."""
    rmse_exprs = [
        f"sqrt(sum({weight} * pow({name} - {label_col}, 2)) / sum({weight}))"
        for name in (prediction_col, "baseline")
    ]
    return MetricComparison(
        "root mean squared error", *df.selectExpr(*rmse_exprs).first()
    )


def area_under_roc(
    df: DataFrame, label_col: str, prediction_col: str
) -> MetricComparison:
    """Compute the ROC AUC of `prediction_col` and the `baseline` column.

    Ties count as half. Both columns are probabilities and are rounded to five decimal places, so
    ranks come from a histogram of at most 100,001 bins without sorting the input rows.
    """
    scores = df.selectExpr(
        label_col,
        f"stack(2, 'model', {prediction_col}, 'baseline', baseline) AS (scorer, score)",
    )
    histogram = scores.groupBy("scorer", expr("round(score, 5) AS score")).agg(
        expr("count(*) AS frequency"),
        expr(f"double(count_if({label_col})) AS positives"),
    )
    u_statistic = (
        "sum(positives * (below + frequency / 2)) - pow(sum(positives), 2) / 2"
    )
    total_pairs = "sum(positives) * sum(frequency - positives)"
    auc_df = (
        with_cumulative_counts(histogram, ["scorer"], "score")
        .groupBy("scorer")
        .agg(expr(f"try_divide({u_statistic}, {total_pairs})"))
    )
    auc_by_scorer = dict(auc_df.collect())
    return MetricComparison(
        "area under the ROC curve",
        auc_by_scorer.get("model"),
        auc_by_scorer.get("baseline"),
    )
