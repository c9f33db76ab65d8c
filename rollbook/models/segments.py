"""Segment students by attendance and scores using k-means clustering."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    element_at,
    expr,
    hypot,
    lit,
    struct,
)

from rollbook.layers.access import Layers
from rollbook.models.stored import JsonModelMixin
from rollbook.session import run_in_parallel
from rollbook.storage.scratch import materialize

_FEATURES = ("attendance_rate", "avg_score")
_MAX_ATTEMPTS = 20
_NUM_INITIALIZATIONS = 3
_SINGLE_CENTROID = [[0.0, 0.0]]


@dataclass(frozen=True)
class SegmentationModel(JsonModelMixin):
    """A fitted k-means model. Pairs are (attendance rate, mean score), listed in segment order.

    Attributes:
        scales: Scale factor for each feature; 0 for a constant feature.
        centres: Centroids in scaled feature space. Students are assigned to the nearest one.
        means: Unscaled feature means of each segment at training time.
    """

    file_name = "segments.json"

    scales: list[float]
    centres: list[list[float]]
    means: list[list[float]]

    @classmethod
    def fit(cls, students: DataFrame, k: int) -> SegmentationModel:
        """Fit `k` segments, capped at the number of distinct points.

        Features have two decimal places, so running k-means on distinct points weighted by student
        count keeps its cost bounded as the number of students grows.
        """
        points = materialize(
            students.groupBy(*_FEATURES).agg(expr("double(count(*)) AS weight"))
        )
        n_points, *scales = points.agg(
            count("*"), *map(_scale_factor, _FEATURES)
        ).first()
        if not n_points:
            return cls(scales, _SINGLE_CENTROID, means=[[None, None]])
        mean_exprs = [
            expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in _FEATURES
        ]
        k = min(k, n_points)

        # Retry because k-means occasionally produces an empty cluster.
        for attempt in range(_MAX_ATTEMPTS):
            model = cls(scales, _fit_k_means(points, scales, k, attempt), means=[])
            clusters = (
                points.groupBy(model._nearest().alias("index"))
                .agg(*mean_exprs)
                .collect()
            )
            if len(clusters) == k:
                clusters.sort(key=lambda row: (row.avg_score, row.attendance_rate))
                centroids = [model.centres[row["index"]] for row in clusters]
                return replace(
                    model, centres=centroids, means=[list(row[1:]) for row in clusters]
                )
        raise RuntimeError(
            f"k-means did not find {k} segments in {_MAX_ATTEMPTS} attempts"
        )

    def assign(self, students: DataFrame) -> DataFrame:
        """Add the 1-based `segment` and its `centre_attendance` and `centre_score`."""
        segment_means = element_at(
            lit(self.means).cast("array<array<double>>"), col("segment")
        )
        return students.withColumn("segment", self._nearest() + 1).withColumns(
            {"centre_attendance": segment_means[0], "centre_score": segment_means[1]}
        )

    def _nearest(self) -> Column:
        """Return the index of the nearest centroid.

        Ties are broken by coordinates, so renumbering segments does not change their membership.
        """
        x, y = _scale_features(self.scales)
        candidates = [
            struct(
                hypot(x - centroid[0], y - centroid[1]),
                lit(centroid),
                lit(index).alias("index"),
            )
            for index, centroid in enumerate(self.centres)
        ]
        return array_min(array(candidates))["index"]


def build_student_features(layers: Layers) -> DataFrame:
    """Return clustering features for active students with both attendance and assessment data."""
    students_with_data = layers.student_summary.filter(
        "total_attendance_days > 0 AND total_assessments > 0"
    )
    active_students = students_with_data.join(
        layers.students.filter("is_active"), "student_id", "left_semi"
    )
    return active_students.select("student_id", *_FEATURES)


def _scale_factor(name: str) -> Column:
    """Build an aggregate for a feature's inverse population standard deviation (0 if constant)."""
    mean = f"sum(weight * {name}) / sum(weight)"
    variance = f"sum(weight * {name} * {name}) / sum(weight) - pow({mean}, 2)"
    return expr(
        f"IF(min({name}) < max({name}) AND {variance} > 0, pow({variance}, -0.5), 0)"
    )


def _scale_features(scales: list[float]) -> list[Column]:
    return [col(name).cast("double") * scale for name, scale in zip(_FEATURES, scales)]


def _fit_k_means(
    points: DataFrame, scales: list[float], k: int, attempt: int
) -> list[list[float]]:
    """Return the lowest-cost centroids of several runs, since one run may converge on outliers."""
    if k < 2:
        return _SINGLE_CENTROID
    features = points.withColumn(
        "features", array_to_vector(array(_scale_features(scales)))
    )

    def fit(seed: int) -> KMeansModel:
        init_mode = "random" if seed else "k-means||"
        params = {"weightCol": "weight", "maxIter": 100, "tol": 2e-3}
        return KMeans(k=k, initMode=init_mode, seed=seed, **params).fit(features)

    seeds = range(attempt * _NUM_INITIALIZATIONS, (attempt + 1) * _NUM_INITIALIZATIONS)
    models = run_in_parallel(
        points.sparkSession, [partial(fit, seed) for seed in seeds]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
