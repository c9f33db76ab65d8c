"""Predict a student's score in a subject with an additive effects model.

The prediction is the global mean plus subject, student and student-subject interaction effects.
Each effect is the mean residual after the preceding effects, shrunk toward zero for small samples.
Unseen subjects and students have an effect of zero.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from rollbook.functions.exact import to_hundredths
from rollbook.operators.skew import lookup_join
from rollbook.schemas import to_ddl
from rollbook.storage.paths import SharedPath
from rollbook.storage.scratch import materialize


@dataclass(frozen=True)
class _Effect:
    name: str
    key: list[str]
    prior_results: int


_CELL_KEY = ["student_id", "subject"]
_EFFECTS = (
    _Effect("subject_effect", ["subject"], prior_results=20),
    _Effect("student_effect", ["student_id"], prior_results=1),
    _Effect("talent_effect", _CELL_KEY, prior_results=5),
)


@dataclass(frozen=True)
class ScoreModel:
    """A fitted score model. Effects are stored as Parquet because they grow with student count."""

    folder: SharedPath
    mean: float | None

    @classmethod
    def fit(cls, results: DataFrame, model_dir: str) -> ScoreModel:
        """Fit a model to assessment results and save it in a new directory."""
        spark = results.sparkSession
        model_path = SharedPath(spark, model_dir)
        cells = results.groupBy(_CELL_KEY).agg(
            expr("count(*) AS results"),
            expr(f"sum({to_hundredths('score_percentage')}) AS points"),
        )
        cells = materialize(cells)
        mean = cells.selectExpr("sum(points) / sum(results) / 100").first()[0]

        cells = cells.withColumn("explained", lit(mean).cast("double"))
        for effect in _EFFECTS:
            residual_sum = "sum(points / 100 - results * explained)"
            effect_df = cells.groupBy(effect.key).agg(
                expr(
                    f"{residual_sum} / (sum(results) + {effect.prior_results}) AS effect"
                ),
                expr("sum(points) / sum(results) / 100 AS mean_score"),
            )
            effect_df.write.parquet(str(model_path / effect.name))
            cells = _add_effect(cells, effect, model_path)
        (model_path / "mean.json").create_text(json.dumps(mean))
        return cls(model_path, mean)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ScoreModel:
        model_path = SharedPath(spark, model_dir)
        return cls(model_path, json.loads((model_path / "mean.json").read_text()))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and `baseline` (the student's mean score) to student-subject rows.

        Returns no rows if the model was fitted on an empty dataset.
        """
        mean = lit(self.mean).cast("double")
        cells = (
            df.select(_CELL_KEY)
            .distinct()
            .filter(mean.isNotNull())
            .withColumn("explained", mean)
        )
        for effect in _EFFECTS:
            cells = _add_effect(cells, effect, self.folder)
        return lookup_join(df, cells, _CELL_KEY).select(
            *df.columns,
            coalesce("student_effect_mean", mean).alias("baseline"),
            expr("least(greatest(explained, 0), 100) AS predicted"),
        )


def _add_effect(cells: DataFrame, effect: _Effect, model_path: SharedPath) -> DataFrame:
    column_types = dict.fromkeys(effect.key, "string") | {
        "effect": "double",
        "mean_score": "double",
    }
    effect_df = cells.sparkSession.read.schema(to_ddl(column_types)).parquet(
        str(model_path / effect.name)
    )
    return lookup_join(cells, effect_df, effect.key, "left").selectExpr(
        "* EXCEPT (explained, effect, mean_score)",
        "explained + coalesce(effect, 0) AS explained",
        f"mean_score AS {effect.name}_mean",
    )
