"""Persist small fitted models as human-readable JSON files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.storage.paths import SharedPath


class JsonModelMixin:
    """Mixin that saves and loads a dataclass as a single JSON file in a model directory."""

    file_name: ClassVar[str]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the JSON file, raising `FileExistsError` if it already exists."""
        (SharedPath(spark, model_dir) / self.file_name).create_text(
            json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            **json.loads((SharedPath(spark, model_dir) / cls.file_name).read_text())
        )


@dataclass(frozen=True)
class LinearModel(JsonModelMixin):
    """Regression coefficients, fitted with MLlib and applied as a plain column expression."""

    file_name = "weights.json"

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def value(self, features: Sequence[str]) -> Column:
        """Return the linear predictor as a column. `features` must match the training features."""
        if set(features) != self.weights.keys():
            raise ValueError(
                f"this is another kind of model: it weighs {', '.join(self.weights)}"
            )
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, start=lit(self.intercept))
