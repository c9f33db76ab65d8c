"""Document quality classification using co-training (Blum and Mitchell, COLT 1998).

One classifier uses a document's words and the other its metadata and layout. Both are first trained
on a labelled sample. In each round, both score a new subset of the corpus, and each is retrained
with the other's most confident predictions as pseudo-labels. Finally, each is calibrated on
held-out labelled documents, and their log odds are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    desc,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rollbook.llm.batches import (
    with_arrow_columns,
    build_list_array,
    get_unique_column_name,
)
from rollbook.llm.views import (
    FEATURE_SCHEMA,
    ContentClassifier,
    PageClassifier,
    LogisticModel,
    describe,
    logistic,
    get_view_input_columns,
)
from rollbook.storage.scratch import materialize

_VIEW_CLASSIFIERS = {"content": ContentClassifier, "page": PageClassifier}
_CALIBRATION_FOLDS = 4
_MIN_EXAMPLES_PER_CLASS = 4

Classifiers = Sequence[ContentClassifier | PageClassifier]


@dataclass(frozen=True)
class CriterionModel:
    """The fitted model for one criterion, with a classifier and a calibrator per view."""

    classifiers: Classifiers
    calibrations: Sequence[LogisticModel]
    prior_log_odds: float
    n_pseudo_labels: int

    def chances(self, features: Sequence[pa.Array]) -> np.ndarray:
        """Return pass probabilities. The prior is in every view's log odds but is counted once."""
        views = zip(self.classifiers, self.calibrations, features)
        calibrated = [
            calibrator.log_odds(clf.log_odds(x)[:, None])
            for clf, calibrator, x in views
        ]
        return logistic(sum(calibrated) - (len(calibrated) - 1) * self.prior_log_odds)


QualityModel = Mapping[str, CriterionModel | None]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4_000,
    exchanges: int = 3,
    max_per_class: int = 50,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Co-train both views for each criterion.

    Args:
        labels: `doc_id` and one boolean column per criterion, true where a document passes. Nulls
            are ignored, and a document with conflicting labels fails.
        sample_size: maximum number of labelled documents. A quarter are held out for calibration.
        exchanges: number of pseudo-label exchange rounds. Each document outside the sample is a
            candidate in exactly one round.
        max_per_class: maximum number of pseudo-labels per class that a view contributes per round.
        min_confidence: minimum predicted probability for a pseudo-label.

    A criterion with fewer than four passing or four failing examples is not fitted.
    """
    criteria = [name for name in labels.columns if name != "doc_id"]
    inputs = struct(
        *(
            column.alias(f"input{i}")
            for i, column in enumerate(get_view_input_columns(docs))
        )
    )
    inputs_df = docs.select(
        "doc_id", inputs.alias("inputs"), xxhash64(inputs).alias("draw")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        *(bool_and(name).alias(name) for name in criteria)
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    sample = _features(inputs_df.join(broadcast(sampled_labels), "doc_id"), sample_size)

    learners = {
        name: _CoTrainer(sample, name)
        for name in criteria
        if _has_enough_examples(sample, name)
    }
    unlabelled = inputs_df.join(broadcast(sampled_labels), "doc_id", "left_anti")
    for round_index in range(exchanges if learners else 0):
        pool = unlabelled.filter(pmod("draw", exchanges) == round_index)
        classifiers = [learner.classifiers for learner in learners.values()]
        pseudo_labels = _select_pseudo_labels(
            pool, classifiers, max_per_class, min_confidence
        )
        doc_hashes = {label.draw for label in pseudo_labels}
        if doc_hashes:
            selected_docs = (
                pool.filter(col("draw").isin(doc_hashes))
                .select("draw", "inputs")
                .distinct()
            )
            features = _features(selected_docs, len(doc_hashes))
            for i, learner in enumerate(learners.values()):
                learner.exchange(
                    features, [label for label in pseudo_labels if label.learner == i]
                )
    return {
        name: learners[name].calibrated() if name in learners else None
        for name in criteria
    }


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `<criterion>_score` (pass probability), `score` (the minimum of those) and `kept`.

    Null or whitespace-only text scores 0. Any other text passes criteria that were not fitted.
    Null metadata is treated as a distinct value. All rows are preserved, including duplicates, and
    existing columns with the output names are replaced.
    """

    def score_batch(texts: pa.Array, *metadata: pa.Array) -> list:
        features = describe(texts, *metadata)
        has_words = features[0].value_lengths().to_numpy() > 0
        scores = [
            has_words * (criterion.chances(features) if criterion else 1.0)
            for criterion in model.values()
        ]
        min_score = np.min([has_words * 1.0, *scores], axis=0)
        return [*scores, min_score, min_score >= threshold]

    schema = (
        "".join(f"`{name}_score` double, " for name in model)
        + "score double, kept boolean"
    )
    return with_arrow_columns(docs, get_view_input_columns(docs), score_batch, schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, with their original columns."""
    struct_col = get_unique_column_name(docs, "document")
    scored = score_quality(docs.withColumn(struct_col, struct("*")), model, threshold)
    return scored.filter("kept").select(f"{struct_col}.*")


class _CoTrainer:
    """Co-training state for one criterion: its examples and per-view classifiers."""

    def __init__(self, sample: pa.RecordBatch, name: str):
        self._sample = sample
        self._targets = _targets(sample, name)
        class_indices = [np.flatnonzero(self._targets == target) for target in (0, 1)]
        self._held_out = np.concatenate(
            [indices[::_CALIBRATION_FOLDS] for indices in class_indices]
        )
        self._training = np.setdiff1d(np.concatenate(class_indices), self._held_out)
        self._received: dict[str, list] = {view: [] for view in _VIEW_CLASSIFIERS}
        self.classifiers = [self._fit(view) for view in _VIEW_CLASSIFIERS]

    def exchange(self, features: pa.RecordBatch, pseudo_labels: Sequence) -> None:
        """Retrain each view's classifier with the other view's pseudo-labels."""
        row_by_hash = {
            doc_hash: row for row, doc_hash in enumerate(features["draw"].to_pylist())
        }
        for view_index, view in enumerate(_VIEW_CLASSIFIERS):
            if peer_labels := [
                label for label in pseudo_labels if label.view != view_index
            ]:
                view_features = features[view].take(
                    [row_by_hash[label.draw] for label in peer_labels]
                )
                self._received[view].append(
                    (view_features, [float(label.passes) for label in peer_labels])
                )
                self.classifiers[view_index] = self._fit(view)

    def calibrated(self) -> CriterionModel:
        """Apply Platt scaling. Smoothed targets keep log odds finite under perfect separation."""
        passes = self._targets[self._held_out] == 1
        n_passing = passes.sum()
        n_failing = (~passes).sum()
        smoothed_targets = np.where(
            passes, (n_passing + 1) / (n_passing + 2), 1 / (n_failing + 2)
        )
        calibrations = []
        for view, classifier in zip(_VIEW_CLASSIFIERS, self.classifiers):
            log_odds = classifier.log_odds(self._sample[view].take(self._held_out))
            calibrations.append(
                LogisticModel.fit(log_odds[:, None], smoothed_targets, penalty=1.0)
            )
        n_pseudo_labels = sum(
            len(features)
            for rounds in self._received.values()
            for features, _ in rounds
        )
        prior = np.log(smoothed_targets.sum() / (1 - smoothed_targets).sum())
        return CriterionModel(self.classifiers, calibrations, prior, n_pseudo_labels)

    def _fit(self, view: str) -> ContentClassifier | PageClassifier:
        labelled = (
            self._sample[view].take(self._training),
            self._targets[self._training],
        )
        features, targets = zip(labelled, *self._received[view])
        return _VIEW_CLASSIFIERS[view](
            pa.concat_arrays(features), np.concatenate(targets)
        )


def _targets(sample: pa.RecordBatch, name: str) -> np.ndarray:
    return sample[name].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _has_enough_examples(sample: pa.RecordBatch, name: str) -> bool:
    return all(
        np.sum(_targets(sample, name) == target) >= _MIN_EXAMPLES_PER_CLASS
        for target in (0, 1)
    )


def _features(df: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect both views' features for at most `limit` rows, in a deterministic order."""
    features_df = with_arrow_columns(
        df, _get_struct_fields(df, "inputs"), describe, FEATURE_SCHEMA
    ).drop("inputs")
    sort_columns = [name for name in df.columns if name != "inputs"]
    table = features_df.orderBy(*sort_columns).limit(limit).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _select_pseudo_labels(
    pool: DataFrame,
    classifiers: Sequence[Classifiers],
    max_per_class: int,
    min_confidence: float,
) -> list:
    """Return the most confident predictions per `learner`, `view` and class, keyed by `draw`."""

    def predict_log_odds(*inputs: pa.Array) -> list:
        features = describe(*inputs)
        log_odds = np.column_stack(
            [
                clf.log_odds(x)
                for view_classifiers in classifiers
                for clf, x in zip(view_classifiers, features)
            ]
        )
        return [
            build_list_array(
                np.arange(len(log_odds) + 1) * log_odds.shape[1], log_odds.ravel()
            )
        ]

    scored = with_arrow_columns(
        pool,
        _get_struct_fields(pool, "inputs"),
        predict_log_odds,
        "opinions array<double>",
    )
    predictions = scored.selectExpr(
        "draw", "posexplode(opinions) AS (position, log_odds)"
    )
    candidates = predictions.filter(
        F.abs("log_odds") >= np.log(min_confidence / (1 - min_confidence))
    ).selectExpr(
        f"position div {len(_VIEW_CLASSIFIERS)} AS learner",
        f"position % {len(_VIEW_CLASSIFIERS)} AS view",
        "log_odds > 0 AS passes",
        "draw",
        "round(abs(log_odds), 6) AS certainty",
    )
    confidence_window = Window.partitionBy("learner", "view", "passes").orderBy(
        desc("certainty"), "draw"
    )
    ranked = candidates.distinct().withColumn(
        "rank", row_number().over(confidence_window)
    )
    return sorted(ranked.filter(col("rank") <= max_per_class).collect())


def _get_struct_fields(df: DataFrame, struct_col: str) -> list:
    return [col(struct_col)[name] for name in df.schema[struct_col].dataType.names]
