"""Model selection: fit candidates on the same folds, score them and select the best."""

from __future__ import annotations

import itertools
import logging
import random
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hazecast.functions.aqi import severity_to_category, category_to_severity
from hazecast.models.training import SEED, Folds, Learner, TrainingSet
from hazecast.operators import metrics
from hazecast.operators.ordering import with_ranking
from hazecast.operators.reshape import union_all
from hazecast.session import run_in_parallel, materialize
from hazecast.standard import CategoryScale

log = logging.getLogger(__name__)


class Candidate(NamedTuple):
    """A learner and the label columns that identify it in reports."""

    labels: Mapping[str, Any]
    learner: Learner


def make_candidates(learners: Mapping[str, Learner], **labels: Any) -> list[Candidate]:
    """Build a candidate for each learner, labelled with its ``model`` name and any extra ``labels``."""
    return [
        Candidate({"model": name, **labels}, learner)
        for name, learner in learners.items()
    ]


@dataclass(frozen=True)
class PersistenceBaseline:
    """A baseline that predicts today's values for tomorrow. Implements both the learner and model protocols."""

    scale: CategoryScale

    def fit(self, training: TrainingSet) -> PersistenceBaseline:
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        columns = {
            "predicted_aqi": col("aqi"),
            "predicted_severity": category_to_severity("aqi_bucket", self.scale),
        }
        return df.withColumns(columns)


def _evaluate_candidates(
    folds: Folds,
    candidates: Sequence[Candidate],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fit the distinct learners in parallel and return each candidate's summarised predictions with its labels."""

    def evaluate(learner: Learner) -> DataFrame:
        start_time = time.monotonic()
        model = learner.fit(folds.training)
        seconds_per_fold = (time.monotonic() - start_time) / len(folds.training.folds)
        log.info("Fitted %s in %.2f s per fold", learner, seconds_per_fold)
        return summarise(model.predict(folds.validation)).withColumn(
            "fit_seconds", lit(seconds_per_fold)
        )

    # Candidates are listed from cheapest to most expensive, so reverse them to start the slowest fits first.
    learners = list(
        dict.fromkeys(candidate.learner for candidate in reversed(candidates))
    )
    results = dict(
        zip(
            learners,
            run_in_parallel(folds.validation.sparkSession, evaluate, learners),
            strict=True,
        )
    )
    return union_all(
        results[learner].select(
            *(lit(value).alias(name) for name, value in labels.items()), "*"
        )
        for labels, learner in candidates
    )


def with_predicted_bucket(predictions: DataFrame, scale: CategoryScale) -> DataFrame:
    """Add ``predicted_bucket``, the category name for ``predicted_severity``."""
    return predictions.withColumn(
        "predicted_bucket", severity_to_category("predicted_severity", scale)
    )


def predict_categories(
    folds: Folds, candidates: Sequence[Candidate], scale: CategoryScale
) -> DataFrame:
    """Return each classifier's ``predicted_bucket`` for every validation row. Fit errors propagate."""
    return _evaluate_candidates(
        folds, candidates, lambda df: with_predicted_bucket(df, scale).drop("inputs")
    )


def score_regressors(folds: Folds, candidates: Sequence[Candidate]) -> DataFrame:
    """Return each regressor's metrics and ``fit_seconds`` per fold. Fit errors propagate."""

    def score(predictions: DataFrame) -> DataFrame:
        return materialize(
            metrics.regression_metrics(
                predictions, ["fold"], "target_aqi", "predicted_aqi"
            )
        )

    return _evaluate_candidates(folds, candidates, score)


def score_classifiers(
    folds: Folds, candidates: Sequence[Candidate], scale: CategoryScale
) -> DataFrame:
    """Return each classifier's metrics and ``fit_seconds`` per fold. Fit errors propagate."""

    def score(df: DataFrame) -> DataFrame:
        predictions = with_predicted_bucket(df, scale)
        return materialize(
            metrics.classification_metrics(
                predictions, ["fold"], "target_bucket", "predicted_bucket", scale
            )
        )

    return _evaluate_candidates(folds, candidates, score)


def _build_leaderboard(
    fold_scores: DataFrame, candidates: Sequence[Candidate], metric_names: Sequence[str]
) -> DataFrame:
    leaderboard = metrics.mean_over_folds(
        fold_scores, list(candidates[0].labels), [*metric_names, "fit_seconds"]
    )
    return leaderboard.withColumnRenamed("cv_fit_seconds", "mean_fit_seconds")


def cross_validate_regressors(
    folds: Folds, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return one row per regressor with its metrics and fit time averaged across folds."""
    return _build_leaderboard(
        score_regressors(folds, candidates), candidates, metrics.REGRESSION_METRICS
    )


def cross_validate_classifiers(
    folds: Folds, candidates: Sequence[Candidate], scale: CategoryScale
) -> DataFrame:
    """Return one row per classifier with its metrics and fit time averaged across folds."""
    return _build_leaderboard(
        score_classifiers(folds, candidates, scale),
        candidates,
        metrics.CLASSIFICATION_METRICS,
    )


def grid(learner: Learner, space: Mapping[str, Sequence[Any]]) -> list[Candidate]:
    """Build a candidate from ``learner`` for each hyperparameter combination in ``space``, labelled with its values."""
    param_grid = (
        dict(zip(space, values, strict=True))
        for values in itertools.product(*space.values())
    )
    return [Candidate(params, replace(learner, **params)) for params in param_grid]


def random_draws(
    learner: Learner,
    space: Mapping[str, Sequence[Any]],
    n_settings: int,
    seed: int = SEED,
) -> list[Candidate]:
    """Sample ``n_settings`` candidates from the :func:`grid` without replacement, or all if there are fewer."""
    candidates = grid(learner, space)
    return random.Random(seed).sample(candidates, min(n_settings, len(candidates)))


def choose_best(
    leaderboard: DataFrame, candidates: Sequence[Candidate], order_by: Column
) -> tuple[DataFrame, Learner]:
    """Return the leaderboard with ``ranking`` and ``is_best`` added, and the best learner.

    ``order_by`` must sort the best candidate first. Ties go to the smaller hyperparameter values.
    """
    labels = list(candidates[0].labels)
    ranked = materialize(
        with_ranking(leaderboard, order_by, *labels).withColumn(
            "is_best", col("ranking") == 1
        )
    )
    best_labels = ranked.where("is_best").select(*labels).first().asDict()
    return ranked, next(
        candidate.learner for candidate in candidates if candidate.labels == best_labels
    )
