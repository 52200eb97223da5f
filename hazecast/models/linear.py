"""Ordinary and regularised linear regression.

All of these models are fitted from the second moments of the features and the target. A single pass
over the data therefore covers every fold, model and penalty, and each solution is exact. The intercept
is never penalised, and no further scaling is applied.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazecast.models.arrays import FoldSums, fold_parameters_literal
from hazecast.models.preparation import INPUTS
from hazecast.models.training import TrainingSet

_MAX_ITERATIONS = 100_000
_CONVERGENCE_TOLERANCE = 1e-12
# Directions with less than this fraction of the largest variance are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Each fold's coefficients are the feature weights followed by the intercept."""

    coefficients: Mapping[int, np.ndarray]

    def predict(self, df: DataFrame) -> DataFrame:
        factors = [*(f"inputs[{i}]" for i in range(len(INPUTS))), "1"]
        prediction_sql = " + ".join(
            f"_w.col{index} * {factor}" for index, factor in enumerate(factors, start=1)
        )
        with_weights_df = df.withColumn(
            "_w", fold_parameters_literal(self.coefficients, "struct")
        )
        return with_weights_df.withColumn("predicted_aqi", expr(prediction_sql)).drop(
            "_w"
        )


class Moments(NamedTuple):
    """Means and population covariances of one fold."""

    n_rows: float
    input_means: np.ndarray
    target_mean: float
    between_inputs: np.ndarray
    with_target: np.ndarray


def _compute_moments(training: TrainingSet) -> dict[int, Moments]:
    def compute_gram_matrix(
        _: int, features: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        columns = np.column_stack([np.ones(len(target)), features, target])
        return columns.T @ columns

    def to_moments(gram: np.ndarray) -> Moments:
        n_rows = gram[0, 0]
        means = gram[0, 1:] / n_rows
        covariance = gram[1:, 1:] / n_rows - np.outer(means, means)
        return Moments(
            n_rows, means[:-1], means[-1], covariance[:-1, :-1], covariance[:-1, -1]
        )

    gram_by_fold = FoldSums(training.rows, ["inputs", "target_aqi"])(
        compute_gram_matrix
    )
    return {
        fold: to_moments(gram.reshape(len(INPUTS) + 2, -1))
        for fold, gram in gram_by_fold.items()
    }


class _LinearLearner(ABC):
    @abstractmethod
    def weights(self, moments: Moments) -> np.ndarray:
        """Return the feature weights that minimise this learner's loss."""

    def fit(self, training: TrainingSet) -> LinearModel:
        coefficients = {}
        for fold, moments in training.shared(_compute_moments).items():
            weights = self.weights(moments)
            coefficients[fold] = np.append(
                weights, moments.target_mean - moments.input_means @ weights
            )
        return LinearModel(coefficients)


@dataclass(frozen=True)
class LeastSquares(_LinearLearner):
    """Minimises squared error. The season features are collinear, so the minimum-norm solution is used."""

    def weights(self, moments: Moments) -> np.ndarray:
        return (
            np.linalg.pinv(
                moments.between_inputs, rcond=_VARIANCE_TOLERANCE, hermitian=True
            )
            @ moments.with_target
        )


@dataclass(frozen=True)
class Ridge(_LinearLearner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    alpha: float = 1.0

    def weights(self, moments: Moments) -> np.ndarray:
        penalty = self.alpha / moments.n_rows * np.eye(len(INPUTS))
        return np.linalg.solve(moments.between_inputs + penalty, moments.with_target)


@dataclass(frozen=True)
class ElasticNet(_LinearLearner):
    """Minimises ``MSE / 2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)``.

    With an ``l1_ratio`` of 1 this is the lasso. It is solved by coordinate descent on the covariances
    (Friedman, Hastie and Tibshirani, 2010).
    """

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def weights(self, moments: Moments) -> np.ndarray:
        l1 = self.alpha * self.l1_ratio
        l2 = self.alpha * (1 - self.l1_ratio)
        covariance = moments.between_inputs
        varying_features = np.flatnonzero(np.diag(covariance) > _VARIANCE_TOLERANCE)
        weights = np.zeros(len(INPUTS))
        for _ in range(_MAX_ITERATIONS):
            previous_weights = weights.copy()
            for i in varying_features:
                partial_residual_cov = (
                    moments.with_target[i]
                    - covariance[i] @ weights
                    + covariance[i, i] * weights[i]
                )
                weights[i] = (
                    np.sign(partial_residual_cov)
                    * max(abs(partial_residual_cov) - l1, 0.0)
                    / (covariance[i, i] + l2)
                )
            if np.abs(weights - previous_weights).max() <= _CONVERGENCE_TOLERANCE * max(
                1.0, np.abs(weights).max()
            ):
                return weights
        raise ArithmeticError(f"{self} did not converge in {_MAX_ITERATIONS} sweeps.")
