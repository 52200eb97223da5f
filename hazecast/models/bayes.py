"""Gaussian naive Bayes, fitted by a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hazecast.models.arrays import with_predicted_class
from hazecast.models.training import TrainingSet, class_moments


@dataclass(frozen=True)
class GaussianModel:
    """Feature means, feature variances and log priors for each fold and class."""

    means: Mapping[int, np.ndarray]
    variances: Mapping[int, np.ndarray]
    log_priors: Mapping[int, np.ndarray]
    classes: Mapping[int, Sequence[int]]

    def predict(self, df: DataFrame) -> DataFrame:
        return with_predicted_class(df, self.classes, self.log_posteriors)

    def log_posteriors(self, fold: int, inputs: np.ndarray) -> np.ndarray:
        """Return the unnormalized log posterior for each row and class."""
        nll_terms = (inputs[:, None] - self.means[fold]) ** 2 / self.variances[
            fold
        ] + np.log(self.variances[fold])
        return self.log_priors[fold] - nll_terms.sum(axis=2) / 2


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Models each feature as an independent Gaussian within each class. Sample weights are not used.

    ``smoothing`` times the largest feature variance is added to every variance, so a feature that
    is constant within a class still has a valid density.
    """

    smoothing: float = 1e-9

    def fit(self, training: TrainingSet) -> GaussianModel:
        means, variances, log_priors = {}, {}, {}
        for fold, (mean, variance) in training.shared(class_moments).items():
            prior = (
                training.class_counts[fold][training.classes[fold]]
                / training.n_rows[fold]
            )
            max_variance = (prior @ (variance + (mean - prior @ mean) ** 2)).max()
            means[fold], log_priors[fold] = mean, np.log(prior)
            variances[fold] = variance + self.smoothing * (max_variance or 1.0)
        return GaussianModel(means, variances, log_priors, training.classes)
