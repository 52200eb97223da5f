"""Linear classifiers: multinomial logistic regression and support vector machines.

With 25 features the Hessian is small, so the models are fitted with Newton's method. This takes about a
dozen passes over the data, shared by all folds, whereas MLlib's quasi-Newton solver can need hundreds per
fit. On large datasets, solvers warm-start from a related solution and need only the last few passes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.functions.numbers import uniform_hash
from hazecast.models.arrays import (
    FoldSums,
    fold_parameters_literal,
    with_predicted_class,
)
from hazecast.models.preparation import INPUTS
from hazecast.models.training import SEED, TrainingSet
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import materialize

_WIDTH = len(INPUTS) + 1
# Convergence tolerance on the predicted relative loss reduction from a full Newton step.
_CONVERGED = 1e-9
_DAMPING = 1e-9
# Up to this row count, job overhead dominates each pass, so waiting for a warm start saves no time.
_COLD_START_ROWS = 500_000
# Approximate sample size per class for warm-starting a much larger fold.
_SCOUT_ROWS = 40_000

LossTerms = tuple[float, np.ndarray, np.ndarray]


def _add_intercept_column(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([inputs, np.ones(len(inputs))])


@dataclass(frozen=True)
class LinearClassifier:
    """Per-fold linear model with a row of weights and an intercept for each severity seen in training."""

    coefficients: Mapping[int, np.ndarray]
    classes: Mapping[int, Sequence[int]]

    def predict(self, df: DataFrame) -> DataFrame:
        return with_predicted_class(df, self.classes, self.margins)

    def margins(self, fold: int, inputs: np.ndarray) -> np.ndarray:
        return _add_intercept_column(inputs) @ np.transpose(self.coefficients[fold])


class _NewtonSolver:
    """Minimises ``c * loss + sum(w^2) / 2`` for one fold, halving any step that increases the objective."""

    def __init__(
        self, n_classes: int, c: float, start: np.ndarray | None = None
    ) -> None:
        self.c = c
        self.is_penalised = np.tile(np.arange(_WIDTH) < len(INPUTS), n_classes).astype(
            float
        )
        self.best, self.step = np.zeros((2, n_classes * _WIDTH))
        if start is not None:
            self.best = start
        self.best_objective, self.best_sums = np.inf, None
        self.is_done = False

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def under(self, c: float) -> _NewtonSolver:
        """Return a warm-started solver for a new ``c``. The sums don't depend on ``c``, so reusing them saves a pass."""
        solver = _NewtonSolver(len(self.best) // _WIDTH, c, self.best)
        solver.advance(self.best_sums)
        return solver

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, given the summed loss, gradient and Hessian at :attr:`trial`."""
        trial = self.trial
        loss, gradient, hessian = np.split(self.c * sums, [1, 1 + len(trial)])
        objective = loss.item() + self.is_penalised @ trial**2 / 2
        if objective > self.best_objective:
            self.step = self.step / 2
            return
        gradient = gradient + self.is_penalised * trial
        hessian = hessian.reshape(len(trial), -1) + np.diag(self.is_penalised)
        # The loss can be flat along the unpenalised intercepts. Light damping shortens steps without moving the minimum.
        damping = _DAMPING * hessian.diagonal().max() * np.diag(1 - self.is_penalised)
        self.step = -np.linalg.solve(hessian + damping, gradient)
        self.best, self.best_objective, self.best_sums = trial, objective, sums
        self.is_done = -gradient @ self.step <= _CONVERGED * max(objective, 1.0)


def _block_diagonal_hessian(
    design: np.ndarray, second_derivatives: np.ndarray
) -> np.ndarray:
    """Build the Hessian from the second derivatives of losses that each depend on a single class's margin."""
    n_classes = second_derivatives.shape[1]
    hessian = np.zeros((n_classes, _WIDTH, n_classes, _WIDTH))
    for k in range(n_classes):
        hessian[k, :, k] = (design * second_derivatives[:, [k]]).T @ design
    return hessian.reshape(n_classes * _WIDTH, -1)


@dataclass(frozen=True)
class _MarginLearner(ABC):
    """Base class for L2-regularised linear classifiers that minimise ``c * weighted_loss + sum(w^2) / 2``."""

    balanced: bool = False
    c: float = 1.0
    max_passes: int = 1000

    @abstractmethod
    def loss_terms(
        self,
        design: np.ndarray,
        margins: np.ndarray,
        one_hot: np.ndarray,
        weight: np.ndarray,
    ) -> LossTerms:
        """Return a batch's weighted loss, and its gradient and Hessian with respect to the coefficients."""

    def fit(self, training: TrainingSet) -> LinearClassifier:
        solvers = training.shared(_run_solvers, self)
        coefficients = {
            fold: solvers[fold].best.reshape(-1, _WIDTH) for fold in training.folds
        }
        return LinearClassifier(coefficients, training.classes)

    def finish(
        self,
        training: TrainingSet,
        solvers: dict[int, _NewtonSolver],
        df: DataFrame | None = None,
    ) -> dict[int, _NewtonSolver]:
        """Run the solvers until convergence or ``max_passes``, sharing each pass over the data across folds.

        If given, ``df`` replaces the training rows and must have a ``weight`` column.
        """
        df = df or training.rows.withColumn("weight", training.weight(self.balanced))
        aggregator = FoldSums(df, ["inputs", "target_severity", "weight"])
        for _ in range(self.max_passes):
            trials = {
                fold: solver.trial
                for fold, solver in solvers.items()
                if not solver.is_done
            }
            if not trials:
                break
            totals = self._evaluate(aggregator, trials, training.classes)
            for fold in trials:
                solvers[fold].advance(totals[fold])
        return solvers

    def _evaluate(
        self,
        aggregator: FoldSums,
        trials: Mapping[int, np.ndarray],
        classes: Mapping[int, Sequence[int]],
    ) -> dict[int, np.ndarray]:
        def compute_loss_terms(
            fold: int, inputs: np.ndarray, severity: np.ndarray, weight: np.ndarray
        ) -> np.ndarray:
            design = _add_intercept_column(inputs)
            margins = design @ trials[fold].reshape(-1, _WIDTH).T
            terms = self.loss_terms(
                design, margins, severity[:, None] == classes[fold], weight[:, None]
            )
            return np.concatenate([np.ravel(term) for term in terms])

        return aggregator(compute_loss_terms, only=trials)


def _warm_start_from_sample(
    training: TrainingSet, learner: _MarginLearner, fold: int
) -> np.ndarray:
    """Fit initial coefficients on a stratified sample of the fold, weighting rows by inverse sampling fraction."""
    fractions = np.minimum(1, _SCOUT_ROWS / np.maximum(training.class_counts[fold], 1))
    fraction = fold_parameters_literal({fold: fractions})[col("target_severity")]
    sample_df = training.rows.where(
        (col("fold") == fold) & (uniform_hash(SEED, *CITY_DAY_KEY) < fraction)
    )
    weighted_df = materialize(
        sample_df.withColumn("weight", training.weight(learner.balanced) / fraction)
    )
    weighted_df = weighted_df.coalesce(
        weighted_df.sparkSession.sparkContext.defaultParallelism
    )
    solver = _NewtonSolver(len(training.classes[fold]), learner.c)
    # Rows with the same key are sampled together, so a class may be missing. Zero is then the better starting point.
    if weighted_df.select("target_severity").distinct().count() == len(
        training.classes[fold]
    ):
        learner.finish(training, {fold: solver}, weighted_df)
    return solver.best


def _run_solvers(
    training: TrainingSet, learner: _MarginLearner
) -> dict[int, _NewtonSolver]:
    """Run a solver for each fold, using warm starts on large datasets.

    The objective is convex, so the starting point only affects run time. Other values of ``c`` start from the
    ``c=1`` solutions. For ``c=1``, larger folds start from the smallest fold's solution, and the smallest fold
    starts from a fit on a sample if it is also large. Every solver finishes on all rows of its fold.
    """
    classes = training.classes
    solvers = {
        fold: _NewtonSolver(len(fold_classes), learner.c)
        for fold, fold_classes in classes.items()
    }
    if sum(training.n_rows.values()) <= _COLD_START_ROWS:
        return learner.finish(training, solvers)
    if learner.c != 1:
        default_solvers = training.shared(_run_solvers, replace(learner, c=1.0))
        return learner.finish(
            training,
            {fold: solver.under(learner.c) for fold, solver in default_solvers.items()},
        )
    smallest_fold, *other_folds = sorted(training.folds, key=training.n_rows.get)
    if training.n_rows[smallest_fold] > 2 * _SCOUT_ROWS * len(classes[smallest_fold]):
        solvers[smallest_fold].best = _warm_start_from_sample(
            training, learner, smallest_fold
        )
    warm_start = learner.finish(training, {smallest_fold: solvers[smallest_fold]})[
        smallest_fold
    ].best
    for fold in other_folds:
        if classes[fold] == classes[smallest_fold]:
            solvers[fold] = _NewtonSolver(len(classes[fold]), learner.c, warm_start)
    return learner.finish(training, solvers)


@dataclass(frozen=True)
class Logistic(_MarginLearner):
    """Multinomial logistic regression over the classes seen in training."""

    def loss_terms(
        self,
        design: np.ndarray,
        margins: np.ndarray,
        one_hot: np.ndarray,
        weight: np.ndarray,
    ) -> LossTerms:
        shifted = margins - margins.max(axis=1, keepdims=True)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
        probs = np.exp(log_probs)
        scaled_design = (
            (np.sqrt(weight) * probs)[:, :, None] * design[:, None, :]
        ).reshape(len(design), -1)
        hessian = -(scaled_design.T @ scaled_design)
        # Class probabilities sum to one, so each diagonal block can be derived from the off-diagonal blocks.
        blocks = hessian.reshape(2 * (probs.shape[1], _WIDTH))
        class_indices = np.arange(probs.shape[1])
        blocks[class_indices, :, class_indices] -= blocks.sum(axis=2)
        return (
            -(weight * log_probs)[one_hot].sum(),
            (weight * (probs - one_hot)).T @ design,
            hessian,
        )


@dataclass(frozen=True)
class LinearSvm(_MarginLearner):
    """One-vs-rest linear SVM with squared hinge loss."""

    max_passes: int = 2000

    def loss_terms(
        self,
        design: np.ndarray,
        margins: np.ndarray,
        one_hot: np.ndarray,
        weight: np.ndarray,
    ) -> LossTerms:
        signed_labels = np.where(one_hot, 1.0, -1.0)
        hinge = np.maximum(1 - signed_labels * margins, 0)
        return (
            (weight * hinge**2).sum(),
            (-2 * weight * signed_labels * hinge).T @ design,
            _block_diagonal_hessian(design, 2 * weight * (hinge > 0)),
        )
