"""Preprocessed training and validation sets, and the protocols that learners and models implement.

All folds share one DataFrame and are identified by the ``fold`` column. A learner fits a separate model
per fold and can share Spark passes across folds.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, posexplode, var_pop

from hazecast.functions.aqi import category_to_severity
from hazecast.models.arrays import fold_parameters_literal
from hazecast.models.preparation import Preparation
from hazecast.operators.quality import DataQualityError
from hazecast.schemas import CITY_DAY_KEY, LOCATION_KEY
from hazecast.session import materialize, ship_package
from hazecast.standard import SEVERITIES, CategoryScale

Shared = TypeVar("Shared")

SEED = 42
SINGLE_FOLD_ID = 1
ROW_KEY = ("fold", *CITY_DAY_KEY)


class TrainingSet:
    """Training rows with the :data:`ROW_KEY`, ``inputs``, ``target_aqi`` and ``target_severity`` columns."""

    def __init__(self, rows: DataFrame, class_counts: Mapping[int, np.ndarray]) -> None:
        ship_package(rows.sparkSession)
        self.rows = rows
        self.class_counts = class_counts
        self.n_rows = {fold: int(counts.sum()) for fold, counts in class_counts.items()}
        self.classes = {
            fold: np.flatnonzero(counts).tolist()
            for fold, counts in class_counts.items()
        }
        self.folds = list(class_counts)
        self._shared: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def weight(self, balanced: bool) -> Column:
        """Return the sample weight: 1, or if ``balanced``, a weight that equalises class totals within each fold."""
        if not balanced:
            return lit(1.0)
        class_weights = {
            fold: self.n_rows[fold] / (len(self.classes[fold]) * np.maximum(counts, 1))
            for fold, counts in self.class_counts.items()
        }
        return fold_parameters_literal(class_weights)[col("target_severity")]

    def shared(self, compute: Callable[..., Shared], *args: Hashable) -> Shared:
        """Cache and return ``compute(self, *args)``. It runs only once, even if learners call it concurrently."""
        cache_key = (compute, *args)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._shared:
                self._shared[cache_key] = compute(self, *args)
            return self._shared[cache_key]


class ClassMoments(NamedTuple):
    """Input means and population variances, with one row per class present in a fold."""

    means: np.ndarray
    variances: np.ndarray


def class_moments(training: TrainingSet) -> dict[int, ClassMoments]:
    """Compute the :class:`ClassMoments` of every fold in a single aggregation."""
    values = training.rows.select(
        "fold", "target_severity", posexplode("inputs").alias("input", "x")
    )
    stats = sorted(
        values.groupBy("fold", "target_severity", "input")
        .agg(avg("x"), var_pop("x"))
        .collect()
    )
    return {
        fold: ClassMoments(
            *np.array([row[-2:] for row in stats if row.fold == fold]).T.reshape(
                2, len(classes), -1
            )
        )
        for fold, classes in training.classes.items()
    }


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_aqi`` or ``predicted_severity`` to rows with the :data:`ROW_KEY` and ``inputs``."""


class Learner(Protocol):
    def fit(self, training: TrainingSet) -> Model:
        """Fit one model per fold."""


@dataclass(frozen=True)
class Folds:
    """The fitted preprocessor, training set and validation set for one time-based split of the features."""

    preparation: Preparation
    training: TrainingSet
    validation: DataFrame


class NoTrainingRowsError(DataQualityError):
    """Raised when there are no training rows to fit a model on."""


def prepare_folds(
    blocks: DataFrame,
    scale: CategoryScale,
    folds: Sequence[int] | None = None,
    is_materialized: bool = False,
) -> Folds:
    """Fit the preprocessor on each fold's training rows, then transform its training and validation rows.

    ``blocks`` are feature rows split by :mod:`hazecast.operators.splits`. By default, every block after
    the first defines a fold. The rows are materialized once and shared by all folds. Set ``is_materialized``
    to skip this if their table is already stored and will not change while the folds are in use.
    Raises if a target is not a known category, or if a fold would train on dates after its validation starts.
    """
    blocks = blocks.drop(*LOCATION_KEY).withColumn(
        "target_severity", category_to_severity("target_bucket", scale)
    )
    blocks = blocks if is_materialized else materialize(blocks)
    class_counts = _class_counts(blocks, folds)
    folds = list(class_counts)
    raw_training = blocks.withColumn("fold", explode(lit(folds))).where("block < fold")
    preprocessor = Preparation.fit(raw_training, folds)
    training = preprocessor.transform(raw_training).select(
        *ROW_KEY, "inputs", "target_aqi", "target_severity"
    )
    raw_validation = blocks.withColumnRenamed("block", "fold").where(
        col("fold").isin(folds)
    )
    validation = preprocessor.transform(raw_validation).select(
        *ROW_KEY, "inputs", "aqi", "aqi_bucket", "target_aqi", "target_bucket"
    )
    return Folds(preprocessor, TrainingSet(training, class_counts), validation)


def _class_counts(
    blocks: DataFrame, folds: Sequence[int] | None
) -> dict[int, np.ndarray]:
    """Count each fold's training rows by severity, validating the blocks in the same pass."""
    aggregations = (
        count("*").alias("n_rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    groups = blocks.groupBy("block", "target_severity").agg(*aggregations).collect()
    if any(group.target_severity is None for group in groups):
        raise DataQualityError("features: a target is not a known category")
    class_counts = {}
    for fold in (
        sorted({group.block for group in groups})[1:] if folds is None else folds
    ):
        train_groups = [group for group in groups if group.block < fold]
        if any(
            train.last > group.first
            for train in train_groups
            for group in groups
            if group.block == fold
        ):
            raise DataQualityError(
                f"features: fold {fold} trains on dates after the start of its validation"
            )
        class_counts[fold] = np.zeros(len(SEVERITIES), dtype=np.int64)
        for group in train_groups:
            class_counts[fold][group.target_severity] += group.n_rows
    if not class_counts or not all(counts.any() for counts in class_counts.values()):
        raise NoTrainingRowsError("features: too few rows to train on")
    return class_counts
