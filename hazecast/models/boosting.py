"""Gradient-boosted trees: MLlib for AQI regression and the histogram booster for AQI category classification."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.models.arrays import to_numpy
from hazecast.models.long_boosting import (
    SPLIT_POINTS,
    BoostingSettings,
    LongBoostedClassifier,
    LongBoostedRegressor,
    LongRegressionModel,
)
from hazecast.models.preparation import INPUTS
from hazecast.models.training import TrainingSet
from hazecast.operators.reshape import union_all
from hazecast.operators.skew import get_max_group_rows
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import run_in_parallel, materialize

_MAX_PARTITION_ROWS = 1_000_000


def _n_partitions(n_rows: int) -> int:
    """Choose few partitions for small folds, since each tree level runs a job, and cap their size for large folds."""
    return max(2, math.isqrt(n_rows) // 80, math.ceil(n_rows / _MAX_PARTITION_ROWS))


def _repartition_deterministically(training: TrainingSet, fold: int) -> DataFrame:
    """Partition and sort a fold's rows by key, since MLlib's sampling depends on partitioning and row order."""
    fold_df = training.rows.where(col("fold") == fold)
    partitioned_df = fold_df.repartition(
        _n_partitions(training.n_rows[fold]), *CITY_DAY_KEY
    )
    return partitioned_df.sortWithinPartitions(*CITY_DAY_KEY)


def _build_regression_examples(training: TrainingSet, fold: int) -> DataFrame:
    fold_df = _repartition_deterministically(training, fold)
    return materialize(
        fold_df.select(
            array_to_vector("inputs").alias("features"),
            col("target_aqi").alias("label"),
        )
    )


@dataclass(frozen=True)
class BoostedRegressionModel:
    """Predicts AQI with one boosted tree ensemble per fold."""

    trees: Mapping[int, GBTRegressionModel]

    def predict(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn("features", array_to_vector("inputs"))
        scored_df = union_all(
            model.transform(features_df.where(col("fold") == fold))
            for fold, model in self.trees.items()
        )
        return scored_df.withColumnRenamed("prediction", "predicted_aqi").drop(
            "features"
        )


def _to_mllib_params(settings: BoostingSettings) -> dict[str, Any]:
    return {
        "maxIter": settings.n_trees,
        "maxDepth": settings.max_depth,
        "maxBins": SPLIT_POINTS,
        "subsamplingRate": settings.row_share,
        "featureSubsetStrategy": (
            "all" if settings.input_share == 1 else str(settings.input_share)
        ),
        "seed": settings.seed,
    }


def _mllib_thresholds(values: np.ndarray, n_expected: float, n_bins: int) -> np.ndarray:
    """Compute MLlib's bin edges for one sampled feature. As in MLlib, any shortfall in sample size counts as zeros."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 0.5:
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= n_bins:
        selected_edges, cum_counts = [], counts.cumsum()
        for edge, rank in zip(
            edges.tolist(),
            ((cum_counts[:-1] + cum_counts[1:]) / 2).tolist(),
            strict=True,
        ):
            if rank > (len(selected_edges) + 1) * n_expected / n_bins:
                selected_edges.append(edge)
        edges = selected_edges
    return np.array(edges)


@dataclass(frozen=True)
class _MllibEdgeFinder:
    """Reproduces MLlib's bin edges, using the same sample of about ``n_bins ** 2`` rows that MLlib would use.

    A larger than expected sample yields a few more bins than requested.
    """

    seed: int

    def __call__(self, training: TrainingSet, n_bins: int) -> dict[int, np.ndarray]:
        spark = training.rows.sparkSession

        def find_fold_edges(fold: int) -> np.ndarray:
            fraction = min(1.0, n_bins**2 / training.n_rows[fold])
            sample_df = _repartition_deterministically(training, fold).select("inputs")
            if fraction < 1:
                # Use the JVM RDD sampler: the Python RDD and DataFrame samplers would select different rows.
                seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
                    self.seed
                ).nextInt()
                sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, seed)
                sample_df = DataFrame(
                    spark._jsparkSession.createDataFrame(
                        sample_rdd, sample_df._jdf.schema()
                    ),
                    spark,
                )
            inputs = to_numpy(sample_df.toArrow()["inputs"])
            edges = [
                _mllib_thresholds(values, fraction * training.n_rows[fold], n_bins)
                for values in inputs.T
            ]
            return np.array(
                [
                    np.append(row, np.full(max(map(len, edges)) - len(row), np.inf))
                    for row in edges
                ]
            )

        return dict(
            zip(
                training.folds,
                run_in_parallel(spark, find_fold_edges, training.folds),
                strict=True,
            )
        )


@dataclass(frozen=True)
class _HistogramRegressor(LongBoostedRegressor):
    """Histogram booster matching MLlib: same bins, unregularized leaf means and no shrinkage on the first tree."""

    # Quantize finely enough that rounding is unlikely to affect split selection.
    grid = 2.0**21
    leaf_penalty = 0.0

    @property
    def find_edges(self) -> _MllibEdgeFinder:
        return _MllibEdgeFinder(self.seed)

    def tried_inputs(self, number: int) -> np.ndarray:
        return np.arange(len(INPUTS))

    def rate(self, number: int) -> float:
        return self.learning_rate if number > 1 else 1.0


@dataclass(frozen=True)
class BoostedRegressor(BoostingSettings):
    """Gradient-boosted trees with squared error loss. Defaults to shallow trees and a low learning rate.

    MLlib iterates over one object per row at every tree level, so if a fold exceeds ``spark.hazecast.maxGroupRows``
    and no row or feature subsampling is used, the histogram booster grows the trees by MLlib's rules instead.
    The two implementations can differ only when candidate splits tie.
    """

    def fit(
        self, training: TrainingSet
    ) -> BoostedRegressionModel | LongRegressionModel:
        if self.row_share == self.input_share == 1 and max(
            training.n_rows.values()
        ) > get_max_group_rows(training.rows):
            return _HistogramRegressor(**asdict(self)).fit(training)

        def fit_fold(fold: int) -> GBTRegressionModel:
            # MLlib fits each tree to twice the residual, so halve the step size to match the learning rate.
            booster = GBTRegressor(
                stepSize=self.learning_rate / 2,
                minInstancesPerNode=self.min_leaf_rows,
                **_to_mllib_params(self),
            )
            return booster.fit(training.shared(_build_regression_examples, fold))

        models = run_in_parallel(training.rows.sparkSession, fit_fold, training.folds)
        return BoostedRegressionModel(dict(zip(training.folds, models, strict=True)))


@dataclass(frozen=True)
class BoostedClassifier(LongBoostedClassifier):
    """Gradient-boosted trees with log loss that score all classes jointly.

    MLlib's GBT classifier is binary only, so each pass would need one scan of the data per class.
    The histogram booster needs a single scan.
    """
