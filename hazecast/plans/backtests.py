"""Jobs that evaluate and compare the backtest runs in ``prediction_log`` and ``model_runs``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import backtests, metrics
from hazecast.operators.metrics import (
    CLASSIFICATION_METRICS,
    SEVERE_COUNTS,
    REGRESSION_METRICS,
)
from hazecast.sources.tables import Tables


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the logged AQI predictions of each run and fold."""
    tables = Tables(spark, data_dir)
    scores = backtests.value_runs(
        tables.read("prediction_log"), tables.read("model_runs")
    )
    return scores.select(
        "run_id", "fold", "n_rows", *REGRESSION_METRICS, "rmse_minus_mae"
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and Severe recall for the logged category predictions of each run and fold."""
    tables = Tables(spark, data_dir)
    scores = backtests.category_runs(
        tables.read("prediction_log"), tables.read("model_runs"), tables.scale
    )
    return scores.select(
        "run_id", "fold", "n_rows", "accuracy", *CLASSIFICATION_METRICS
    )


def regression_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regression runs on the holdout set and compare each with the persistence baseline."""
    tables = Tables(spark, data_dir)
    holdout = backtests.holdout_rows(tables.read("prediction_log"))
    return backtests.value_scoreboard(
        backtests.value_runs(holdout, tables.read("model_runs"))
    )


def classification_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classification runs on the holdout set, counting Severe days detected, missed or predicted as safe."""
    tables = Tables(spark, data_dir)
    holdout = backtests.holdout_rows(tables.read("prediction_log"))
    scores = backtests.category_runs(holdout, tables.read("model_runs"), tables.scale)
    return scores.select(
        "run_id",
        "model",
        "balanced",
        "setting",
        *CLASSIFICATION_METRICS,
        *SEVERE_COUNTS,
    )


def _evaluate_classification_runs(
    tables: Tables, metric_fn: Callable[..., DataFrame]
) -> DataFrame:
    holdout = backtests.holdout_rows(tables.read("prediction_log"))
    report = metric_fn(
        holdout, ["run_id"], "actual_bucket", "predicted_bucket", tables.scale
    )
    return backtests.of_task(report, tables.read("model_runs"), "category").select(
        *report.columns
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support on the holdout set for each classification run."""
    return _evaluate_classification_runs(Tables(spark, data_dir), metrics.class_report)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for each classification run, with classes ordered by severity."""
    return _evaluate_classification_runs(
        Tables(spark, data_dir), metrics.confusion_matrix
    )


def balancing_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's gain in Severe recall and loss in weighted F1 from class weighting."""
    tables = Tables(spark, data_dir)
    validation = backtests.validation_rows(tables.read("prediction_log"))
    return backtests.balancing_tradeoff(
        backtests.category_runs(validation, tables.read("model_runs"), tables.scale)
    )


def tuning_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each tuned model's best logged hyperparameters by cross-validation and report the lift over defaults."""
    tables = Tables(spark, data_dir)
    validation = backtests.validation_rows(tables.read("prediction_log"))
    runs = tables.read("model_runs")
    return backtests.tuning_lift(
        backtests.value_runs(validation, runs),
        backtests.category_runs(validation, runs, tables.scale),
    )
