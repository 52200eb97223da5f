"""Jobs that fit models on the training period and evaluate them on the subsequent hold-out period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    create_map,
    lit,
    sqrt,
    when,
)
from pyspark.sql.types import StructType

from hazecast.models import roster, selection
from hazecast.models.linear import Ridge
from hazecast.models.neighbours import NearestNeighbours
from hazecast.models.selection import Candidate, PersistenceBaseline
from hazecast.models.training import (
    SINGLE_FOLD_ID,
    Folds,
    Learner,
    NoTrainingRowsError,
    prepare_folds,
)
from hazecast.operators import metrics, splits
from hazecast.operators.backtests import BASELINE_MODEL
from hazecast.operators.metrics import (
    CLASSIFICATION_METRICS,
    SEVERE_COUNTS,
    REGRESSION_METRICS,
)
from hazecast.plans.features import read_features, validate_split
from hazecast.schemas import CITY_DAY_KEY, TARGETS
from hazecast.session import materialize, resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import write_table
from hazecast.sources.tables import Tables, empty_table

FINALISTS = ("logistic", "boosted_light")

_BACKTEST_SCHEMA = "month_start date, n_train bigint, n_test bigint, ridge_mae double, ridge_rmse double, persistence_mae double"


def build_holdout_fold(tables: Tables, features: DataFrame | None = None) -> Folds:
    """Build a single fold that trains on rows before the cutoff and validates on rows on or after it."""
    blocks = splits.assign_holdout_blocks(
        features or read_features(tables), tables.settings.cutoff
    )
    return prepare_folds(blocks, tables.scale, [SINGLE_FOLD_ID])


def _split_features(tables: Tables) -> DataFrame:
    return splits.with_split(read_features(tables), tables.settings.cutoff)


def _evaluate_persistence_on_holdout(
    split_df: DataFrame, tables: Tables, metric_fn: Callable[..., DataFrame]
) -> DataFrame:
    test_df = split_df.where("split = 'test'")
    return metric_fn(
        test_df, ["split"], "target_bucket", "aqi_bucket", tables.scale
    ).drop("split")


def persistence_baseline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate persistence ("tomorrow equals today") on both splits, as the baseline every model must beat.

    The hold-out ``confusion_matrix`` and ``class_report`` are written under ``output``.
    """
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output, "persistence")
    split_df = materialize(
        _split_features(tables).select("date", "aqi", "aqi_bucket", *TARGETS, "split")
    )
    validate_split(split_df, tables)
    write_table(
        _evaluate_persistence_on_holdout(split_df, tables, metrics.confusion_matrix),
        f"{folder}/confusion_matrix",
    )
    write_table(
        _evaluate_persistence_on_holdout(split_df, tables, metrics.class_report),
        f"{folder}/class_report",
    )
    return metrics.persistence_metrics(split_df, ["split"], tables.scale)


def persistence_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the baseline's hold-out confusion matrix, using today's category as the prediction for tomorrow."""
    tables = Tables(spark, data_dir, settings)
    return _evaluate_persistence_on_holdout(
        _split_features(tables), tables, metrics.confusion_matrix
    )


def persistence_class_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the baseline's hold-out precision, recall, F1 and support for each category."""
    tables = Tables(spark, data_dir, settings)
    return _evaluate_persistence_on_holdout(
        _split_features(tables), tables, metrics.class_report
    )


def _fit_predict(learner: Learner, folds: Folds) -> DataFrame:
    return learner.fit(folds.training).predict(folds.validation)


def _regress(
    spark: SparkSession, data_dir: str, model: str, settings: Settings
) -> DataFrame:
    predictions = _fit_predict(
        roster.regressors()[model],
        build_holdout_fold(Tables(spark, data_dir, settings)),
    )
    return predictions.select(*CITY_DAY_KEY, "target_aqi", "predicted_aqi")


def regress_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with ordinary least squares."""
    return _regress(spark, data_dir, "linear", settings)


def regress_ridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with ridge regression, the champion regressor."""
    return _regress(spark, data_dir, "ridge", settings)


def regress_lasso(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with lasso regression (L1 penalty)."""
    return _regress(spark, data_dir, "lasso", settings)


def regress_elastic_net(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with elastic net regression (L1 and L2 penalties)."""
    return _regress(spark, data_dir, "elastic_net", settings)


def regress_knn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with exact k-nearest neighbours (k=5)."""
    return _regress(spark, data_dir, "knn", settings)


def regress_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with a fully grown decision tree."""
    return _regress(spark, data_dir, "tree", settings)


def regress_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with a random forest of 100 fully grown trees."""
    return _regress(spark, data_dir, "forest", settings)


def regress_boosted_deep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with deep boosted trees and a high learning rate."""
    return _regress(spark, data_dir, "boosted_deep", settings)


def regress_boosted_light(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with small boosted trees and a low learning rate."""
    return _regress(spark, data_dir, "boosted_light", settings)


def approx_knn_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day AQI on the hold-out set with approximate k-NN (k=5), for when exact search is too expensive."""
    predictions = _fit_predict(
        NearestNeighbours(exact=False),
        build_holdout_fold(Tables(spark, data_dir, settings)),
    )
    return predictions.select(
        *CITY_DAY_KEY, "target_aqi", "predicted_aqi", "mean_distance"
    )


def _classify(
    spark: SparkSession, data_dir: str, model: str, settings: Settings
) -> DataFrame:
    """Predict with and without class weights, flagged by ``balanced``, or only once if the model ignores weights."""
    tables = Tables(spark, data_dir, settings)
    unweighted, weighted = (
        roster.classifiers(balanced)[model] for balanced in (False, True)
    )
    candidates = [
        Candidate({"balanced": False}, unweighted),
        Candidate({"balanced": True}, weighted),
    ]
    if unweighted == weighted:
        candidates = [Candidate({}, unweighted)]
    predictions = selection.predict_categories(
        build_holdout_fold(tables), candidates, tables.scale
    )
    return predictions.select(
        *CITY_DAY_KEY, *candidates[0].labels, "target_bucket", "predicted_bucket"
    )


def classify_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using logistic regression, with and without class weights."""
    return _classify(spark, data_dir, "logistic", settings)


def classify_gaussian_nb(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using Gaussian naive Bayes."""
    return _classify(spark, data_dir, "gaussian_nb", settings)


def classify_linear_svm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using linear SVMs, with and without class weights."""
    return _classify(spark, data_dir, "linear_svm", settings)


def classify_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using a fully grown tree, with and without class weights."""
    return _classify(spark, data_dir, "tree", settings)


def classify_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using a random forest, with and without class weights."""
    return _classify(spark, data_dir, "forest", settings)


def classify_boosted_deep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using deep boosted trees and a high learning rate."""
    return _classify(spark, data_dir, "boosted_deep", settings)


def classify_boosted_light(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict next-day categories on the hold-out set using small boosted trees, with and without class weights."""
    return _classify(spark, data_dir, "boosted_light", settings)


def regression_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate all nine regressors once on the hold-out set and flag those that beat the persistence baseline's MAE."""
    tables = Tables(spark, data_dir, settings)
    candidates = selection.make_candidates(
        {BASELINE_MODEL: PersistenceBaseline(tables.scale), **roster.regressors()}
    )
    scores = selection.score_regressors(build_holdout_fold(tables), candidates)
    mae_improvement = F.max(when(col("model") == BASELINE_MODEL, col("mae"))).over(
        Window.partitionBy()
    ) - col("mae")
    test_scores = [col(metric).alias(f"test_{metric}") for metric in REGRESSION_METRICS]
    return scores.select(
        "model",
        "n_rows",
        *test_scores,
        mae_improvement.alias("vs_bar"),
        (mae_improvement > 0).alias("beats_bar"),
    )


def classification_finalists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the two class-weighted finalists with persistence on the hold-out set, focusing on Severe days.

    The confusion matrices of all three are written to ``<output>/confusion_matrix``.
    """
    tables = Tables(spark, data_dir, settings)
    weighted_classifiers = roster.classifiers(balanced=True)
    learners = {
        BASELINE_MODEL: PersistenceBaseline(tables.scale),
        **{name: weighted_classifiers[name] for name in FINALISTS},
    }
    predictions = selection.predict_categories(
        build_holdout_fold(tables), selection.make_candidates(learners), tables.scale
    )
    label_cols = "target_bucket", "predicted_bucket"
    predictions = materialize(predictions.select("model", *label_cols))
    write_table(
        metrics.confusion_matrix(
            predictions, ["model"], *label_cols, tables.scale
        ).orderBy("model", "severity"),
        f"{resolve_output_folder(spark, output, 'finalists')}/confusion_matrix",
    )
    scores = metrics.classification_metrics(
        predictions, ["model"], *label_cols, tables.scale
    )
    return scores.select("model", "n_rows", *CLASSIFICATION_METRICS, *SEVERE_COUNTS)


def _compare_ridge_to_persistence(folds: Folds, key: str) -> DataFrame:
    ridge_error, persistence_error = (
        col(prediction_col) - col("target_aqi")
        for prediction_col in ("predicted_aqi", "aqi")
    )
    grouped = _fit_predict(Ridge(), folds).groupBy(key)
    return grouped.agg(
        count("*").alias("n_rows"),
        avg(F.abs(ridge_error)).alias("ridge_mae"),
        sqrt(avg(ridge_error * ridge_error)).alias("ridge_rmse"),
        avg(F.abs(persistence_error)).alias("persistence_mae"),
    )


def forecast_skill_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the hold-out MAE of the champion regressor and the persistence baseline for each city."""
    errors = _compare_ridge_to_persistence(
        build_holdout_fold(Tables(spark, data_dir, settings)), "city_id"
    ).drop("ridge_rmse")
    return errors.withColumn("beats_bar", col("ridge_mae") < col("persistence_mae"))


def monthly_retrain_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a walk-forward backtest, refitting the champion regressor on all earlier rows for each hold-out month.

    Each month is a fold, so the number of passes over the data doesn't grow with the number of months.
    """
    tables = Tables(spark, data_dir, settings)
    first_month = settings.cutoff.replace(day=1)
    try:
        folds = prepare_folds(
            splits.assign_monthly_blocks(read_features(tables), first_month),
            tables.scale,
        )
    except NoTrainingRowsError:
        return empty_table(spark, StructType.fromDDL(_BACKTEST_SCHEMA))
    n_train_by_fold = create_map(
        *(lit(value) for entry in folds.training.n_rows.items() for value in entry)
    )
    return _compare_ridge_to_persistence(folds, "fold").select(
        add_months(lit(first_month), col("fold") - 1).alias("month_start"),
        n_train_by_fold[col("fold")].cast("bigint").alias("n_train"),
        col("n_rows").alias("n_test"),
        "ridge_mae",
        "ridge_rmse",
        "persistence_mae",
    )
