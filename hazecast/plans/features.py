"""Jobs that build the feature table, split it chronologically and preprocess it for modelling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from hazecast import schemas
from hazecast.models.preparation import INPUTS, Preparation
from hazecast.models.training import SINGLE_FOLD_ID
from hazecast.operators import (
    features,
    history,
    profiling,
    quality,
    series,
    splits,
    statistics,
)
from hazecast.operators.reshape import union_with_label
from hazecast.session import cached, materialize, resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import publish_table, write_table
from hazecast.sources.tables import Tables, read_table

log = logging.getLogger(__name__)

_SIDES = ("train", "test")


def read_features(tables: Tables) -> DataFrame:
    """Read the feature table from ``settings.features_path`` if set, otherwise compute it from ``city_days``."""
    if tables.settings.features_path:
        return read_table(tables.spark, tables.settings.features_path, schemas.FEATURES)
    return features.feature_rows(tables.read("city_days"), tables.scale)


def write_split(tables: Tables, folder: str) -> None:
    """Split the feature rows at the cutoff and write them to ``<folder>/train`` and ``<folder>/test``."""
    with cached(
        splits.with_split(read_features(tables), tables.settings.cutoff)
    ) as split_df:
        for split_name in _SIDES:
            write_table(
                split_df.where(col("split") == split_name), f"{folder}/{split_name}"
            )


def read_split(tables: Tables, folder: str) -> DataFrame:
    """Read and union the train and test tables, recording each row's source table in ``split``."""
    return union_with_label(
        "split",
        {
            name: read_table(tables.spark, f"{folder}/{name}", schemas.FEATURES)
            for name in _SIDES
        },
    )


def validate_split(split_df: DataFrame, tables: Tables) -> None:
    """Raise if a row is on the wrong side of the hold-out cutoff, or lacks a label or a known target."""
    report = quality.check_split(split_df, tables.settings.cutoff, tables.scale)
    quality.raise_on_violations(report, "hold-out split", allow_empty=True)


def feature_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features and targets for every city-day, complete or not, to diagnose why a day can't be forecast."""
    tables = Tables(spark, data_dir)
    return features.with_features(tables.read("city_days"), tables.scale).select(
        *schemas.FEATURES.names
    )


def build_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and publish the feature table: lags, rolling statistics, calendar features and next-day targets."""
    published_df = publish_table(
        read_features(Tables(spark, data_dir)),
        resolve_output_folder(spark, output, "features"),
        lambda df: quality.raise_on_violations(quality.check_features(df), "features"),
    )
    null_counts = published_df.agg(
        *(count_if(isnull(name)).alias(name) for name in schemas.MODEL_POLLUTANTS)
    )
    log.info("Pollutant values left for imputation: %s", null_counts.first().asDict())
    return published_df


def _feature_missingness(candidates: DataFrame) -> DataFrame:
    return statistics.summarize_missingness(
        candidates.select(*schemas.NUMERIC_FEATURES, *schemas.TARGETS)
    )


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature and target columns by missing-value count, before any city-day is dropped."""
    return _feature_missingness(feature_candidates(spark, data_dir))


def drop_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows dropped and cities remaining by cause: missing history or targets, missing pollutants, or either.

    Per-column missing-value counts are written to ``<output>/feature_missingness``.
    """
    candidates = feature_candidates(spark, data_dir)
    write_table(
        _feature_missingness(candidates),
        f"{resolve_output_folder(spark, output, 'drops')}/feature_missingness",
    )
    return features.summarize_dropped_rows(candidates)


def calendar_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-days by season, with the share that fall on weekends."""
    return features.calendar_distribution(Tables(spark, data_dir).read("city_days"))


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's first and last row, to confirm that lags and targets don't leak across cities."""
    endpoints = series.get_endpoints(feature_candidates(spark, data_dir), ["city_id"])
    return endpoints.select(
        "city_id",
        "endpoint",
        "date",
        "aqi",
        "aqi_lag_1",
        "aqi_lag_7",
        "aqi_roll_mean_3",
        "target_aqi",
    )


def city_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the cities for which forecasts can be requested, with the range of usable base dates."""
    return features.city_catalog(read_features(Tables(spark, data_dir, settings)))


def requested_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model inputs, before preprocessing, for every city and date with a forecast request."""
    tables = Tables(spark, data_dir, settings)
    matched_df = history.get_requested_rows(
        read_features(tables), tables.read("forecast_requests")
    )
    return matched_df.select(*schemas.CITY_DAY_KEY, *schemas.NUMERIC_FEATURES, "season")


def recent_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily AQI for the 30-day window ending on each forecast request's base date."""
    tables = Tables(spark, data_dir, settings)
    return history.get_recent_history(
        read_features(tables), tables.read("forecast_requests")
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the features at the cutoff into ``<output>/train`` and ``<output>/test``, and return a summary of each."""
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output, "holdout")
    write_split(tables, folder)
    split_df = read_split(tables, folder)
    validate_split(split_df, tables)
    return splits.summarize_splits(split_df)


def unseen_test_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the cities that appear in the hold-out set but not in the training set."""
    return splits.find_unseen_cities(
        read_features(Tables(spark, data_dir, settings)), settings.cutoff
    )


def time_series_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the training rows into expanding-window cross-validation folds (five by default).

    ``<output>/fold_of_row`` records each row's ``block``: the fold that uses it for validation, or 0 for none.
    """
    train_df = splits.filter_training_period(
        read_features(Tables(spark, data_dir, settings)), settings.cutoff
    )
    blocks = splits.assign_expanding_blocks(
        train_df.select(*schemas.CITY_DAY_KEY), settings.n_folds
    )
    fold_assignments = write_table(
        blocks, f"{resolve_output_folder(spark, output, 'folds')}/fold_of_row"
    )
    return splits.summarize_folds(fold_assignments)


def balanced_class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's share of the training targets and its balanced class weight."""
    tables = Tables(spark, data_dir, settings)
    return profiling.compute_class_weights(
        splits.filter_training_period(read_features(tables), settings.cutoff),
        tables.scale,
    )


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute, standardise and encode all feature rows, with statistics from the training period only.

    The statistics are saved to ``<output>/preparation.json`` for use on new rows.
    """
    features_df = materialize(
        read_features(Tables(spark, data_dir, settings))
    ).withColumn("fold", lit(SINGLE_FOLD_ID))
    preprocessor = Preparation.fit(
        splits.filter_training_period(features_df, settings.cutoff), [SINGLE_FOLD_ID]
    )
    preprocessor.save(
        spark, f"{resolve_output_folder(spark, output, 'preparation')}/preparation.json"
    )
    input_exprs = [f"inputs[{i}] AS `{name}`" for i, name in enumerate(INPUTS)]
    preprocessed_df = preprocessor.transform(
        splits.with_split(features_df, settings.cutoff)
    )
    return preprocessed_df.selectExpr(*schemas.CITY_DAY_KEY, "split", *input_exprs)
