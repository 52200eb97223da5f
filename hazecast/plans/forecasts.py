"""Jobs that fit the champion models and generate forecasts with them.

The forecasting jobs take ``models``, the ``output`` path of an earlier :func:`fit_champions` run.
They never train, and fail if the saved models are missing or incomplete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.aqi import severity_to_category
from hazecast.models import serving
from hazecast.models.champions import Champions
from hazecast.operators import features, history
from hazecast.plans.features import read_features
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import write_table
from hazecast.sources.tables import Tables


def fit_champions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the three champion models on all feature rows, save and reload them, and score every row."""
    tables = Tables(spark, data_dir, settings)
    features_df = read_features(tables)
    folder = resolve_output_folder(spark, output, "models")
    Champions.fit(features_df, tables.scale).save(spark, folder)
    predictions = Champions.load(spark, folder).predict(features_df)
    return predictions.select(
        *CITY_DAY_KEY,
        "ridge_aqi",
        severity_to_category("boosted_severity", tables.scale).alias(
            "boosted_category"
        ),
        severity_to_category("logistic_severity", tables.scale).alias(
            "logistic_category"
        ),
    )


def serve_forecasts(
    spark: SparkSession, data_dir: str, models: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the next-day AQI forecast, category and health advisory for each requested city and date."""
    tables = Tables(spark, data_dir, settings)
    requests = tables.read("forecast_requests").drop("requested_at")
    return serving.serve_requests(
        requests, read_features(tables), Champions.load(spark, models), tables.scale
    )


def forecast_city(
    spark: SparkSession, data_dir: str, city_id: str, base_date: dt.date, models: str
) -> DataFrame:
    """Forecast the day after ``base_date`` for one city, reading only its rows. Fails without enough history."""
    tables = Tables(spark, data_dir)
    features_df = features.forecastable_rows(tables.read("city_days"), tables.scale)
    return serving.forecast_one(
        features_df, Champions.load(spark, models), tables.scale, city_id, base_date
    )


def forecast_all_cities(
    spark: SparkSession, data_dir: str, models: str, output: str | None = None
) -> DataFrame:
    """Write each city's next-day forecast from its latest usable date, including the safety-first category."""
    tables = Tables(spark, data_dir)
    latest_df = history.get_latest_rows(
        features.forecastable_rows(tables.read("city_days"), tables.scale)
    )
    forecasts = serving.forecast(
        latest_df, Champions.load(spark, models), tables.scale
    ).drop("base_aqi")
    return write_table(forecasts, resolve_output_folder(spark, output, "forecasts"))


def forecast_with_history(
    spark: SparkSession, data_dir: str, models: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's dashboard series: the last 30 days of AQI followed by the forecast, with their bands."""
    tables = Tables(spark, data_dir, settings)
    return serving.dashboard_series(
        read_features(tables), Champions.load(spark, models), tables.scale
    )
