"""Streaming jobs that each maintain and return an output table.

Each job processes all available data and stops, or keeps running if given a trigger ``interval`` such
as "5 minutes". Restarting with the same ``output`` resumes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.champions import Champions
from hazecast.plans.features import read_features
from hazecast.plans.stations import registry_of
from hazecast.session import resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import write_table
from hazecast.sources.station_files import stream_station_lines
from hazecast.sources.tables import Tables
from hazecast.streaming.batches import LiveTable, start_stream
from hazecast.streaming.cities import LiveCityBoard, LiveCityForecasts
from hazecast.streaming.readings import LiveReadings, LiveStationDays
from hazecast.streaming.requests import LiveForecastAnswers
from hazecast.streaming.station_files import LandedStationDays


def _follow(
    stream: DataFrame, sink: LiveTable, folder: str, interval: str | None
) -> DataFrame:
    start_stream(stream, sink, folder, interval).awaitTermination()
    return sink.table.read()


def stream_hourly_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated hourly table from the live feed."""
    folder = resolve_output_folder(spark, output, "live_hourly")
    return _follow(
        Tables(spark, data_dir).stream("hourly_readings"),
        LiveReadings(spark, folder),
        folder,
        interval,
    )


def stream_station_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain station-days and their AQI from the live feed, updating days that receive late readings."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live_station_days")
    return _follow(
        tables.stream("hourly_readings"),
        LiveStationDays(spark, folder, tables.standard),
        folder,
        interval,
    )


def stream_city_aqi(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each city's latest AQI, category and health advisory."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live_city_board")
    return _follow(
        tables.stream("hourly_readings"),
        LiveCityBoard(spark, folder, tables.standard),
        folder,
        interval,
    )


def stream_city_forecasts(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate next-day city forecasts from the live feed with saved models, updating them as late readings arrive.

    Produces a row for each day that has an AQI for itself and the previous seven days. The minimum-history
    filter is not applied. Pass the ``settings`` used to clean the training series so that gap filling is consistent.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live_forecasts")
    champions = Champions.load(spark, models)
    sink = LiveCityForecasts(
        spark, folder, tables.standard, champions, settings.pin_cleaning(spark, folder)
    )
    return _follow(tables.stream("hourly_readings"), sink, folder, interval)


def stream_station_files(
    spark: SparkSession,
    data_dir: str,
    stations_dir: str,
    output: str | None = None,
    registry_csv: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest station CSV files as they land in ``stations_dir`` and add their scored days to the output table."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "landed_station_days")
    sink = LandedStationDays(folder, registry_of(tables, registry_csv), tables.standard)
    return _follow(stream_station_lines(spark, stations_dir), sink, folder, interval)


def stream_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve each streaming forecast request exactly once, using models and features fixed at startup."""
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output, "live_answers")
    champions = Champions.load(spark, models)
    sink = LiveForecastAnswers(
        folder,
        write_table(read_features(tables), f"{folder}/features"),
        champions,
        tables.scale,
    )
    return _follow(tables.stream("forecast_requests"), sink, folder, interval).drop(
        "requested_at"
    )
