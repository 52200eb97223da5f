"""Jobs that build daily city time series from the station archive and report the effects of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.operators import cleaning, profiling, scoring, series
from hazecast.schemas import MODEL_POLLUTANTS, LOCATION_KEY
from hazecast.session import resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import publish_table
from hazecast.sources.tables import Tables


def clean_city_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a daily series with no missing dates for each city that has enough history for modelling."""
    tables = Tables(spark, data_dir)
    return publish_table(
        cleaning.city_series(
            tables.read("station_days"), tables.standard, settings.cleaning
        ),
        resolve_output_folder(spark, output, "city_days"),
        lambda df: cleaning.validate_city_series(
            df, tables.standard, settings.cleaning
        ),
        order=[*LOCATION_KEY, "date"],
    )


def pooled_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full station archive by city and day, and compute the AQI from the aggregated concentrations."""
    tables = Tables(spark, data_dir)
    return scoring.with_aqi(
        cleaning.aggregate_stations(tables.read("station_days")), tables.standard
    )


def unfilled_city_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the city series after missing dates are added but before values are forward-filled."""
    tables = Tables(spark, data_dir)
    return cleaning.city_grid(
        tables.read("station_days"), tables.standard, settings.cleaning
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and cities remaining after each cleaning step."""
    tables = Tables(spark, data_dir)
    return cleaning.cleaning_funnel(
        tables.read("station_days"), tables.standard, settings.cleaning
    )


def calendar_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the missing dates for each modelled city before calendar gaps are filled."""
    tables = Tables(spark, data_dir)
    return cleaning.city_gaps(
        tables.read("station_days"), tables.standard, settings.cleaning
    )


def missing_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each city's runs of missing pollutant values to show which gaps can be fully forward-filled."""
    null_runs = series.summarize_null_runs(
        unfilled_city_days(spark, data_dir, settings),
        LOCATION_KEY,
        MODEL_POLLUTANTS,
        settings.fill_days,
    )
    return null_runs.withColumnRenamed("column_name", "pollutant")


def fill_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each pollutant's missingness before and after forward filling."""
    return cleaning.fill_impact(
        unfilled_city_days(spark, data_dir, settings), settings.cleaning
    )


def city_name_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find city names shared across states on the same modelled date, which would corrupt a series keyed by name."""
    station_days = Tables(spark, data_dir).read("station_days")
    return profiling.name_collisions(
        station_days.where(col("date") >= settings.cleaning.first_date)
    )
