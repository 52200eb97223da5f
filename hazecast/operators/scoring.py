"""Add the air quality index (AQI) to any table of daily concentrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, when

from hazecast.functions.aqi import (
    aqi_category,
    aqi_value,
    has_aqi,
    concentration_columns,
    sub_index,
)
from hazecast.standard import AqiStandard


def with_aqi(days: DataFrame, standard: AqiStandard) -> DataFrame:
    """Add ``aqi`` and its category ``aqi_bucket``, both null for rows with insufficient measurements."""
    concentrations = concentration_columns(standard)
    scored = (
        days.withColumns(concentrations)
        .withColumn("aqi", aqi_value(standard))
        .drop(*concentrations)
    )
    return scored.withColumn("aqi_bucket", aqi_category("aqi", standard.scale))


def get_labelled_days(days: DataFrame, standard: AqiStandard) -> DataFrame:
    """Filter to days with enough measurements for an AQI and apply :func:`with_aqi`."""
    return with_aqi(days.where(has_aqi(standard)), standard)


def with_sub_indices(days: DataFrame, standard: AqiStandard) -> DataFrame:
    """Add the :func:`with_aqi` columns and each ``<pollutant>_index``. The AQI is the largest sub-index."""
    sub_indices = {
        f"{pollutant}_index": sub_index(pollutant, standard)
        for pollutant in standard.bands
    }
    concentrations = concentration_columns(standard)
    return (
        days.withColumns(concentrations)
        .withColumns(sub_indices)
        .drop(*concentrations)
        .withColumn("aqi", when(has_aqi(standard), greatest(*sub_indices)))
        .withColumn("aqi_bucket", aqi_category("aqi", standard.scale))
    )
