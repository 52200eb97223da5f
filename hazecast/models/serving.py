"""Generate forecasts from the champion models. This module runs inference only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, date_add, isnull, when

from hazecast.functions.aqi import (
    advisory,
    category_band,
    severity_to_category,
    category_to_severity,
)
from hazecast.models.champions import Champions
from hazecast.operators import history
from hazecast.operators.reshape import union_with_label
from hazecast.operators.skew import LookupTable
from hazecast.session import materialize
from hazecast.standard import CategoryScale

RESPONSE_COLUMNS = ("forecast_date", "aqi", "category", "advisory")


class NoFeaturesError(LookupError):
    """Raised when a city has no feature row for the requested base date."""


def forecast(
    features: DataFrame,
    champions: Champions,
    scale: CategoryScale,
    identity: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Predict the next-day AQI (rounded to one decimal), category and advisory for each feature row.

    The AQI and category come from different models and may disagree. The AQI is not clipped to [0, 500].
    """
    return champions.predict(features).select(
        *identity,
        col("date").alias("base_date"),
        col("aqi").alias("base_aqi"),
        date_add("date", 1).alias("forecast_date"),
        bround("ridge_aqi", 1).alias("aqi"),
        severity_to_category("boosted_severity", scale).alias("category"),
        severity_to_category("logistic_severity", scale).alias("safety_category"),
        advisory("boosted_severity", scale).alias("advisory"),
    )


def forecast_one(
    features: DataFrame,
    champions: Champions,
    scale: CategoryScale,
    city_id: str,
    base_date: dt.date,
) -> DataFrame:
    """Return the :func:`forecast` for one city and base date. Raises :class:`NoFeaturesError` if no row matches."""
    matching_df = features.where(
        (col("city_id") == city_id) & (col("date") == base_date)
    )
    if matching_df.isEmpty():
        raise NoFeaturesError(f"There are no features for {city_id!r} on {base_date}.")
    return forecast(matching_df, champions, scale)


def serve_requests(
    requests: DataFrame, features: DataFrame, champions: Champions, scale: CategoryScale
) -> DataFrame:
    """Return each distinct request with its ``status`` and :data:`RESPONSE_COLUMNS`.

    If no feature row exactly matches the request's city and date, the status is 'no_data' and the
    response columns are null. Each feature row is scored once, even if several requests match it.
    """
    forecasts = forecast(
        history.get_requested_rows(features, requests), champions, scale
    )
    responses = LookupTable(forecasts.select(*history.REQUEST_KEY, *RESPONSE_COLUMNS))
    status = when(isnull("forecast_date"), "no_data").otherwise("ok").alias("status")
    return responses.join(requests.distinct(), history.REQUEST_KEY, "left").select(
        *requests.columns, status, *RESPONSE_COLUMNS
    )


def dashboard_series(
    features: DataFrame, champions: Champions, scale: CategoryScale
) -> DataFrame:
    """Return each city's last 30 days (``kind`` 'actual') and next day ('forecast'), with their category bands."""
    trailing_days = materialize(history.get_trailing_days(features))
    forecasts = forecast(history.get_latest_rows(trailing_days), champions, scale)
    series_by_kind = {
        "actual": trailing_days.selectExpr(
            "city_id", "date", "aqi", "aqi_bucket AS category"
        ),
        "forecast": forecasts.selectExpr(
            "city_id", "forecast_date AS date", "aqi", "category"
        ),
    }
    band = category_band(category_to_severity("category", scale), scale)
    return union_with_label("kind", series_by_kind).select(
        "city_id", "date", "kind", "aqi", "category", *band
    )
