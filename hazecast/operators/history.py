"""Lookups of feature rows and their recent AQI history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    unix_date,
)

from hazecast.operators.ordering import first_per_key
from hazecast.operators.skew import LookupTable, collect_pushdown_values
from hazecast.schemas import CITY_DAY_KEY

HISTORY_DAYS = 30
REQUEST_KEY = ("city_id", "base_date")


def _prefilter_features(
    features: DataFrame, requests: DataFrame
) -> tuple[DataFrame, LookupTable]:
    """Return the features, filtered to requested cities if pushdown is possible, and the distinct request keys."""
    request_keys = LookupTable(
        requests.select(*REQUEST_KEY, col("base_date").alias("date"))
        .dropna()
        .distinct()
    )
    if (city_ids := collect_pushdown_values(request_keys.rows, "city_id")) is not None:
        features = features.where(col("city_id").isin(city_ids))
    return features, request_keys


def get_requested_rows(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the feature rows that match a requested city and date. Duplicate requests do not duplicate rows.

    If the request keys are too large to broadcast, they are collected into a date array per city, bounded by the
    number of calendar days. Features are computed per city, so the join reuses that partitioning and avoids
    reshuffling or recomputing them.
    """
    features, request_keys = _prefilter_features(features, requests)
    if request_keys.fits_broadcast:
        return request_keys.join(features, CITY_DAY_KEY, "semi")
    dates_by_city = request_keys.rows.groupBy(col("city_id").alias("_city")).agg(
        collect_list("date").alias("_dates")
    )
    matched_df = features.join(
        dates_by_city, expr("city_id = _city AND array_contains(_dates, date)"), "semi"
    )
    return matched_df.select(*CITY_DAY_KEY, *features.drop(*CITY_DAY_KEY).columns)


def get_latest_rows(features: DataFrame) -> DataFrame:
    """Return the latest row for each city."""
    return first_per_key(features, ["city_id"], desc("date"))


def get_trailing_days(features: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return each city's rows within the ``days`` calendar days ending on its latest date."""
    age_days = datediff(F.max("date").over(Window.partitionBy("city_id")), "date")
    return features.withColumn("_age", age_days).where(col("_age") < days).drop("_age")


def get_recent_history(
    features: DataFrame, requests: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """For each request that matches a feature row, return the city's AQI over the ``days`` days ending on that date.

    Each history is built once per city and date, then joined to all matching requests.
    """
    features, request_keys = _prefilter_features(
        features.select(*CITY_DAY_KEY, "aqi"), requests
    )
    joined_df = request_keys.join(features, CITY_DAY_KEY, "left")
    forward_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("date"))
        .rangeBetween(0, days - 1)
    )
    histories = joined_df.withColumn(
        "base_date", collect_list("base_date").over(forward_window)
    )
    histories = LookupTable(histories.withColumn("base_date", explode("base_date")))
    unique_requests = requests.select("request_id", *REQUEST_KEY).dropna().distinct()
    return histories.join(unique_requests, REQUEST_KEY).select(
        "request_id", "city_id", "date", "aqi"
    )
