"""Data quality checks for each pipeline stage's table.

Every ``check_*`` function scans its table once and returns ``(check_name, violations)``, with a row
for each check even if it has no violations. Pass the report to :func:`raise_on_violations` to enforce it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from hazecast import schemas
from hazecast.functions.dates import SEASONS, span_days
from hazecast.functions.numbers import finite_or_null
from hazecast.standard import MAX_AQI, CategoryScale


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that downstream stages rely on."""


def raise_on_violations(
    report: DataFrame, dataset_name: str, allow_empty: bool = False
) -> None:
    """Raise :class:`DataQualityError`, listing each failed check, if ``report`` has any violations."""
    failed_checks = [
        f"{' '.join(row[:-1])} ({row.violations})"
        for row in report.collect()
        if row.violations and not (allow_empty and row.check_name == "empty")
    ]
    if failed_checks:
        raise DataQualityError(f"{dataset_name}: {', '.join(failed_checks)}")


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def _null_checks(*columns: str) -> dict[str, Column]:
    return {f"no_{name}": isnull(name) for name in columns}


def _aqi_checks() -> dict[str, Column]:
    aqi = finite_or_null("aqi")
    return {
        "label_mismatch": aqi.isNull() != isnull("aqi_bucket"),
        "aqi_out_of_range": ~aqi.between(0, MAX_AQI),
    }


def _count_violations_per_key(
    df: DataFrame,
    key: Sequence[str],
    duplicate_check_name: str,
    checks: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Count each check's violations per key. Rows whose last key column (the time) is null are not duplicates."""
    n_duplicates = when(isnotnull(key[-1]), count("*") - 1).alias(duplicate_check_name)
    counts = [
        count_if(is_violation).alias(name) for name, is_violation in checks.items()
    ]
    return df.groupBy(*key).agg(n_duplicates, *counts, *extra_aggs)


def _build_report(counts: DataFrame) -> DataFrame:
    """Sum each column of ``counts`` into a report row, preceded by a row for the empty-table check."""
    totals = [f"nvl(sum(bigint(`{name}`)), 0) AS `{name}`" for name in counts.columns]
    wide_df = counts.selectExpr("bigint(count(*) = 0) AS empty", *totals)
    return wide_df.unpivot([], wide_df.columns, "check_name", "violations")


def check_rows(
    df: DataFrame,
    key: Sequence[str],
    duplicate_check_name: str,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Check that a table is non-empty, is unique by ``key`` and has no row matching a condition in ``checks``."""
    return _build_report(
        _count_violations_per_key(df, key, duplicate_check_name, checks).drop(*key)
    )


def check_hourly(
    readings: DataFrame, required_cols: Sequence[str] = ("datetime", "city", "state")
) -> DataFrame:
    """Check that hourly readings have no nulls in ``required_cols`` and are unique by station and time."""
    schemas.require_schema(readings.schema, schemas.HOURLY, "hourly readings")
    return check_rows(
        readings,
        schemas.READING_KEY,
        "repeated_station_hour",
        _null_checks(*required_cols),
    )


def check_station_days(df: DataFrame) -> DataFrame:
    """Check that station-days have a date, city and state, and are unique by station and date."""
    schemas.require_schema(df.schema, schemas.STATION_DAYS, "station-days")
    return check_rows(
        df,
        schemas.STATION_DAY_KEY,
        "repeated_station_day",
        _null_checks("date", *schemas.LOCATION_KEY),
    )


def check_scored_days(
    df: DataFrame, key: Sequence[str] = schemas.STATION_DAY_KEY
) -> DataFrame:
    """Run the :func:`check_station_days` checks, and check that every AQI is in [0, 500] and has a category."""
    schemas.require_schema(
        df.schema, schemas.SCORED_STATION_DAYS, "scored station-days"
    )
    return check_rows(
        df,
        key,
        "repeated_station_day",
        _null_checks("date", *schemas.LOCATION_KEY) | _aqi_checks(),
    )


def assert_aqi_in_range(df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails any job reading an AQI outside [0, 500]. Requires no extra scan."""
    aqi = col("aqi")
    range_error = raise_error(format_string("AQI out of range: %s", aqi))
    return df.withColumn(
        "aqi", when(~aqi.between(0, MAX_AQI), range_error).otherwise(aqi)
    )


def check_city_days(
    df: DataFrame,
    scale: CategoryScale,
    min_days: int,
    city: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Check that each city has one row per date with no gaps, at least ``min_days`` AQI dates, and consistent labels."""
    schemas.require_schema(df.schema, schemas.CITY_DAYS, "city-days")
    checks = _aqi_checks() | {"unknown_category": ~col("aqi_bucket").isin(scale.names)}
    has_aqi = (count(finite_or_null("aqi")) > 0).alias("has_aqi")
    per_date = _count_violations_per_key(
        df, [*city, "date"], "repeated_city_day", checks, has_aqi
    )
    per_city = per_date.groupBy(*city).agg(
        F.sum("repeated_city_day").alias("repeated_city_day"),
        (count_if("has_aqi") < min_days).alias("thin_city"),
        (span_days(F.min("date"), F.max("date")) > count("date")).alias(
            "city_with_absent_dates"
        ),
        *(F.sum(name).alias(name) for name in checks),
    )
    return _build_report(per_city.drop(*city))


def check_features(features: DataFrame) -> DataFrame:
    """Check that feature rows are unique, with non-null history and targets and calendar values in range."""
    schemas.require_schema(features.schema, schemas.FEATURES, "features")
    calendar_in_range = col("season").isin(list(SEASONS)) & expr(
        "month BETWEEN 1 AND 12 AND day_of_year BETWEEN 1 AND 366 "
        "AND day_of_week BETWEEN 0 AND 6 AND is_weekend IN (0, 1)"
    )
    checks = {
        "no_history": any_null(schemas.HISTORY_FEATURES),
        "no_target": any_null(schemas.TARGETS),
        "calendar_out_of_range": ~calendar_in_range.eqNullSafe(True),
    }
    return check_rows(features, schemas.CITY_DAY_KEY, "repeated_city_day", checks)


def check_split(
    features: DataFrame, cutoff: dt.date, scale: CategoryScale
) -> DataFrame:
    """Check that each row's ``split`` is consistent with ``cutoff`` and its labels allow training and evaluation."""
    checks = {
        "crosses_cutoff": (col("split") == "train") != (col("date") < cutoff),
        "no_label_today": any_null(["aqi", "aqi_bucket"]),
        "unknown_target": ~col("target_bucket").isin(scale.names).eqNullSafe(True),
    }
    return _build_report(
        features.select(
            *(is_violation.alias(name) for name, is_violation in checks.items())
        )
    )
