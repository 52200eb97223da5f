"""Column names and schema definitions for all tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POLLUTANTS = (
    "pm25",
    "pm10",
    "no",
    "no2",
    "nox",
    "nh3",
    "so2",
    "co",
    "o3",
    "benzene",
    "toluene",
    "xylene",
)
# Benzene, toluene and xylene measurements are too sparse to be useful as model features.
MODEL_POLLUTANTS = POLLUTANTS[:9]
INDEX_POLLUTANTS = ("pm25", "pm10", "so2", "no2", "nh3", "co", "o3")
HOUR_COUNT_COLUMNS = tuple(f"{pollutant}_n" for pollutant in INDEX_POLLUTANTS)

LAG_DAYS = (1, 2, 3, 7)
ROLLING_DAYS = (3, 7)
HISTORY_FEATURES = (
    *(f"aqi_lag_{days}" for days in LAG_DAYS),
    *(
        f"aqi_roll_{statistic}_{days}"
        for days in ROLLING_DAYS
        for statistic in ("mean", "std")
    ),
)
CALENDAR_FEATURES = ("month", "day_of_year", "day_of_week", "is_weekend")
NUMERIC_FEATURES = (*MODEL_POLLUTANTS, *HISTORY_FEATURES, *CALENDAR_FEATURES)
TARGETS = ("target_aqi", "target_bucket")

READING_KEY = ("station", "datetime")
STATION_DAY_KEY = ("station", "date")
# City names are not unique across states, so the key needs both columns.
LOCATION_KEY = ("city", "state")
CITY_DAY_KEY = ("city_id", "date")

_TEXT = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_INT = IntegerType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_schema(*field_groups: Iterable[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


_AQI_FIELDS = _fields(_DOUBLE, "aqi") + _fields(_TEXT, "aqi_bucket")
_CITY_DATE_FIELDS = _fields(_TEXT, "city_id", *LOCATION_KEY) + _fields(_DATE, "date")

STATION_REGISTRY = _build_schema(
    _fields(_LONG, "entry_no"), _fields(_TEXT, "file_name", *LOCATION_KEY)
)
STATION_LINES = _build_schema(
    _fields(_TEXT, "file_name"), _fields(_LONG, "line_no"), _fields(_TEXT, "line_text")
)
HOURLY = _build_schema(
    _fields(_TIME, "datetime"),
    _fields(_TEXT, "station", *LOCATION_KEY),
    _fields(_DOUBLE, *POLLUTANTS),
)
HOURLY_FEED = _build_schema(
    _fields(_LONG, "reading_id"), _fields(_TIME, "received_at"), HOURLY
)
STORED_HOURLY = _build_schema(HOURLY, _fields(_LONG, "reading_id"))
STATION_DAYS = _build_schema(
    _fields(_TEXT, *LOCATION_KEY, "station"),
    _fields(_DATE, "date"),
    _fields(_DOUBLE, *POLLUTANTS),
    _fields(_LONG, *HOUR_COUNT_COLUMNS),
)
SCORED_STATION_DAYS = _build_schema(STATION_DAYS, _AQI_FIELDS)
REVISED_STATION_DAYS = _build_schema(SCORED_STATION_DAYS, _fields(_LONG, "revision_id"))
REVISIONS = _build_schema(
    _fields(_LONG, "revision_id"), _fields(_TIME, "revised_at"), STATION_DAYS
)
REJECTED_REVISIONS = _build_schema(REVISIONS, _fields(_TEXT, "reason"))
STATION_DATE_RANGES = _build_schema(
    _fields(_TEXT, "station"), _fields(_DATE, "first_date", "last_date")
)
CITY_DAYS = _build_schema(
    _CITY_DATE_FIELDS, _fields(_DOUBLE, *MODEL_POLLUTANTS), _AQI_FIELDS
)
POOLED_DAYS = _build_schema(
    _CITY_DATE_FIELDS[1:],
    _fields(_LONG, "n_stations"),
    _fields(_DOUBLE, *MODEL_POLLUTANTS),
    _AQI_FIELDS,
)
CITY_BOARD = _build_schema(
    _fields(_TEXT, *LOCATION_KEY),
    _fields(_DATE, "date"),
    _fields(_LONG, "n_stations"),
    _AQI_FIELDS,
    _fields(_TEXT, "advisory"),
)
FEATURES = _build_schema(
    _CITY_DATE_FIELDS,
    _AQI_FIELDS,
    _fields(_TEXT, "season"),
    _fields(_DOUBLE, *MODEL_POLLUTANTS, *HISTORY_FEATURES),
    _fields(_INT, *CALENDAR_FEATURES),
    _fields(_DOUBLE, "target_aqi"),
    _fields(_TEXT, "target_bucket"),
)
FORECASTS = _build_schema(
    _fields(_TEXT, "city_id"),
    _fields(_DATE, "base_date"),
    _fields(_DOUBLE, "base_aqi"),
    _fields(_DATE, "forecast_date"),
    _fields(_DOUBLE, "aqi"),
    _fields(_TEXT, "category", "advisory"),
)
CITY_FORECASTS = _build_schema(_fields(_TEXT, *LOCATION_KEY), FORECASTS[1:])
# In this schema, ``date`` is the forecast's base date.
DAILY_FORECASTS = _build_schema(
    _CITY_DATE_FIELDS, _fields(_DOUBLE, "aqi"), _fields(_TEXT, "category", "advisory")
)
FIRST_FORECASTS = _build_schema(
    DAILY_FORECASTS,
    _fields(_build_schema(FEATURES[name] for name in NUMERIC_FEATURES), "features"),
)
STUDY_SCORES = _build_schema(
    _fields(_INT, "fold"),
    _fields(_TEXT, "model"),
    _fields(_LONG, "n_train", "n_scored", "n_imputed"),
    _fields(_DOUBLE, "mae", "rmse", "r2", "weighted_f1", "macro_f1", "severe_recall"),
)
FORECAST_REQUESTS = _build_schema(
    _fields(_LONG, "request_id"),
    _fields(_TIME, "requested_at"),
    _fields(_TEXT, "city_id"),
    _fields(_DATE, "base_date"),
)
FORECAST_ANSWERS = _build_schema(
    FORECAST_REQUESTS,
    _fields(_TEXT, "status"),
    _fields(_DATE, "forecast_date"),
    _fields(_DOUBLE, "aqi"),
    _fields(_TEXT, "category", "advisory"),
)
PREDICTION_LOG = _build_schema(
    _fields(_LONG, "run_id"),
    _fields(_INT, "fold"),
    _fields(_TEXT, "city_id"),
    _fields(_DATE, "date"),
    _fields(_DOUBLE, "actual_aqi", "predicted_aqi"),
    _fields(_TEXT, "actual_bucket", "predicted_bucket"),
)
MODEL_RUNS = _build_schema(
    _fields(_LONG, "run_id"),
    _fields(_TEXT, "task", "model"),
    _fields(BooleanType(), "balanced"),
    _fields(_TEXT, "setting"),
)
AQI_BREAKPOINTS = _build_schema(
    _fields(_TEXT, "pollutant"),
    _fields(_INT, "severity"),
    _fields(_DOUBLE, "conc_low", "conc_high", "index_low", "index_high"),
)
AQI_CATEGORIES = _build_schema(
    _fields(_TEXT, "category"),
    _fields(_INT, "severity"),
    _fields(_DOUBLE, "aqi_high"),
    _fields(_TEXT, "advisory"),
)


class SchemaError(ValueError):
    """Raised when a required column is missing from a table or has the wrong type."""


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type. Extra columns are allowed.

    Spark reads a Parquet timestamp as TIMESTAMP or TIMESTAMP_NTZ depending on a session setting, so both are accepted.
    """

    def get_column_types(schema: StructType) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString().removesuffix("_ntz")
            for field in schema
        }

    actual_types = get_column_types(actual)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected_type}"
        for name, expected_type in get_column_types(expected).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
