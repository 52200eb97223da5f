"""DuckDB SQL for the results of :mod:`hazecast.plans.monitoring`."""

from __future__ import annotations

from hazecast.plans.features_sql import WITH_FEATURES
from hazecast.plans.stations_sql import ARCHIVE, format_each, with_aqi, with_finite
from hazecast.schemas import HISTORY_FEATURES

_CITY_DAYS = f"({with_finite('city_days', ['aqi'])})"
_IS_CATEGORY = "IN (SELECT category FROM aqi_categories)"


def _quality_report_sql(table: str, **checks: str) -> str:
    return " UNION ALL ".join(
        f"\nSELECT '{name}' AS check_name, ({count_expr})::BIGINT AS violations FROM {table} GROUP BY ()"
        for name, count_expr in {"empty": "count(*) = 0", **checks}.items()
    )


def _rows(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_duplicates_sql(entity_col: str, time_col: str) -> str:
    return f"count({time_col}) - count(DISTINCT ({entity_col}, {time_col})) FILTER ({time_col} IS NOT NULL)"


def _count_cities_sql(condition: str) -> str:
    return f"SELECT count(*) FROM (SELECT city_id FROM {_CITY_DAYS} GROUP BY city_id HAVING {condition})"


def _count_mismatches_sql(actual: str, expected: str) -> str:
    return _rows(
        f"is_audited AND NOT coalesce(abs({actual} - {expected}) <= 1e-8 + 1e-5 * abs({expected}), false)"
    )


def _audit_sql(source_sql: str) -> str:
    from_same_city = f"FROM {_CITY_DAYS} other WHERE other.city_id = claims.city_id"
    return f"""
SELECT city_id, {_rows("is_audited")} AS n_audited, {_count_mismatches_sql("claimed_target", "next_day")} AS wrong_targets,
       {_count_mismatches_sql("claimed_lag", "day_before")} AS wrong_lags, {_count_mismatches_sql("claimed_mean", "three_days")} AS wrong_means
FROM (
    SELECT *, (SELECT max(aqi) {from_same_city} AND other.date = claims.date + 1) AS next_day,
           (SELECT max(aqi) {from_same_city} AND other.date = claims.date - 1) AS day_before,
           (SELECT avg(aqi) {from_same_city} AND other.date BETWEEN claims.date - 2 AND claims.date) AS three_days
    FROM ({source_sql}) claims(city_id, date, is_audited, claimed_target, claimed_lag, claimed_mean)
) GROUP BY city_id"""


_LOCATION_CHECKS = {
    "no_city": _rows("city IS NULL"),
    "no_state": _rows("state IS NULL"),
}
_STATION_DAY_CHECKS = {
    "no_date": _rows("date IS NULL"),
    "repeated_station_day": _count_duplicates_sql("station", "date"),
    **_LOCATION_CHECKS,
}
_AQI_CHECKS = {
    "label_mismatch": _rows("(aqi IS NULL) <> (aqi_bucket IS NULL)"),
    "aqi_out_of_range": _rows("aqi < 0 OR aqi > 500"),
}

CHECK_HOURLY = _quality_report_sql(
    "hourly_readings",
    no_datetime=_rows("datetime IS NULL"),
    repeated_station_hour=_count_duplicates_sql("station", "datetime"),
    **_LOCATION_CHECKS,
)

CHECK_STATION_DAYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_quality_report_sql(table, **_STATION_DAY_CHECKS)})"
    for table in ("station_days", "station_day_revisions")
)

CHECK_SCORED_DAYS = f"WITH archive AS ({with_aqi(ARCHIVE)})" + _quality_report_sql(
    "archive", **_STATION_DAY_CHECKS, **_AQI_CHECKS
)

CHECK_CITY_DAYS = _quality_report_sql(
    _CITY_DAYS,
    repeated_city_day=_count_duplicates_sql("city_id", "date"),
    thin_city=_count_cities_sql("count(DISTINCT date) FILTER (aqi IS NOT NULL) < 730"),
    city_with_absent_dates=_count_cities_sql(
        "count(DISTINCT date) <= max(date) - min(date)"
    ),
    unknown_category=_rows(f"aqi_bucket NOT {_IS_CATEGORY}"),
    **_AQI_CHECKS,
)

CHECK_FEATURES = WITH_FEATURES + _quality_report_sql(
    "features",
    repeated_city_day=_count_duplicates_sql("city_id", "date"),
    no_history=_rows(format_each("{0} IS NULL", HISTORY_FEATURES, " OR ")),
    no_target=_rows("target_aqi IS NULL OR target_bucket IS NULL"),
    calendar_out_of_range=_rows(
        "month NOT BETWEEN 1 AND 12 OR day_of_year NOT BETWEEN 1 AND 366 OR day_of_week NOT BETWEEN 0 AND 6"
    ),
)

CHECK_SPLIT = WITH_FEATURES + _quality_report_sql(
    "split_rows",
    crosses_cutoff=_rows("(split = 'test') <> (date >= DATE '2022-04-01')"),
    no_label_today=_rows("aqi IS NULL OR aqi_bucket IS NULL"),
    unknown_target=_rows(f"target_bucket IS NULL OR target_bucket NOT {_IS_CATEGORY}"),
)

LEAKAGE_AUDIT = _audit_sql(f"""
SELECT city_id, date, (aqi + lag(aqi) OVER days + lag(aqi, 2) OVER days + lead(aqi) OVER days) IS NOT NULL,
       lead(aqi) OVER days, lag(aqi) OVER days, (aqi + lag(aqi) OVER days + lag(aqi, 2) OVER days) / 3
FROM {_CITY_DAYS} WINDOW days AS (PARTITION BY city_id ORDER BY date)""")

FEATURE_AUDIT = WITH_FEATURES + _audit_sql(
    "SELECT city_id, date, true, target_aqi, aqi_lag_1, aqi_roll_mean_3 FROM features"
)

STAGE_SUMMARY = f"""{WITH_FEATURES}
SELECT 'hourly' AS stage, count(*) AS n_rows, count(DISTINCT station) AS n_entities,
       min(datetime)::DATE AS first_date, max(datetime)::DATE AS last_date, NULL::BIGINT AS n_with_aqi
FROM hourly_readings
UNION ALL SELECT 'station_day', count(*), count(DISTINCT station), min(date), max(date), count(aqi)
FROM ({with_aqi(ARCHIVE)})
UNION ALL SELECT 'city_day', count(*), count(DISTINCT city_id), min(date), max(date), count(aqi) FROM {_CITY_DAYS}
UNION ALL SELECT 'features', count(*), count(DISTINCT city_id), min(date), max(date), count(aqi) FROM features"""
