"""DuckDB SQL for the results of :mod:`hazecast.plans.stations`, plus fragments shared with other queries."""

from __future__ import annotations

from collections.abc import Iterable

from hazecast.operators.ingest import HEADERS
from hazecast.schemas import INDEX_POLLUTANTS, POLLUTANTS


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def with_finite(table: str, columns: Iterable[str]) -> str:
    """Build a query on ``table`` that replaces NaN and infinite values in ``columns`` with null."""
    replacements = format_each(
        'CASE WHEN isfinite("{0}") THEN "{0}" END AS "{0}"', columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


_SUB_INDEX_TEMPLATE = """
CASE WHEN d.{0} IS NOT NULL THEN coalesce((
    SELECT arg_min(
        least(500, greatest(0, (index_high - index_low) / (conc_high - conc_low) * (d.{0} - conc_low) + index_low)),
        severity)
    FROM aqi_breakpoints WHERE pollutant = '{0}' AND d.{0} <= conc_high + 1e-9), 500)
END AS {0}_index"""
_SUB_INDEX_COLUMNS = format_each("{0}_index", INDEX_POLLUTANTS)


def _with_sub_indices(daily_sql: str) -> str:
    return f"""
SELECT *, (SELECT arg_min(category, severity) FROM aqi_categories WHERE scored.aqi <= aqi_high + 1e-9) AS aqi_bucket
FROM (
    SELECT *, CASE WHEN list_count([{_SUB_INDEX_COLUMNS}]) >= 3 AND coalesce(pm25_index, pm10_index) IS NOT NULL
                   THEN greatest({_SUB_INDEX_COLUMNS}) END AS aqi
    FROM (SELECT *, {format_each(_SUB_INDEX_TEMPLATE, INDEX_POLLUTANTS)} FROM ({daily_sql}) d)
) scored"""


def with_aqi(daily_sql: str) -> str:
    """Build a query that adds ``aqi`` and ``aqi_bucket`` to daily concentrations."""
    return (
        f"SELECT * EXCLUDE ({_SUB_INDEX_COLUMNS}) FROM ({_with_sub_indices(daily_sql)})"
    )


def pooled(station_days_sql: str) -> str:
    """Build a query that averages station-days by city, state and date, then computes the AQI."""
    mean_exprs = format_each('avg("{0}") AS "{0}"', POLLUTANTS[:9])
    return with_aqi(
        f"SELECT city, state, date, count(*) AS n_stations, {mean_exprs} FROM ({station_days_sql}) GROUP BY ALL"
    )


def _stations_sql(condition: str) -> str:
    return f"""
SELECT file_name AS station, city, state FROM station_registry WHERE file_name IS NOT NULL AND {condition}
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY file_name)"""


_LINES = """
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT file_name, line_no,
           [trim(field, '"') FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM station_lines
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)"""


def _parsed_lines_sql(condition: str) -> str:
    field_exprs = {
        name: f"fields[list_position(header, '{header}')]"
        for name, header in HEADERS.items()
    }
    pollutant_exprs = ", ".join(
        f'try_cast(trim({field_exprs[name]}) AS DOUBLE) AS "{name}"'
        for name in POLLUTANTS
    )
    parsed_sql = f"""(
SELECT try_strptime({field_exprs["datetime"]}, '%Y-%m-%d %H:%M:%S') AS datetime, station, city, state, {pollutant_exprs}, line_no
FROM ({_LINES}) JOIN ({_stations_sql(condition)}) ON file_name = station || '.csv'
WHERE city IS NOT NULL AND NOT is_header)"""
    return with_finite(parsed_sql, POLLUTANTS)


def hourly_readings_sql(condition: str) -> str:
    """Build a query for the deduplicated hourly readings of stations whose registry entries match ``condition``."""
    return f"""
SELECT * EXCLUDE (line_no) FROM ({_parsed_lines_sql(condition)}) WHERE datetime IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY station, datetime)"""


def _with_rolling_means(readings_sql: str) -> str:
    mean_exprs = format_each(
        "CASE WHEN count({0}) OVER recent >= 6 THEN avg({0}) OVER recent END AS {0}_mean",
        ["co", "o3"],
    )
    return f"""
SELECT *, {mean_exprs} FROM ({readings_sql}) WINDOW recent AS (PARTITION BY station ORDER BY datetime ROWS 7 PRECEDING)"""


def _station_days_sql(readings_sql: str) -> str:
    agg_exprs = ", ".join(
        (
            f"max({name}_mean) AS {name}"
            if name in ("co", "o3")
            else f'avg("{name}") AS "{name}"'
        )
        for name in POLLUTANTS
    )
    return with_aqi(
        f"""
SELECT city, state, station, datetime::DATE AS date, {agg_exprs}, {format_each("count({0}) AS {0}_n", INDEX_POLLUTANTS)}
FROM ({_with_rolling_means(readings_sql)}) WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL"""
    )


ARCHIVE = with_finite("station_days", POLLUTANTS)

DEDUPLICATED_READINGS = f"""
SELECT datetime, station, city, state, {format_each('"{0}"', POLLUTANTS)}, reading_id
FROM ({with_finite("hourly_readings", POLLUTANTS)}) WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, datetime ORDER BY reading_id) = 1"""

STATION_DIRECTORY = f"SELECT station || '.csv' AS file_name, * FROM ({_stations_sql('true')}) WHERE city IS NOT NULL"

LOAD_HOURLY = hourly_readings_sql("true")


STATION_FILE_AUDIT = f"""
WITH entries AS (
    SELECT file_name AS station, count(*) AS n_entries, arg_max(city IS NULL, entry_no) AS lacks_city
    FROM station_registry WHERE file_name IS NOT NULL GROUP BY ALL
), delivered AS (
    SELECT file_name[:-5] AS station, count(*) - 1 AS n_lines, any_value(header) AS header
    FROM ({_LINES}) WHERE ends_with(file_name, '.csv') GROUP BY ALL
), parsed AS (
    SELECT station, count(*) - count(datetime) AS n_bad_time, count(datetime) - count(DISTINCT datetime) AS n_repeated,
           count(DISTINCT datetime) AS n_kept
    FROM ({_parsed_lines_sql("true")}) GROUP BY ALL
)
SELECT station,
       CASE WHEN entries.n_entries IS NULL THEN 'unlisted' WHEN header IS NULL THEN 'no_file'
            WHEN lacks_city THEN 'no_city' ELSE 'loaded' END AS status,
       coalesce(entries.n_entries, 0) AS n_entries, coalesce(delivered.n_lines, 0) AS n_lines,
       {format_each("if(status = 'loaded', coalesce(parsed.{0}, 0), NULL) AS {0}", ["n_bad_time", "n_repeated", "n_kept"])},
       if(status = 'loaded', len(list_intersect(header, {[HEADERS[name] for name in POLLUTANTS]})), NULL)::INT
           AS n_pollutant_columns
FROM entries FULL JOIN delivered USING (station) LEFT JOIN parsed USING (station)"""

BUILD_DAILY_AQI = _station_days_sql(LOAD_HOURLY)

AGGREGATE_STATION_DAYS = _station_days_sql(DEDUPLICATED_READINGS)

ROLLING_8H_MEANS = f"SELECT station, datetime, co, co_mean, o3, o3_mean FROM ({_with_rolling_means(DEDUPLICATED_READINGS)})"

SCORE_AQI = f"SELECT city, state, station, date, {_SUB_INDEX_COLUMNS}, aqi, aqi_bucket FROM ({_with_sub_indices(ARCHIVE)})"

WORST_AIR_CITIES = f"""
SELECT row_number() OVER (ORDER BY avg(aqi) DESC, city, state)::INT AS ranking, city, state,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, count(*) AS n_days,
       count(*) FILTER (aqi_bucket IN ('Poor', 'Very Poor', 'Severe')) AS n_poor_or_worse
FROM ({pooled(AGGREGATE_STATION_DAYS)}) WHERE aqi IS NOT NULL GROUP BY city, state QUALIFY ranking <= 10"""
