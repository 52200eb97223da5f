"""DuckDB reference queries for :mod:`hazecast.plans.cities`."""

from __future__ import annotations

from hazecast.plans.stations_sql import ARCHIVE, format_each, pooled
from hazecast.schemas import MODEL_POLLUTANTS

_POLLUTANT_COLUMNS = format_each('"{0}"', MODEL_POLLUTANTS)
_FORWARD_FILL_TEMPLATE = 'coalesce("{0}", lag("{0}", 1) OVER days, lag("{0}", 2) OVER days, lag("{0}", 3) OVER days) AS "{0}"'


def cleaning_ctes(archive_sql: str) -> str:
    """Build a ``WITH`` clause with one CTE per cleaning step, ending in ``filled``."""
    return f"""
WITH recent AS (SELECT * FROM ({archive_sql}) WHERE date >= DATE '2018-01-01'),
pooled AS ({pooled("FROM recent")}),
labelled AS (SELECT * FROM pooled WHERE aqi IS NOT NULL),
spans AS (
    SELECT city, state, min(date) AS first_day, max(date) AS last_day, count(*) AS present_days
    FROM labelled GROUP BY ALL HAVING count(*) >= 730
),
calendar AS (SELECT city, state, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM spans),
grid AS (SELECT * FROM calendar LEFT JOIN labelled USING (city, state, date)),
filled AS (
    SELECT city || ', ' || state AS city_id, city, state, date, {format_each(_FORWARD_FILL_TEMPLATE, MODEL_POLLUTANTS)}, aqi, aqi_bucket
    FROM grid WINDOW days AS (PARTITION BY city, state ORDER BY date)
)"""


def _unpivot_pollutants(table: str) -> str:
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (value FOR pollutant IN ({_POLLUTANT_COLUMNS})))"


_CLEANING_CTES = cleaning_ctes(ARCHIVE)

CLEAN_CITY_DAYS = f"{_CLEANING_CTES} SELECT * FROM filled"

POOLED_CITY_DAYS = pooled(ARCHIVE)

UNFILLED_CITY_DAYS = f"{_CLEANING_CTES} SELECT * EXCLUDE (n_stations) FROM grid"

CLEANING_FUNNEL = f"""{_CLEANING_CTES},
steps(step_no, step_name, n_rows, n_cities) AS (
    SELECT 1, 'input', count(*), count(DISTINCT (city, state)) FROM station_days
    UNION ALL SELECT 2, 'from_2018', count(*), count(DISTINCT (city, state)) FROM recent
    UNION ALL SELECT 3, 'pooled', count(*), count(DISTINCT (city, state)) FROM pooled
    UNION ALL SELECT 4, 'labelled', count(*), count(DISTINCT (city, state)) FROM labelled
    UNION ALL SELECT 5, 'enough_history', coalesce(sum(present_days), 0)::BIGINT, count(*) FROM spans
    UNION ALL SELECT 6, 'gridded', count(*), count(DISTINCT (city, state)) FROM grid
)
SELECT *, n_rows - lag(n_rows) OVER (ORDER BY step_no) AS row_change FROM steps"""

CALENDAR_GAPS = f"""{_CLEANING_CTES}
SELECT city, state, min(date) AS first_day, max(date) AS last_day, count(*) AS expected_days,
       count(aqi) AS present_days, count(*) - count(aqi) AS missing_days, count(*) > count(aqi) AS has_gaps
FROM grid GROUP BY ALL"""

MISSING_RUNS = f"""{_CLEANING_CTES},
marked AS (
    SELECT *, count(value) OVER (PARTITION BY city, state, pollutant ORDER BY date) AS run FROM {_unpivot_pollutants("grid")}
),
runs AS (SELECT city, state, pollutant, run, count(*) - count(value) AS days FROM marked GROUP BY ALL)
SELECT city, state, pollutant, count(*) FILTER (days > 0) AS n_runs, max(days) AS longest_run,
       count(*) FILTER (days > 3) AS n_runs_over_limit, sum(days)::BIGINT AS missing_days
FROM runs GROUP BY ALL"""

_IMPACT = """
SELECT '{0}' AS pollutant, count(*) AS n_rows, count(*) - count(grid."{0}") AS n_missing_before,
       count(*) - count(filled."{0}") AS n_missing_after
FROM grid JOIN filled USING (city, state, date)"""

FILL_IMPACT = f"""{_CLEANING_CTES}
SELECT * EXCLUDE (n_rows), 100 * n_missing_before / nullif(n_rows, 0) AS pct_before,
       100 * n_missing_after / nullif(n_rows, 0) AS pct_after, pct_before - pct_after AS filled_points
FROM ({format_each(_IMPACT, MODEL_POLLUTANTS, " UNION ALL ")})"""

CITY_NAME_COLLISIONS = """
SELECT city, state, city || ', ' || state AS city_id, count(DISTINCT date) AS n_colliding_days,
       min(date) AS first_day, max(date) AS last_day
FROM station_days own
WHERE date >= DATE '2018-01-01' AND EXISTS (
    SELECT 1 FROM station_days other WHERE other.city = own.city AND other.date = own.date AND other.state <> own.state
)
GROUP BY city, state"""
