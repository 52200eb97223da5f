"""DuckDB SQL for the results of :mod:`hazecast.plans.revisions`."""

from __future__ import annotations

from hazecast.plans.cities_sql import cleaning_ctes
from hazecast.plans.stations_sql import ARCHIVE, format_each, with_aqi, with_finite
from hazecast.schemas import HOUR_COUNT_COLUMNS, LOCATION_KEY, POLLUTANTS

_LATEST_VALID_REVISIONS = f"""
SELECT * EXCLUDE (revised_at) FROM ({with_finite("station_day_revisions", POLLUTANTS)})
WHERE date IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
QUALIFY revision_id = max(revision_id) OVER (PARTITION BY station, date)"""

_MERGED_ARCHIVE = f"""
SELECT * FROM ({ARCHIVE}) ANTI JOIN ({_LATEST_VALID_REVISIONS}) USING (station, date) UNION ALL BY NAME SELECT * FROM ({_LATEST_VALID_REVISIONS})"""

_EXACT_DIFF_TEMPLATE = "if(revised.{0} IS DISTINCT FROM archived.{0}, '{0}', NULL)"
_APPROX_DIFF_TEMPLATE = """if((revised."{0}" IS NULL) <> (archived."{0}" IS NULL)
    OR abs(revised."{0}" - archived."{0}") > 1e-8 + 1e-5 * abs(archived."{0}"), '{0}', NULL)"""

STATION_DAY_DIFF = f"""
WITH revised AS ({_LATEST_VALID_REVISIONS}),
archived AS (
    SELECT * FROM ({ARCHIVE}) days WHERE EXISTS (
        SELECT 1 FROM revised WHERE revised.station = days.station AND last_day(revised.date) = last_day(days.date)
    )
),
compared AS (
    SELECT station, date,
           CASE WHEN archived.city IS NULL THEN 'added' WHEN revised.city IS NULL THEN 'removed' ELSE 'changed' END
               AS difference,
           concat_ws(',', {format_each(_EXACT_DIFF_TEMPLATE, LOCATION_KEY)}, {format_each(_APPROX_DIFF_TEMPLATE, POLLUTANTS)},
                     {format_each(_EXACT_DIFF_TEMPLATE, HOUR_COUNT_COLUMNS)}) AS changes
    FROM archived FULL JOIN revised USING (station, date)
)
SELECT station, date, difference, if(difference = 'changed', changes, NULL) AS changed_columns
FROM compared WHERE difference <> 'changed' OR changes <> ''"""

UPSERT_STATION_DAYS = (
    f"SELECT * EXCLUDE (revision_id), revision_id FROM ({with_aqi(_MERGED_ARCHIVE)})"
)

REFRESH_CITY_DAYS = f"{cleaning_ctes(_MERGED_ARCHIVE)} SELECT * FROM filled"
