"""DuckDB SQL for the output tables of :mod:`hazecast.plans.streams` after all input has been processed.

The two station-day streams produce the same final rows as their batch jobs; see :mod:`hazecast.plans.stations_sql`.
"""

from __future__ import annotations

from hazecast.plans.stations_sql import (
    AGGREGATE_STATION_DAYS,
    DEDUPLICATED_READINGS,
    pooled,
)

STREAM_HOURLY_INGEST = DEDUPLICATED_READINGS

STREAM_CITY_AQI = f"""
SELECT city, state, date, n_stations, aqi, aqi_bucket, advisory
FROM ({pooled(AGGREGATE_STATION_DAYS)}) JOIN aqi_categories ON category = aqi_bucket
QUALIFY date = max(date) OVER (PARTITION BY city, state)"""
