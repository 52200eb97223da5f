"""DuckDB SQL equivalents of the jobs in :mod:`hazecast.plans.features`."""

from __future__ import annotations

from hazecast.plans.stations_sql import format_each, with_finite
from hazecast.schemas import (
    HISTORY_FEATURES,
    MODEL_POLLUTANTS,
    NUMERIC_FEATURES,
    TARGETS,
)

SEASON = """CASE WHEN month(date) BETWEEN 3 AND 5 THEN 'Summer' WHEN month(date) BETWEEN 6 AND 9 THEN 'Monsoon'
                 WHEN month(date) BETWEEN 10 AND 11 THEN 'Post-Monsoon' ELSE 'Winter' END"""

_SEASON_INPUTS = {
    "season_monsoon": "Monsoon",
    "season_post_monsoon": "Post-Monsoon",
    "season_summer": "Summer",
    "season_winter": "Winter",
}
INPUT_LIST = "[" + format_each('"{0}"', [*NUMERIC_FEATURES, *_SEASON_INPUTS]) + "]"

_ROLLING_STATS_TEMPLATE = """
    if(count(*) FILTER (age BETWEEN 0 AND {0} - 1) = {0}, avg(aqi) FILTER (age BETWEEN 0 AND {0} - 1), NULL)
        AS aqi_roll_mean_{0},
    if(count(*) FILTER (age BETWEEN 0 AND {0} - 1) = {0}, stddev_samp(aqi) FILTER (age BETWEEN 0 AND {0} - 1), NULL)
        AS aqi_roll_std_{0}"""
_MISSING_HISTORY_OR_TARGET = format_each(
    "{0} IS NULL", [*HISTORY_FEATURES, *TARGETS], " OR "
)
_MISSING_POLLUTANT = format_each('"{0}" IS NULL', MODEL_POLLUTANTS, " OR ")

# Shared CTEs: ``candidates`` has a row for every city-day; ``features`` keeps those with complete history and targets.
WITH_FEATURES = f"""
WITH labels AS (
    SELECT city_id, date, aqi, aqi_bucket FROM city_days
    WHERE isfinite(aqi) AND aqi_bucket IN (SELECT category FROM aqi_categories)
),
surroundings AS (
    SELECT city_id, date + age AS date,
           {format_each("max(aqi) FILTER (age = {0}) AS aqi_lag_{0}", [1, 2, 3, 7])}, {format_each(_ROLLING_STATS_TEMPLATE, [3, 7])},
           max(aqi) FILTER (age = -1) AS target_aqi, max(aqi_bucket) FILTER (age = -1) AS target_bucket
    FROM (SELECT *, unnest(range(-1, 8))::INT AS age FROM labels) GROUP BY 1, 2
),
candidates AS (
    SELECT city_id, city, state, date, labels.aqi, labels.aqi_bucket, {SEASON} AS season,
           {format_each('"{0}"', [*MODEL_POLLUTANTS, *HISTORY_FEATURES])},
           month(date)::INT AS month, dayofyear(date)::INT AS day_of_year, (isodow(date) - 1)::INT AS day_of_week,
           (isodow(date) >= 6)::INT AS is_weekend, target_aqi, target_bucket
    FROM ({with_finite("city_days", MODEL_POLLUTANTS)})
    LEFT JOIN labels USING (city_id, date) LEFT JOIN surroundings USING (city_id, date)
),
features AS (SELECT * FROM candidates WHERE NOT ({_MISSING_HISTORY_OR_TARGET})),
split_rows AS (SELECT *, if(date < DATE '2022-04-01', 'train', 'test') AS split FROM features),
train AS (SELECT * FROM split_rows WHERE split = 'train')"""


def missingness_sql(table: str, columns: list[str]) -> str:
    """Build a query that ranks the given columns of a table by null count."""
    null_count_template = (
        """SELECT '{0}' AS column_name, count(*) - count("{0}") AS n_missing, count(*) AS n FROM """
        + table
    )
    return f"""
SELECT column_name, n_missing, 100 * n_missing / nullif(n, 0) AS pct_missing,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS ranking
FROM ({format_each(null_count_template, columns, " UNION ALL ")})"""


FEATURE_CANDIDATES = f"{WITH_FEATURES} SELECT * FROM candidates"

BUILD_FEATURES = f"{WITH_FEATURES} SELECT * FROM features"

FEATURE_MISSINGNESS = WITH_FEATURES + missingness_sql(
    "candidates", [*NUMERIC_FEATURES, *TARGETS]
)

DROP_ATTRIBUTION = WITH_FEATURES + " UNION ALL ".join(
    f"""
SELECT '{cause}' AS cause, count(*) FILTER (lost) AS rows_lost, 100 * rows_lost / nullif(count(*), 0) AS pct_lost,
       count(*) - rows_lost AS rows_left, count(DISTINCT city_id) FILTER (NOT lost) AS cities_left
FROM (SELECT city_id, {drop_condition} AS lost FROM candidates)"""
    for cause, drop_condition in {
        "structural": _MISSING_HISTORY_OR_TARGET,
        "pollutant": _MISSING_POLLUTANT,
        "either": f"{_MISSING_HISTORY_OR_TARGET} OR {_MISSING_POLLUTANT}",
    }.items()
)

CALENDAR_DISTRIBUTION = f"""
SELECT season, count(date) AS n_rows, count(date) FILTER (isodow(date) >= 6) AS n_weekend,
       n_weekend / nullif(n_rows, 0) AS weekend_share
FROM (SELECT unnest(['Winter', 'Summer', 'Monsoon', 'Post-Monsoon', 'All']) AS season)
LEFT JOIN (SELECT date, unnest([{SEASON}, 'All']) AS season FROM city_days) USING (season)
GROUP BY season"""

SERIES_ENDPOINTS = f"""{WITH_FEATURES}
SELECT city_id, endpoint, date, aqi, aqi_lag_1, aqi_lag_7, aqi_roll_mean_3, target_aqi
FROM (SELECT city_id, 'first' AS endpoint, min(date) AS date FROM city_days GROUP BY city_id
      UNION ALL SELECT city_id, 'last', max(date) FROM city_days GROUP BY city_id)
JOIN candidates USING (city_id, date)"""

CITY_CATALOG = f"""{WITH_FEATURES}
SELECT city_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
       last_date - first_date + 1 - n_dates AS n_unavailable
FROM features GROUP BY city_id"""

REQUESTED_FEATURES = f"""{WITH_FEATURES}
SELECT city_id, date, {format_each('"{0}"', NUMERIC_FEATURES)}, season
FROM features SEMI JOIN (SELECT city_id, base_date AS date FROM forecast_requests) USING (city_id, date)"""

RECENT_HISTORY = f"""{WITH_FEATURES},
answerable AS (
    SELECT DISTINCT request_id, city_id, base_date
    FROM forecast_requests SEMI JOIN (SELECT city_id, date AS base_date FROM features) USING (city_id, base_date)
)
SELECT request_id, city_id, date, aqi
FROM answerable JOIN features USING (city_id) WHERE date > base_date - 30 AND date <= base_date"""

HOLDOUT_SPLIT = f"""{WITH_FEATURES}
SELECT split, count(*) AS n_rows, count(*) / (SELECT count(*) FROM features) AS share,
       count(DISTINCT city_id) AS n_cities, min(date) AS first_date, max(date) AS last_date
FROM split_rows GROUP BY split"""

UNSEEN_TEST_CITIES = f"""{WITH_FEATURES}
SELECT city_id, count(*) AS n_test_rows, min(date) AS first_date
FROM features ANTI JOIN train USING (city_id) GROUP BY city_id"""

TIME_SERIES_FOLDS = f"""{WITH_FEATURES},
numbered AS (SELECT *, row_number() OVER (ORDER BY date, city_id) AS place, count(*) OVER () AS n FROM train),
members AS (
    SELECT *, place <= n - (6 - fold) * (n // 6) AS trains
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered) WHERE n >= 6 AND place <= n - (5 - fold) * (n // 6)
)
SELECT fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_valid,
       min(date) FILTER (trains) AS train_first, max(date) FILTER (trains) AS train_last,
       min(date) FILTER (NOT trains) AS valid_first, max(date) FILTER (NOT trains) AS valid_last,
       arg_min(city_id, place) FILTER (NOT trains) AS valid_first_city
FROM members GROUP BY fold"""

BALANCED_CLASS_WEIGHTS = f"""{WITH_FEATURES}
SELECT *, 100 * n_rows / nullif((SELECT count(*) FROM train), 0) AS pct,
       (SELECT count(*) / count(DISTINCT target_bucket) FROM train) / nullif(n_rows, 0) AS weight
FROM (
    SELECT category, severity, count(date) AS n_rows
    FROM aqi_categories LEFT JOIN train ON category = target_bucket GROUP BY ALL
)"""

_MEDIAN_IMPUTE_TEMPLATE = (
    'coalesce("{0}"::DOUBLE, (SELECT median("{0}"::DOUBLE) FROM train)) AS "{0}"'
)
_STANDARDISE_TEMPLATE = """coalesce(
    ("{0}" - (SELECT avg("{0}") FROM filled_train))
    / (SELECT if(min("{0}") = max("{0}"), 1, stddev_pop("{0}")) FROM filled_train), 0) AS "{0}" """
_SEASON_ONE_HOT = ", ".join(
    f"(season = '{season}' AND season IN (SELECT season FROM train))::DOUBLE AS {name}"
    for name, season in _SEASON_INPUTS.items()
)

# Extends WITH_FEATURES with a ``prepared`` CTE holding the model inputs of every feature row.
WITH_INPUTS = f"""{WITH_FEATURES},
filled AS (SELECT city_id, date, split, season, {format_each(_MEDIAN_IMPUTE_TEMPLATE, NUMERIC_FEATURES)} FROM split_rows),
filled_train AS (SELECT * FROM filled WHERE split = 'train'),
prepared AS (SELECT city_id, date, split, {format_each(_STANDARDISE_TEMPLATE, NUMERIC_FEATURES)}, {_SEASON_ONE_HOT} FROM filled)"""

PREPARE_MODEL_INPUTS = f"{WITH_INPUTS} SELECT * FROM prepared"
