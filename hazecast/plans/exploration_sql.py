"""DuckDB SQL equivalents of the jobs in :mod:`hazecast.plans.exploration`."""

from __future__ import annotations

from hazecast.plans.cities_sql import CALENDAR_GAPS
from hazecast.plans.features_sql import SEASON, missingness_sql
from hazecast.plans.stations_sql import ARCHIVE, format_each, with_aqi
from hazecast.schemas import POLLUTANTS, SCORED_STATION_DAYS

_VARIABLES = [*POLLUTANTS, "aqi"]

_WITH_SCORED = f"""
WITH scored AS MATERIALIZED ({with_aqi(ARCHIVE)}),
labelled AS (SELECT * FROM scored WHERE aqi IS NOT NULL),
established AS (
    SELECT * FROM labelled WHERE city IN (SELECT city FROM labelled GROUP BY city HAVING count(DISTINCT date) >= 730)
),
pairs AS (
    SELECT today.city, today.station, today.date, today.aqi, tomorrow.aqi AS aqi_tomorrow
    FROM labelled today JOIN labelled tomorrow
      ON tomorrow.city = today.city AND tomorrow.station = today.station AND tomorrow.date = today.date + 1
)"""


def _histogram_sql(source_sql: str, n_bins: int, count_alias: str) -> str:
    return f"""
WITH observed(x) AS ({source_sql}),
ends AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS lo, max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS hi
    FROM observed HAVING count(*) > 0
),
bins AS (
    SELECT bin_no, lo + bin_no * (hi - lo) / {n_bins} AS bin_low, lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_high
    FROM (SELECT *, unnest(range({n_bins}))::INT AS bin_no FROM ends)
)
SELECT bins.*, count(x) AS {count_alias}
FROM bins LEFT JOIN observed ON x > bin_low - 1e-9 AND (x <= bin_high - 1e-9 OR bin_no = {n_bins - 1}) GROUP BY ALL"""


def _correlation_sql(x_col: str, y_col: str) -> str:
    return f"if(min({x_col}) < max({x_col}) AND min({y_col}) < max({y_col}), corr({x_col}, {y_col}), NULL)"


def _top_k_sql(
    list_name: str,
    source_sql: str,
    label_expr: str,
    metric_col: str,
    direction: str,
    k: int,
) -> str:
    return f"""
SELECT '{list_name}' AS list_name, row_number() OVER (ORDER BY {metric_col} {direction}, {label_expr})::INT AS ranking,
       {label_expr} AS place, {metric_col} AS amount
FROM ({source_sql}) QUALIFY ranking <= {k}"""


CITY_COVERAGE = """
SELECT city, count(*) AS n_rows, count(DISTINCT date) AS n_days, count(DISTINCT station) AS n_stations,
       min(date) AS first_day, max(date) AS last_day, last_day - first_day + 1 AS span_days,
       n_days / span_days AS completeness
FROM station_days GROUP BY city"""

COVERAGE_THRESHOLDS = f"""
SELECT min_days, (SELECT count(*) FROM ({CITY_COVERAGE}) WHERE n_days >= min_days) AS n_cities
FROM (VALUES (100), (365), (730), (1825), (3650)) thresholds(min_days)"""

COVERAGE_HISTOGRAM = _histogram_sql(
    f"SELECT n_days FROM ({CITY_COVERAGE})", 50, "n_cities"
)

COLUMN_MISSINGNESS = _WITH_SCORED + missingness_sql("scored", SCORED_STATION_DAYS.names)

AQI_SUMMARY = f"""{_WITH_SCORED}
SELECT count(*) AS n_rows, avg(aqi) AS mean_aqi, stddev_samp(aqi) AS std_aqi, min(aqi) AS min_aqi,
       quantile_cont(aqi, 0.25) AS p25, quantile_cont(aqi, 0.5) AS p50, quantile_cont(aqi, 0.75) AS p75,
       max(aqi) AS max_aqi, if(min_aqi < max_aqi, skewness(aqi), NULL) AS skew
FROM labelled"""

AQI_HISTOGRAM = _histogram_sql(f"{_WITH_SCORED} SELECT aqi FROM labelled", 60, "n_rows")

CATEGORY_DISTRIBUTION = f"""{_WITH_SCORED},
counts AS (
    SELECT category, severity, aqi_high, count(aqi) AS n_rows
    FROM aqi_categories LEFT JOIN labelled ON category = aqi_bucket GROUP BY ALL
)
SELECT category, severity, lag(aqi_high, 1, 0) OVER (ORDER BY severity) AS band_low, aqi_high AS band_high, n_rows,
       100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS pct,
       max(n_rows) OVER () / min(nullif(n_rows, 0)) OVER () AS imbalance_ratio
FROM counts"""

AQI_BY_PERIOD = f"""{_WITH_SCORED}
SELECT grain, period_name, count(*) AS n_rows, count(aqi) AS n_with_aqi, avg(aqi) AS mean_aqi
FROM (
    SELECT aqi, unnest(['month', 'season', 'year']) AS grain,
           unnest([strftime(date, '%m'), {SEASON}, year(date)::VARCHAR]) AS period_name
    FROM scored
) GROUP BY ALL"""

ESTABLISHED_STATION_DAYS = f"{_WITH_SCORED} SELECT city, state, station, date, aqi, aqi_bucket FROM established"

CONSECUTIVE_DAY_PAIRS = f"{_WITH_SCORED} SELECT * FROM pairs"

PERSISTENCE_SIGNAL = f"""{_WITH_SCORED}
SELECT (SELECT count(*) FROM labelled) AS n_with_aqi, count(*) AS n_pairs, avg(abs(aqi - aqi_tomorrow)) AS mae,
       sqrt(avg((aqi - aqi_tomorrow) ^ 2)) AS rmse, {_correlation_sql("aqi", "aqi_tomorrow")} AS correlation
FROM pairs"""

CITY_AQI_STATS = f"""{_WITH_SCORED}
SELECT city, count(*) AS n_rows, count(DISTINCT date) AS n_days, avg(aqi) AS mean_aqi, median(aqi) AS median_aqi
FROM established GROUP BY city"""

CITY_EXTREMES = f"""
SELECT list_name AS side, ranking, place AS city, amount AS mean_aqi
FROM ({_top_k_sql("cleanest", CITY_AQI_STATS, "city", "mean_aqi", "ASC", 10)}
      UNION ALL {_top_k_sql("dirtiest", CITY_AQI_STATS, "city", "mean_aqi", "DESC", 10)})"""

STATIONS_PER_CITY = f"""{_WITH_SCORED}
SELECT *, n_stations > 1 AS is_multi_station, count(*) FILTER (n_stations > 1) OVER () AS n_multi_station_cities
FROM (SELECT city, count(DISTINCT station) AS n_stations FROM established GROUP BY city)"""

POLLUTANT_CORRELATIONS = f"""{_WITH_SCORED},
measured AS (FROM labelled UNPIVOT (value FOR variable IN ({format_each('"{0}"', _VARIABLES)}))),
observed AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
           {_correlation_sql("a.value", "b.value")} AS correlation
    FROM measured a JOIN measured b USING (station, date) GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n_pairs, correlation
FROM (SELECT variable_a, unnest({_VARIABLES}) AS variable_b FROM (SELECT unnest({_VARIABLES}) AS variable_a))
LEFT JOIN observed USING (variable_a, variable_b)"""

AQI_DRIVERS = f"""
SELECT variable_a AS pollutant, n_pairs, correlation,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, variable_a)::INT AS ranking
FROM ({POLLUTANT_CORRELATIONS}) WHERE variable_a <> 'aqi' AND variable_b = 'aqi'"""

TOP_CITIES = " UNION ALL ".join(
    [
        _top_k_sql("most_days", CITY_COVERAGE, "city", "n_days", "DESC", 10),
        _top_k_sql("fewest_days", CITY_COVERAGE, "city", "n_days", "ASC", 10),
        _top_k_sql(
            "most_stations", STATIONS_PER_CITY, "city", "n_stations", "DESC", 10
        ),
        _top_k_sql(
            "most_missing_days",
            CALENDAR_GAPS,
            "city || ', ' || state",
            "missing_days",
            "DESC",
            5,
        ),
    ]
)

_REPORTS = {
    "city_coverage": CITY_COVERAGE,
    "coverage_thresholds": COVERAGE_THRESHOLDS,
    "coverage_histogram": COVERAGE_HISTOGRAM,
    "column_missingness": COLUMN_MISSINGNESS,
    "aqi_summary": AQI_SUMMARY,
    "aqi_histogram": AQI_HISTOGRAM,
    "category_distribution": CATEGORY_DISTRIBUTION,
    "aqi_by_period": AQI_BY_PERIOD,
    "persistence_signal": PERSISTENCE_SIGNAL,
    "sample_day_pairs": f"{CONSECUTIVE_DAY_PAIRS} QUALIFY row_number() OVER () <= 20000",
    "city_aqi_stats": CITY_AQI_STATS,
    "city_extremes": CITY_EXTREMES,
    "stations_per_city": STATIONS_PER_CITY,
    "pollutant_correlations": POLLUTANT_CORRELATIONS,
    "aqi_drivers": AQI_DRIVERS,
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})"
    for name, sql in _REPORTS.items()
)
