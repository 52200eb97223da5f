"""Data profiling reports for the station archive.

Inputs are station-days; a ``labelled`` parameter expects only rows that have an AQI. Cities are keyed by
name alone unless ``city_key`` is overridden; :func:`name_collisions` reports the resulting key collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    month,
    nullifzero,
    sqrt,
    try_divide,
    when,
    year,
)

from hazecast.functions.aqi import (
    category_band,
    severity_to_category,
    category_to_severity,
)
from hazecast.functions.dates import month_to_season, span_days
from hazecast.functions.numbers import correlation, percent
from hazecast.functions.text import city_id
from hazecast.operators import series
from hazecast.operators.cleaning import DEFAULT_RULES
from hazecast.operators.ordering import top_k, with_ranking
from hazecast.operators.quantiles import exact_quantiles
from hazecast.operators.reshape import count_codes, union_with_label
from hazecast.operators.skew import LookupTable
from hazecast.operators.statistics import correlations
from hazecast.schemas import LOCATION_KEY, POLLUTANTS
from hazecast.standard import POOR, SEVERITIES, CategoryScale

CITY_NAME_KEY = ("city",)
# Roughly one season, then one, two, five and ten years, in days.
HISTORY_THRESHOLDS = (100, 365, 730, 1825, 3650)


def table_summary(
    df: DataFrame, entity_col: str, date: Column, has_aqi: Column | None = None
) -> DataFrame:
    """Summarize any stage's table in one row: row count, distinct entities, date range and rows with an AQI."""
    return df.agg(
        count("*").alias("n_rows"),
        count_distinct(entity_col).alias("n_entities"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        (lit(None).cast("bigint") if has_aqi is None else count_if(has_aqi)).alias(
            "n_with_aqi"
        ),
    )


def city_coverage(
    station_days: DataFrame, city_key: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return each city's row, date and station counts, and the fraction of its date range that has data."""
    coverage = station_days.groupBy(*city_key).agg(
        count("*").alias("n_rows"),
        count_distinct("date").alias("n_days"),
        count_distinct("station").alias("n_stations"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    span = span_days("first_day", "last_day")
    return coverage.withColumns(
        {"span_days": span, "completeness": col("n_days") / span}
    )


def days_per_city(
    station_days: DataFrame, city_key: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Count the distinct dates per city as ``n_days``."""
    return station_days.groupBy(*city_key).agg(count_distinct("date").alias("n_days"))


def coverage_thresholds(
    coverage: DataFrame, thresholds: Sequence[int] = HISTORY_THRESHOLDS
) -> DataFrame:
    """Count the cities whose ``n_days`` meets each threshold."""
    counts = array(*(count_if(col("n_days") >= min_days) for min_days in thresholds))
    totals = coverage.agg(
        map_from_arrays(lit(list(thresholds)), counts).alias("counts")
    )
    return totals.select(explode("counts").alias("min_days", "n_cities"))


def _cities_with_min_history(
    labelled: DataFrame, city_key: Sequence[str], min_days: int, *agg_exprs: Column
) -> DataFrame:
    per_city = labelled.groupBy(*city_key).agg(
        count_distinct("date").alias("n_days"), *agg_exprs
    )
    return per_city.where(col("n_days") >= min_days)


def filter_by_min_history(
    labelled: DataFrame,
    city_key: Sequence[str] = CITY_NAME_KEY,
    min_days: int = DEFAULT_RULES.min_days,
) -> DataFrame:
    """Keep the rows of cities that have an AQI on at least ``min_days`` dates."""
    return LookupTable(
        _cities_with_min_history(labelled, city_key, min_days).select(*city_key)
    ).join(labelled, city_key, "semi")


def city_means(
    labelled: DataFrame,
    city_key: Sequence[str] = CITY_NAME_KEY,
    min_days: int = DEFAULT_RULES.min_days,
) -> DataFrame:
    """Return the row count, date count and mean station-day AQI of each city with at least ``min_days`` AQI dates."""
    agg_exprs = count("*").alias("n_rows"), avg("aqi").alias("mean_aqi")
    return _cities_with_min_history(labelled, city_key, min_days, *agg_exprs).select(
        *city_key, "n_rows", "n_days", "mean_aqi"
    )


def city_aqi_stats(
    labelled: DataFrame,
    city_key: Sequence[str] = CITY_NAME_KEY,
    min_days: int = DEFAULT_RULES.min_days,
) -> DataFrame:
    """Return :func:`city_means` with each city's exact ``median_aqi``."""
    medians = exact_quantiles(labelled, city_key, "aqi", {"median_aqi": 0.5})
    return city_means(labelled, city_key, min_days).join(medians, list(city_key))


def stations_per_city(
    labelled: DataFrame,
    city_key: Sequence[str] = CITY_NAME_KEY,
    min_days: int = DEFAULT_RULES.min_days,
) -> DataFrame:
    """Count the stations in each city with at least ``min_days`` AQI dates, and how many of those cities have several."""
    cities = _cities_with_min_history(
        labelled, city_key, min_days, count_distinct("station").alias("n_stations")
    )
    cities = cities.select(
        *city_key, "n_stations", (col("n_stations") > 1).alias("is_multi_station")
    )
    return cities.withColumn(
        "n_multi_station_cities", cities.agg(count_if("is_multi_station")).scalar()
    )


def city_extremes(means: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` least and ``k`` most polluted cities from :func:`city_means`. A city may appear in both lists."""
    rankings = {
        "cleanest": top_k(means, k, asc("mean_aqi"), "city"),
        "dirtiest": top_k(means, k, desc("mean_aqi"), "city"),
    }
    return union_with_label("side", rankings).select(
        "side", "ranking", "city", "mean_aqi"
    )


def top_places(
    cities: DataFrame, location: Column, metric_col: str, k: int, largest: bool = True
) -> DataFrame:
    """Return the ``k`` locations with the largest or smallest ``metric_col``, as ``(ranking, place, amount)``."""
    metric_df = cities.select(location.alias("place"), col(metric_col).alias("amount"))
    order_by = desc("amount") if largest else asc("amount")
    return top_k(metric_df, k, order_by, "place").select("ranking", "place", "amount")


def most_polluted_places(
    labelled_city_days: DataFrame, scale: CategoryScale, k: int = 10
) -> DataFrame:
    """Return the ``k`` locations with the highest mean daily AQI, with their counts of Poor or worse days."""
    per_location = labelled_city_days.groupBy(*LOCATION_KEY).agg(
        avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        count("*").alias("n_days"),
        count_if(category_to_severity("aqi_bucket", scale) >= POOR).alias(
            "n_poor_or_worse"
        ),
    )
    return top_k(per_location, k, desc("mean_aqi"), *LOCATION_KEY).select(
        "ranking", *per_location.columns
    )


def name_collisions(station_days: DataFrame) -> DataFrame:
    """Find same-named cities in different states that report on the same dates, with the count and range of those dates."""
    location_dates = station_days.select(*LOCATION_KEY, "date").distinct()
    colliding_keys = (
        location_dates.groupBy("city", "date").count().where(col("count") > 1)
    )
    return (
        location_dates.join(colliding_keys, ["city", "date"], "semi")
        .groupBy(*LOCATION_KEY, city_id().alias("city_id"))
        .agg(
            count("*").alias("n_colliding_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )


def category_counts(df: DataFrame, column: str, scale: CategoryScale) -> DataFrame:
    """Return ``n_rows`` and ``pct`` for each of the six categories of ``column``, including those with no rows."""
    counts = count_codes(
        df.select(category_to_severity(column, scale).alias("severity")),
        "severity",
        len(SEVERITIES),
    )
    return counts.select(
        severity_to_category("severity", scale).alias("category"),
        "severity",
        "n_rows",
        percent("n_rows", F.sum("n_rows").over(Window.partitionBy())).alias("pct"),
    )


def category_distribution(labelled: DataFrame, scale: CategoryScale) -> DataFrame:
    """Return :func:`category_counts` of ``aqi_bucket`` with AQI bands and the ratio of largest to smallest nonzero count."""
    global_window = Window.partitionBy()
    imbalance = F.max("n_rows").over(global_window) / F.min(nullifzero("n_rows")).over(
        global_window
    )
    return category_counts(labelled, "aqi_bucket", scale).select(
        "category",
        "severity",
        *category_band("severity", scale),
        "n_rows",
        "pct",
        imbalance.alias("imbalance_ratio"),
    )


def compute_class_weights(features: DataFrame, scale: CategoryScale) -> DataFrame:
    """Return :func:`category_counts` of the targets, with a ``weight`` that balances the observed classes."""
    global_window = Window.partitionBy()
    n_rows = col("n_rows")
    weight = try_divide(
        F.sum(n_rows).over(global_window),
        count_if(n_rows > 0).over(global_window) * n_rows,
    )
    return category_counts(features, "target_bucket", scale).withColumn(
        "weight", weight
    )


def aqi_by_period(scored_days: DataFrame) -> DataFrame:
    """Return row counts and mean AQI by month of year, season and year, rolled up from monthly aggregates."""
    monthly = scored_days.groupBy(
        year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        count("aqi").alias("n_with_aqi"),
        F.sum("aqi").alias("total"),
    )
    periods = {
        "month": format_string("%02d", "month"),
        "season": month_to_season(col("month")),
        "year": col("year").cast("string"),
    }
    exploded_periods = explode(
        map_from_arrays(lit(list(periods)), array(*periods.values()))
    )
    return (
        monthly.select("*", exploded_periods.alias("grain", "period_name"))
        .groupBy("grain", "period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_with_aqi").alias("n_with_aqi"),
            try_divide(F.sum("total"), F.sum("n_with_aqi")).alias("mean_aqi"),
        )
    )


def aqi_drivers(labelled: DataFrame) -> DataFrame:
    """Rank the pollutants by their signed correlation with the AQI."""
    correlation_df = correlations(
        labelled, [(pollutant, "aqi") for pollutant in POLLUTANTS]
    )
    report = correlation_df.select(
        col("variable_a").alias("pollutant"), "n_pairs", "correlation"
    )
    return with_ranking(report, desc_nulls_last("correlation"), "pollutant")


def _with_next_day_aqi(labelled: DataFrame) -> DataFrame:
    keys = ["city", "station"]
    return series.with_next_day(
        labelled.select(*keys, "date", "aqi"), keys, "aqi", "aqi_tomorrow"
    )


def get_consecutive_day_pairs(labelled: DataFrame) -> DataFrame:
    """Return ``aqi`` and ``aqi_tomorrow`` wherever a station has an AQI on two consecutive days."""
    return _with_next_day_aqi(labelled).where(isnotnull("aqi_tomorrow"))


def persistence_signal(labelled: DataFrame) -> DataFrame:
    """Return one row with the MAE, RMSE and correlation between the AQIs in :func:`get_consecutive_day_pairs`."""
    pairs_df = _with_next_day_aqi(labelled).withColumn(
        "aqi", when(isnotnull("aqi_tomorrow"), col("aqi"))
    )
    change = col("aqi_tomorrow") - col("aqi")
    return pairs_df.agg(
        count("*").alias("n_with_aqi"),
        count("aqi_tomorrow").alias("n_pairs"),
        avg(F.abs(change)).alias("mae"),
        sqrt(avg(change * change)).alias("rmse"),
        correlation("aqi", "aqi_tomorrow").alias("correlation"),
    )
