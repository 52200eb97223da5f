"""Clean station-days into one continuous daily series per city, and report the impact of each step."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, inline, lag, when

from hazecast import schemas
from hazecast.functions.aqi import has_aqi
from hazecast.functions.dates import span_days
from hazecast.functions.numbers import finite_or_null, percent
from hazecast.functions.text import city_id
from hazecast.operators import quality, series
from hazecast.operators.scoring import get_labelled_days
from hazecast.schemas import MODEL_POLLUTANTS, LOCATION_KEY
from hazecast.standard import AqiStandard


@dataclass(frozen=True)
class CleaningRules:
    """The start date, minimum history per city and forward-fill limit for missing concentrations.

    By default the series start in 2018, because the station network was too sparse before then. A city
    needs two years of days with an AQI so that every season is covered twice.
    """

    first_date: dt.date = dt.date(2018, 1, 1)
    min_days: int = 730
    fill_days: int = 3


DEFAULT_RULES = CleaningRules()


def aggregate_stations(station_days: DataFrame) -> DataFrame:
    """Return one row per city, state and date with ``n_stations`` and the mean of each pollutant's finite values.

    A city's AQI is computed from these means, not by averaging station AQIs, so stations that each
    report too few pollutants can still produce an AQI when combined.
    """
    means = [
        avg(finite_or_null(pollutant)).alias(pollutant)
        for pollutant in MODEL_POLLUTANTS
    ]
    return station_days.groupBy(*LOCATION_KEY, "date").agg(
        count("*").alias("n_stations"), *means
    )


def labelled_city_days(station_days: DataFrame, standard: AqiStandard) -> DataFrame:
    """Return the aggregated city-days that have an AQI, with ``aqi`` and ``aqi_bucket`` added."""
    return get_labelled_days(aggregate_stations(station_days), standard)


def _select_modelled_days(
    station_days: DataFrame, standard: AqiStandard, rules: CleaningRules
) -> DataFrame:
    return labelled_city_days(
        station_days.where(col("date") >= rules.first_date), standard
    ).drop("n_stations")


def city_grid(
    station_days: DataFrame, standard: AqiStandard, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build a daily series for each city with enough history, inserting null rows for days without an AQI."""
    eligible_days = series.drop_short_series(
        _select_modelled_days(station_days, standard, rules),
        LOCATION_KEY,
        rules.min_days,
    )
    return series.fill_calendar(eligible_days, LOCATION_KEY)


def city_series(
    station_days: DataFrame, standard: AqiStandard, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`city_grid` with short pollutant gaps forward-filled. Labels are never filled."""
    filled = series.forward_fill(
        city_grid(station_days, standard, rules),
        LOCATION_KEY,
        MODEL_POLLUTANTS,
        rules.fill_days,
    )
    return filled.withColumn("city_id", city_id()).select(*schemas.CITY_DAYS.names)


def validate_city_series(
    city_days: DataFrame,
    standard: AqiStandard,
    rules: CleaningRules = DEFAULT_RULES,
    allow_empty: bool = False,
) -> None:
    """Raise if ``city_days`` violates the invariants guaranteed by :func:`city_series`."""
    report = quality.check_city_days(
        city_days, standard.scale, rules.min_days, city=LOCATION_KEY
    )
    quality.raise_on_violations(report, "city-days", allow_empty)


def city_gaps(
    station_days: DataFrame, standard: AqiStandard, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the missing dates for each city with enough history, before calendar gaps are filled."""
    gaps = series.summarize_calendar_gaps(
        _select_modelled_days(station_days, standard, rules), LOCATION_KEY
    )
    return gaps.where(col("present_days") >= rules.min_days)


def fill_impact(grid: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Report each pollutant's null count and percentage in a :func:`city_grid` before and after forward fill."""
    filled = series.forward_fill(
        grid, LOCATION_KEY, MODEL_POLLUTANTS, rules.fill_days, suffix="_filled"
    )
    null_counts_sql = ", ".join(
        f"struct('{name}' AS pollutant, count_if(`{name}` IS NULL) AS n_missing_before, "
        f"count_if(`{name}_filled` IS NULL) AS n_missing_after)"
        for name in MODEL_POLLUTANTS
    )
    counts = filled.selectExpr(
        "count(*) AS n_rows", f"array({null_counts_sql}) AS counts"
    )
    pct_before = percent("n_missing_before", "n_rows")
    pct_after = percent("n_missing_after", "n_rows")
    return (
        counts.select("n_rows", inline("counts"))
        .withColumns(
            {
                "pct_before": pct_before,
                "pct_after": pct_after,
                "filled_points": pct_before - pct_after,
            }
        )
        .drop("n_rows")
    )


def cleaning_funnel(
    station_days: DataFrame, standard: AqiStandard, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and cities remaining after each cleaning step, in a single pass over the archive."""
    in_date_range = col("date") >= rules.first_date
    city_days = aggregate_stations(station_days).withColumn(
        "labelled", when(in_date_range & has_aqi(standard), col("date"))
    )
    has_enough_history = count("labelled") >= rules.min_days
    step_counts = {
        "input": F.sum("n_stations"),
        f"from_{rules.first_date.year}": F.sum(when(in_date_range, col("n_stations"))),
        "pooled": count_if(in_date_range),
        "labelled": count("labelled"),
        "enough_history": when(has_enough_history, count("labelled")),
        "gridded": when(
            has_enough_history, span_days(F.min("labelled"), F.max("labelled"))
        ),
    }
    city_counts = city_days.groupBy(*LOCATION_KEY).agg(
        *(n_rows.alias(step) for step, n_rows in step_counts.items())
    )
    steps_sql = ", ".join(
        f"struct({step_no} AS step_no, '{step}' AS step_name, "
        f"nvl(sum(`{step}`), 0) AS n_rows, count_if(`{step}` > 0) AS n_cities)"
        for step_no, step in enumerate(step_counts, start=1)
    )
    funnel = city_counts.selectExpr(f"array({steps_sql}) AS steps").select(
        inline("steps")
    )
    return funnel.withColumn(
        "row_change", col("n_rows") - lag("n_rows").over(Window.orderBy("step_no"))
    )
