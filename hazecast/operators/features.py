"""Feature engineering on daily city series, with audits of the retained and dropped rows.

Lags, rolling statistics and targets use calendar-day offsets rather than row offsets, so a missing date
yields null instead of a value from the wrong day. All of them share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from hazecast import schemas
from hazecast.functions.dates import SEASONS, calendar_features, is_weekend, span_days
from hazecast.functions.numbers import finite_or_null, finite_columns, is_close, percent
from hazecast.operators.quality import any_null
from hazecast.operators.series import lag_sql
from hazecast.schemas import HISTORY_FEATURES, MODEL_POLLUTANTS, TARGETS
from hazecast.standard import CategoryScale

AUDIT_COUNTS = ("wrong_targets", "wrong_lags", "wrong_means")

_CITY = ("city_id",)
# These cover every day that the other features need, so if they are non-null the row's history is complete.
_LONGEST_LOOKBACK_FEATURES = (
    f"aqi_roll_mean_{max(schemas.ROLLING_DAYS)}",
    *(
        f"aqi_lag_{days}"
        for days in schemas.LAG_DAYS
        if days >= max(schemas.ROLLING_DAYS)
    ),
)


def _aqi_lag_sql(days: int) -> str:
    """Build SQL for the AQI ``days`` days ago. With date gaps it may be fewer than ``days`` rows back, never more."""
    return f"CASE {' '.join(f'WHEN _age_{offset} = {days} THEN _aqi_{offset}' for offset in range(days, 0, -1))} END"


def _rolling_stats_sql(days: int) -> dict[str, str]:
    """Build SQL for the rolling mean and sample standard deviation.

    Both use differences from the current day's AQI, so a constant window has a deviation of exactly 0.
    """
    diffs = [f"(_aqi_{offset} - aqi)" for offset in range(1, days)]
    sum_diffs = " + ".join(diffs)
    sum_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
    statistics = {
        "mean": f"aqi + ({sum_diffs}) / {days}",
        "std": f"sqrt(({sum_squares} - pow({sum_diffs}, 2) / {days}) / {days - 1})",
    }
    return {
        f"aqi_roll_{name}_{days}": f"CASE WHEN _age_{days - 1} = {days - 1} THEN {sql} END"
        for name, sql in statistics.items()
    }


def with_features(
    city_days: DataFrame,
    scale: CategoryScale,
    lags: Sequence[int] = schemas.LAG_DAYS,
    windows: Sequence[int] = schemas.ROLLING_DAYS,
) -> DataFrame:
    """Add lags, rolling statistics, calendar features and next-day targets to every row.

    A day is labelled if its AQI is finite and its bucket exactly matches a category; otherwise both are
    set to null. A feature or target is null if any day it depends on is missing or unlabelled.
    """
    if min(lags, default=1) < 1 or min(windows, default=2) < 2:
        raise ValueError(
            "A lag needs at least one day, and a rolling window at least two."
        )
    is_labelled = isnotnull(finite_or_null("aqi")) & col("aqi_bucket").isin(scale.names)
    labels = {name: when(is_labelled, col(name)) for name in ("aqi", "aqi_bucket")}
    window_exprs = {
        f"_next_{name}": lag_sql(name, -1, _CITY)
        for name in ("date", "aqi", "aqi_bucket")
    }
    for offset in range(1, max([0, *lags, *(days - 1 for days in windows)]) + 1):
        window_exprs[f"_aqi_{offset}"] = lag_sql("aqi", offset, _CITY)
        window_exprs[f"_age_{offset}"] = (
            f"datediff(date, {lag_sql('date', offset, _CITY)})"
        )

    feature_exprs = {f"aqi_lag_{days}": _aqi_lag_sql(days) for days in lags}
    for days in windows:
        feature_exprs |= _rolling_stats_sql(days)
    for target, label in zip(TARGETS, labels, strict=True):
        feature_exprs[target] = (
            f"CASE WHEN datediff(_next_date, date) = 1 THEN _next_{label} END"
        )
    return (
        city_days.withColumns(labels)
        .withColumns({name: expr(sql) for name, sql in window_exprs.items()})
        .withColumns({name: expr(sql) for name, sql in feature_exprs.items()})
        .withColumns(finite_columns(MODEL_POLLUTANTS) | calendar_features("date"))
        .drop(*window_exprs)
    )


def forecastable_rows(city_days: DataFrame, scale: CategoryScale) -> DataFrame:
    """Return the rows with a complete history, for inference. The latest rows have no targets yet."""
    return (
        with_features(city_days, scale)
        .where(~any_null(_LONGEST_LOOKBACK_FEATURES))
        .select(*schemas.FEATURES.names)
    )


def feature_rows(city_days: DataFrame, scale: CategoryScale) -> DataFrame:
    """Return the rows with a complete history and targets, for training. Pollutants may be null."""
    return forecastable_rows(city_days, scale).where(~any_null(TARGETS))


def city_catalog(features: DataFrame) -> DataFrame:
    """Return each city's feature date range and the number of available and missing dates in it."""
    return features.groupBy("city_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_dates"),
        (span_days(F.min("date"), F.max("date")) - count("*")).alias("n_unavailable"),
    )


def summarize_dropped_rows(candidates: DataFrame) -> DataFrame:
    """Count the :func:`with_features` rows that would be dropped for null history or targets, pollutants, or either."""
    flags = candidates.select(
        "city_id",
        any_null([*HISTORY_FEATURES, *TARGETS]).alias("structural"),
        any_null(MODEL_POLLUTANTS).alias("pollutant"),
    ).withColumn("either", col("structural") | col("pollutant"))
    causes = flags.columns[1:]
    per_city = flags.groupBy("city_id").agg(
        count("*").alias("n_rows"), *(count_if(cause).alias(cause) for cause in causes)
    )
    per_cause = [
        struct(
            lit(cause).alias("cause"),
            zeroifnull(F.sum(cause)).alias("rows_lost"),
            percent(F.sum(cause), F.sum("n_rows")).alias("pct_lost"),
            zeroifnull(F.sum("n_rows") - F.sum(cause)).alias("rows_left"),
            count_if(col(cause) < col("n_rows")).alias("cities_left"),
        )
        for cause in causes
    ]
    return per_city.agg(array(*per_cause).alias("causes")).select(inline("causes"))


def calendar_distribution(df: DataFrame) -> DataFrame:
    """Count total and weekend rows per season, with an overall 'All' row."""
    per_month = df.groupBy(month("date").alias("month")).agg(
        count("*").alias("n_rows"), count_if(is_weekend("date")).alias("n_weekend")
    )

    def sum_over_months(name: str, months: Sequence[int]) -> Column:
        return zeroifnull(F.sum(when(col("month").isin(*months), col(name)))).alias(
            name
        )

    per_season = [
        struct(
            lit(season).alias("season"),
            sum_over_months("n_rows", months),
            sum_over_months("n_weekend", months),
        )
        for season, months in {**SEASONS, "All": range(1, 13)}.items()
    ]
    seasons = per_month.agg(array(*per_season).alias("seasons")).select(
        inline("seasons")
    )
    return seasons.withColumn("weekend_share", try_divide("n_weekend", "n_rows"))


def _count_mismatches(comparison_df: DataFrame, is_audited: Column) -> DataFrame:
    """Count audited rows per city, and those whose ``target``, ``lag`` or ``mean`` differs from its ``true_`` column."""
    mismatch_counts = [
        count_if(
            is_audited & ~is_close(col(value_col), col(f"true_{value_col}"))
        ).alias(count_col)
        for value_col, count_col in zip(
            ("target", "lag", "mean"), AUDIT_COUNTS, strict=True
        )
    ]
    return comparison_df.groupBy("city_id").agg(
        count_if(is_audited).alias("n_audited"), *mismatch_counts
    )


def audit_row_positions(city_days: DataFrame) -> DataFrame:
    """Count, per city, the row-based targets, lags and three-day means that differ from date-based ones.

    This shows whether a series is safe for tools that shift by row. A row is audited if it, the two
    rows before it and the row after it have an AQI.
    """
    city_window = Window.partitionBy(*_CITY).orderBy("day_no")
    comparison_df = city_days.withColumns(
        {"aqi": finite_or_null("aqi"), "day_no": unix_date("date")}
    ).select(
        "city_id",
        (count("aqi").over(city_window.rowsBetween(-2, 1)) == 4).alias("is_audited"),
        lead("aqi").over(city_window).alias("target"),
        lag("aqi").over(city_window).alias("lag"),
        avg("aqi").over(city_window.rowsBetween(-2, 0)).alias("mean"),
        first("aqi").over(city_window.rangeBetween(1, 1)).alias("true_target"),
        first("aqi").over(city_window.rangeBetween(-1, -1)).alias("true_lag"),
        avg("aqi").over(city_window.rangeBetween(-2, 0)).alias("true_mean"),
    )
    return _count_mismatches(comparison_df, col("is_audited"))


def audit_feature_table(features: DataFrame, city_days: DataFrame) -> DataFrame:
    """Count, per city, the targets, lags and three-day means in a feature table that differ from the source series.

    Expected values are aggregated by date without window functions, so the audit shares no logic with
    the code that builds features. It also detects a stale stored table.
    """
    offset, aqi = col("offset"), col("aqi")
    expected_df = (
        city_days.select("city_id", "date", finite_or_null("aqi").alias("aqi"))
        .withColumn("offset", explode(lit([-2, -1, 0, 1])))
        .groupBy("city_id", date_sub("date", offset).alias("date"))
        .agg(
            F.max(when(offset == 1, aqi)).alias("true_target"),
            F.max(when(offset == -1, aqi)).alias("true_lag"),
            avg(when(offset <= 0, aqi)).alias("true_mean"),
        )
    )
    actual_df = features.withColumnsRenamed(
        {"target_aqi": "target", "aqi_lag_1": "lag", "aqi_roll_mean_3": "mean"}
    )
    return _count_mismatches(
        actual_df.join(expected_df, list(schemas.CITY_DAY_KEY), "left"), lit(True)
    )
