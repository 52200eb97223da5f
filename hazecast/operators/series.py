"""Operators for daily time series: any table with at most one row per key and ``date``.

A series' length is bounded by its date range, regardless of the number of underlying stations or
readings, so window partitions are always small. When chained, these operators share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from hazecast.functions.dates import span_days


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def lag_sql(column: str, offset: int, keys: Sequence[str]) -> str:
    """Build SQL that lags a column by ``offset`` rows within its series. A negative offset acts as a lead.

    Spark evaluates a few lag expressions several times faster than one sliding window frame.
    """
    partition_by = ", ".join(f"`{key}`" for key in keys)
    return (
        f"lag(`{column}`, {offset}) OVER (PARTITION BY {partition_by} ORDER BY date)"
        if offset
        else f"`{column}`"
    )


def drop_short_series(df: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Drop series with fewer than ``min_days`` rows."""
    with_counts = df.withColumn("_n_days", count("*").over(Window.partitionBy(*keys)))
    return with_counts.where(col("_n_days") >= min_days).drop("_n_days")


def fill_calendar(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null value columns for each date missing between a series' first and last dates."""
    date = col("date")
    fill_end = coalesce(date_sub(lead("date").over(date_window(keys)), 1), date)
    exploded = df.withColumn("_until", fill_end).withColumn(
        "_day", explode(sequence("date", "_until"))
    )
    is_original = col("_day") == date
    values = {
        name: when(is_original, col(name))
        for name in df.columns
        if name not in (*keys, "date")
    }
    return exploded.withColumns({**values, "date": col("_day")}).select(*df.columns)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    limit: int,
    suffix: str = "",
) -> DataFrame:
    """Forward-fill up to ``limit`` consecutive nulls. Longer gaps have only their first ``limit`` rows filled.

    If ``suffix`` is given, the filled values go into new columns and the originals are unchanged.
    """
    filled_columns = {
        name
        + suffix: expr(
            f"coalesce({', '.join(lag_sql(name, offset, keys) for offset in range(limit + 1))})"
        )
        for name in columns
    }
    return df.withColumns(filled_columns)


def summarize_calendar_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' date range and the number of days present and missing within it."""
    date_ranges = df.groupBy(*keys).agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        span_days(F.min("date"), F.max("date")).alias("expected_days"),
        count("*").alias("present_days"),
    )
    missing_days = col("expected_days") - col("present_days")
    return date_ranges.withColumns(
        {"missing_days": missing_days, "has_gaps": missing_days > 0}
    )


def summarize_null_runs(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int
) -> DataFrame:
    """Summarize null runs per series and column: count, longest run, runs over ``limit`` and total nulls."""
    window = date_window(keys)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    row_number = col("_place")
    # Evaluates to the run length on the last row of a null run, and to 0 on every other row.
    run_lengths = [
        when(
            lead(isnotnull(name), default=True).over(window),
            row_number
            - F.max(when(isnotnull(name), row_number).otherwise(0)).over(
                cumulative_window
            ),
        )
        .otherwise(0)
        .alias(name)
        for name in columns
    ]
    lengths_by_column = map_from_arrays(lit(list(columns)), array(*columns))
    length = col("length")
    return (
        df.withColumn("_place", F.row_number().over(window).cast("bigint"))
        .select(*keys, *run_lengths)
        .select(*keys, explode(lengths_by_column).alias("column_name", "length"))
        .groupBy(*keys, "column_name")
        .agg(
            count_if(length > 0).alias("n_runs"),
            F.max(length).alias("longest_run"),
            count_if(length > limit).alias("n_runs_over_limit"),
            F.sum(length).alias("missing_days"),
        )
    )


def with_next_day(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the next calendar day's value of ``column``, or null if that day is missing."""
    window = date_window(keys)
    is_next_day = datediff(lead("date").over(window), "date") == 1
    return df.withColumn(output_column, when(is_next_day, lead(column).over(window)))


def get_endpoints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' 'first' and 'last' rows, labelled in ``endpoint``. A single-row series appears twice."""
    window = Window.partitionBy(*keys)
    date = col("date")
    labels = array(
        when(date == F.min("date").over(window), "first"),
        when(date == F.max("date").over(window), "last"),
    )
    return df.withColumn("endpoint", labels).withColumn(
        "endpoint", explode(array_compact("endpoint"))
    )
