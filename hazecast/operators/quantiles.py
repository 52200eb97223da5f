"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    percentile,
    when,
)

from hazecast.functions.numbers import double_sql, finite_columns
from hazecast.operators.skew import HotKeys, LookupTable
from hazecast.session import cached, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BINS_PER_PASS = 8192


def _quantile_columns(array_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    return [col(array_col)[index].alias(name) for index, name in enumerate(quantiles)]


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max per group and ``column_name`` with finite values.

    The relative rank error is at most ``1 / accuracy``. This takes one pass, and only a small,
    mergeable sketch per group, column and task is shuffled.
    """
    probabilities = ", ".join(map(double_sql, quantiles.values()))
    summaries = [
        expr(
            f"struct(count(`{name}`) AS n_values, min(`{name}`) AS min_value, max(`{name}`) AS max_value, "
            f"percentile_approx(`{name}`, array({probabilities}), {accuracy}) AS estimates) AS `{name}`"
        )
        for name in columns
    ]
    wide_df = df.withColumns(finite_columns(columns)).groupBy(*keys).agg(*summaries)
    long_df = wide_df.unpivot(list(keys), list(columns), "column_name", "found").where(
        "found.n_values > 0"
    )
    estimates = _quantile_columns("found.estimates", quantiles)
    return long_df.select(
        *keys,
        "column_name",
        "found.n_values",
        "found.min_value",
        *estimates,
        "found.max_value",
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of a finite ``column`` for each group with a non-null value.

    ``quantiles`` maps output columns to probabilities; ``keys`` must not be null. Spark's built-in
    ``percentile`` holds a whole group in memory, so it is used only for groups known to be small.
    """
    values_df = df.select(*keys, col(column).cast("double").alias("value")).where(
        isnotnull("value")
    )

    def compute_in_memory(small_groups: DataFrame) -> DataFrame:
        percentiles = small_groups.groupBy(*keys).agg(
            percentile("value", list(quantiles.values())).alias("found")
        )
        return percentiles.select(*keys, *_quantile_columns("found", quantiles))

    hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return compute_in_memory(values_df)
    small_groups, large_groups = hot_keys.divide(values_df)
    return compute_in_memory(small_groups).unionByName(
        _quantiles_by_histogram(large_groups, keys, quantiles)
    )


def _quantiles_by_histogram(
    values_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the value at each target rank by iterative histogram refinement, without collecting any group."""
    positions = {
        name: probability * (col("n_values") - 1)
        for name, probability in quantiles.items()
    }
    ranks = array_distinct(
        array(
            *(round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil))
        )
    )
    with cached(
        values_df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    ) as value_counts:
        ranges = value_counts.groupBy(*keys).agg(
            F.sum("copies").alias("n_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        rank_bounds = materialize(
            ranges.withColumn("rank", explode(ranks)).withColumn("skip", col("rank"))
        )
        while not (
            unresolved_ranges := LookupTable(
                rank_bounds.where("low < high").select(*keys, "low", "high").distinct()
            )
        ).is_empty:
            rank_bounds = materialize(
                rank_bounds.where("low = high").unionByName(
                    _refine_ranges(value_counts, keys, rank_bounds, unresolved_ranges)
                )
            )

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(when(col("rank") == round_fn(pos), col("low")))
            for round_fn in (floor, ceil)
        )
        return lower + (pos - floor(pos)) * (upper - lower)

    quantiles_df = rank_bounds.groupBy(*keys, "n_values").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
    return quantiles_df.drop("n_values")


def _refine_ranges(
    value_counts: DataFrame,
    keys: Sequence[str],
    rank_bounds: DataFrame,
    unresolved_ranges: LookupTable,
) -> DataFrame:
    """Narrow each unresolved range ``[low, high]`` to the bin containing its value at 0-based offset ``skip``."""
    range_key = [*keys, "low", "high"]
    # The maximum always goes in the last bin, so a range shrinks even if its width overflows.
    normalized_value = expr("if(value = high, 1, (value - low) / (high - low))")
    bins = (
        unresolved_ranges.join(value_counts, keys)
        .where("value BETWEEN low AND high")
        .groupBy(*range_key, floor(normalized_value * _BINS_PER_PASS).alias("bin"))
        .agg(
            F.sum("copies").alias("held"),
            F.min("value").alias("bin_low"),
            F.max("value").alias("bin_high"),
        )
        .withColumn(
            "before",
            F.sum("held").over(Window.partitionBy(*range_key).orderBy("bin"))
            - col("held"),
        )
    )
    return (
        rank_bounds.join(bins, range_key)
        .where("skip >= before AND skip < before + held")
        .withColumns(
            {
                "low": col("bin_low"),
                "high": col("bin_high"),
                "skip": expr("skip - before"),
            }
        )
        .select(*rank_bounds.columns)
    )
