"""Column expressions for the air quality index (AQI) and its categories.

An AQI standard is compiled into literal ``CASE`` expressions, so scoring needs no join and stays in
whole-stage codegen. :mod:`hazecast.operators.scoring` applies these expressions to tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, map_from_arrays, nanvl

from hazecast.functions.numbers import double_sql, is_finite_sql
from hazecast.standard import (
    EDGE_TOLERANCE,
    MAX_AQI,
    SEVERE,
    SEVERITIES,
    AqiStandard,
    BreakpointBand,
    CategoryScale,
)

_MISSING_SQL = "double('-inf')"


def concentration_columns(standard: AqiStandard) -> dict[str, Column]:
    """Build the concentration columns read by :func:`sub_index` and :func:`aqi_value`, with -inf for missing values.

    Non-nullable columns avoid per-band null checks, which halves the size of the generated code.
    """
    return {
        f"_{pollutant}": expr(
            f"coalesce(CASE WHEN {is_finite_sql(pollutant)} THEN `{pollutant}` END, {_MISSING_SQL})"
        )
        for pollutant in standard.bands
    }


def _interpolated_sql(pollutant: str, bands: Sequence[BreakpointBand]) -> str:
    branches = " ".join(
        f"WHEN `_{pollutant}` <= {double_sql(band.conc_high + EDGE_TOLERANCE)} "
        f"THEN {double_sql((band.index_high - band.index_low) / (band.conc_high - band.conc_low))} "
        f"* (`_{pollutant}` - {double_sql(band.conc_low)}) + {double_sql(band.index_low)}"
        for band in bands
    )
    return f"CASE {branches} ELSE {double_sql(MAX_AQI)} END"


def _max_index_in_range(condition: str, index_exprs: Sequence[str]) -> Column:
    index = expr(
        f"CASE WHEN {condition} THEN least({double_sql(MAX_AQI)}, greatest(0D, {', '.join(index_exprs)})) END"
    )
    # Repeating the expression triggers subexpression elimination, so Spark evaluates it once in its own method.
    # Inlined, the bands can make the stage's method too large to JIT-compile, which runs six times slower.
    return nanvl(index, index)


def _has_concentration_sql(pollutant: str) -> str:
    return f"`_{pollutant}` > {_MISSING_SQL}"


def _has_enough_pollutants_sql(
    standard: AqiStandard, is_measured: Callable[[str], str]
) -> str:
    def count_measured_sql(pollutants: Sequence[str]) -> str:
        return " + ".join(
            f"if({is_measured(pollutant)}, 1, 0)" for pollutant in pollutants
        )

    condition = (
        f"{count_measured_sql(list(standard.bands))} >= {standard.min_sub_indices}"
    )
    return (
        f"{condition} AND {count_measured_sql(standard.required_any)} > 0"
        if standard.required_any
        else condition
    )


def has_aqi(standard: AqiStandard) -> Column:
    """Return whether enough pollutants were measured for an AQI. Never null, and far cheaper than computing it."""
    return expr(_has_enough_pollutants_sql(standard, is_finite_sql))


def sub_index(pollutant: str, standard: AqiStandard) -> Column:
    """Return a pollutant's sub-index (0 to 500), or null if its concentration is missing.

    Only each band's upper breakpoint is checked, so a value in the gap between two bands falls in the
    upper band. Negative values score 0.
    """
    return _max_index_in_range(
        _has_concentration_sql(pollutant),
        [_interpolated_sql(pollutant, standard.bands[pollutant])],
    )


def aqi_value(standard: AqiStandard) -> Column:
    """Return the maximum sub-index, unrounded, or null if the required pollutants were not measured."""
    index_exprs = [
        _interpolated_sql(pollutant, bands)
        for pollutant, bands in standard.bands.items()
    ]
    return _max_index_in_range(
        _has_enough_pollutants_sql(standard, _has_concentration_sql), index_exprs
    )


def aqi_category(aqi_col: str, scale: CategoryScale) -> Column:
    """Return the least severe category whose range contains the AQI. The most severe has no upper bound."""
    branches = " ".join(
        f"WHEN `{aqi_col}` <= {double_sql(upper_bound + EDGE_TOLERANCE)} THEN {severity}"
        for severity, upper_bound in enumerate(scale.edges[1:-1])
    )
    return severity_to_category(
        expr(f"CASE {branches} WHEN `{aqi_col}` IS NOT NULL THEN {SEVERE} END"), scale
    )


def category_to_severity(category_col: str, scale: CategoryScale) -> Column:
    """Map a category name to its severity level, or null if there is no exact match."""
    return map_from_arrays(lit(scale.names), lit(list(SEVERITIES)))[col(category_col)]


def severity_to_category(severity: Column | str, scale: CategoryScale) -> Column:
    """Map a severity level to its category name."""
    return get(lit(scale.names), severity)


def advisory(severity: Column | str, scale: CategoryScale) -> Column:
    """Return the health advisory for a severity level."""
    return get(lit(scale.advisories), severity)


def category_band(severity: Column | str, scale: CategoryScale) -> list[Column]:
    """Return a severity level's AQI range as ``band_low`` and ``band_high``. Adjacent ranges share a boundary."""
    return [
        get(lit(scale.edges[:-1]), severity).alias("band_low"),
        get(lit(scale.edges[1:]), severity).alias("band_high"),
    ]
