"""Numeric helpers for missing values, safe division and approximate comparison.

Null, NaN and infinite inputs are all treated as missing. Missing results are always null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    covar_pop,
    expr,
    lit,
    shiftrightunsigned,
    signum,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def double_sql(value: float) -> str:
    """Format ``value`` as an exact SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that is true where column ``name`` is finite. Spark orders NaN above infinity."""
    return f"abs(`{name}`) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in column ``name`` with null."""
    return expr(f"CASE WHEN {is_finite_sql(name)} THEN `{name}` END")


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Apply :func:`finite_or_null` to each column and return a mapping for ``withColumns``."""
    return {name: finite_or_null(name) for name in names}


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash ``seed`` and the column values to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53


def array_argmax(values: Column) -> Column:
    """Return the 0-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return 100 * try_divide(part, total)


def is_close(value: Column, expected: Column) -> Column:
    """Return whether two numbers are equal within tolerance. Null-safe: true for two nulls, false for one."""
    within_tolerance = F.abs(
        value - expected
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return coalesce(within_tolerance, value.isNull() & expected.isNull())


def varies(name: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Compares min and max because a variance merged across partitions can be nonzero from rounding error.
    """
    return F.min(name) < F.max(name)


def correlation(x_col: str, y_col: str) -> Column:
    """Return a Pearson correlation aggregate, null if either column is constant. Both must be null on the same rows."""
    # Spark's corr fails on a constant column in ANSI mode, even when guarded by a condition.
    corr = try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col))
    return when(
        varies(x_col) & varies(y_col),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr),
    )
