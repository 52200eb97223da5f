"""Descriptive statistics for any table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from hazecast.functions.numbers import (
    correlation,
    finite_or_null,
    finite_columns,
    percent,
    varies,
)
from hazecast.operators.ordering import with_ranking
from hazecast.operators.quantiles import QUARTILES, exact_quantiles
from hazecast.operators.reshape import count_codes
from hazecast.standard import EDGE_TOLERANCE


def summarize_missingness(df: DataFrame) -> DataFrame:
    """Count missing values per column, ranked highest first. Zeros and empty strings do not count as missing."""
    missing_counts = [
        count_if(
            isnull(
                finite_or_null(field.name)
                if isinstance(field.dataType, DoubleType)
                else field.name
            )
        )
        for field in df.schema
    ]
    counts_by_column = map_from_arrays(lit(df.columns), array(*missing_counts))
    totals = df.agg(count("*").alias("n_rows"), counts_by_column.alias("counts"))
    report = totals.select(
        "n_rows", explode("counts").alias("column_name", "n_missing")
    )
    report = report.withColumn("pct_missing", percent("n_missing", "n_rows")).drop(
        "n_rows"
    )
    return with_ranking(report, desc("n_missing"), "column_name")


def describe(df: DataFrame, column: str) -> DataFrame:
    """Summarize a finite column in one row: count, mean, sample stddev, min, max, exact quartiles, adjusted skewness."""
    n = count(column).cast("double")
    stats = df.agg(
        count(column).alias("n_rows"),
        avg(column).alias(f"mean_{column}"),
        when(varies(column), stddev_samp(column))
        .when(n > 1, 0.0)
        .alias(f"std_{column}"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
        when(
            varies(column) & (n > 2), skewness(column) * sqrt(n * (n - 1)) / (n - 2)
        ).alias("skew"),
    )
    quartiles = exact_quantiles(
        df.withColumn("_all", lit(0)), ["_all"], column, QUARTILES
    )
    summary = stats.withColumn(
        "quartiles", quartiles.select(struct(*QUARTILES)).scalar()
    )
    return summary.select(*stats.columns[:4], "quartiles.*", *stats.columns[4:])


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count a finite column's values in equal-width bins between its min and max, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are equal,
    the bins span a range of width 1 centred on that value. If there are no values, the result is empty.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    has_values = low is not None
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_no = floor((col(column) - low + EDGE_TOLERANCE) * n_bins / (high - low))
    binned = df.select(
        when(isnotnull(column), least(bin_no, lit(n_bins - 1))).alias("bin_no")
    )
    lower_edge, upper_edge = (
        low + (col("bin_no") + offset) * float(high - low) / n_bins for offset in (0, 1)
    )
    return (
        count_codes(binned, "bin_no", n_bins)
        .where(lit(has_values))
        .select(
            "bin_no",
            lower_edge.alias("bin_low"),
            upper_edge.alias("bin_high"),
            "n_rows",
        )
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are present.

    The result is null if there are fewer than two such rows or either column is constant across them.
    All pairs are aggregated in a single pass, and each task emits one partial aggregate per pair.
    """
    columns = dict.fromkeys(name for pair in pairs for name in pair)
    left_columns, right_columns = zip(*pairs, strict=True)

    def build_array_sql(template: str, items: Sequence[object]) -> str:
        return f"array({', '.join(template.format(item) for item in items)})"

    def build_value_sql(side_columns: Sequence[str]) -> str:
        return f"numbers[{build_array_sql('{}', [list(columns).index(name) for name in side_columns])}[pair]]"

    pair_stats = (
        df.withColumns(finite_columns(columns))
        .selectExpr(f"{build_array_sql('`{}`', columns)} AS numbers")
        .selectExpr("numbers", f"explode(sequence(0, {len(pairs) - 1})) AS pair")
        .selectExpr(
            "pair",
            f"{build_value_sql(left_columns)} AS a",
            f"{build_value_sql(right_columns)} AS b",
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(count("*").alias("n_pairs"), correlation("a", "b").alias("correlation"))
    )
    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS pair"
    )
    return all_pairs.join(pair_stats, "pair", "left").selectExpr(
        f"{build_array_sql('{!r}', left_columns)}[pair] AS variable_a",
        f"{build_array_sql('{!r}', right_columns)}[pair] AS variable_b",
        "nvl(n_pairs, 0) AS n_pairs",
        "correlation",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`correlations` for every ordered pair of ``columns`` by mirroring the upper triangle."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    return upper_triangle.selectExpr(
        "inline(array_distinct(array(struct(variable_a, variable_b), "
        "struct(variable_b AS variable_a, variable_a AS variable_b))))",
        "n_pairs",
        "if(variable_a = variable_b, round(correlation), correlation) AS correlation",
    )
