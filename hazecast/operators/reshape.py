"""DataFrame unions and zero-filled counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def count_codes(df: DataFrame, code_col: str, n_codes: int) -> DataFrame:
    """Return ``n_rows`` for each integer value of ``code_col`` from 0 to ``n_codes - 1``, including zero counts."""
    all_codes = df.sparkSession.range(n_codes, numPartitions=1).selectExpr(
        f"int(id) AS `{code_col}`"
    )
    n_rows = (count(code_col) - 1).alias("n_rows")
    return (
        all_codes.union(df.select(col(code_col).cast("int")))
        .groupBy(code_col)
        .agg(n_rows)
        .where("n_rows >= 0")
    )
