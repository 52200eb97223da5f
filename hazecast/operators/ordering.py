"""Order-based deduplication, ranking, row numbering and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
)

from hazecast.functions.numbers import uniform_hash
from hazecast.session import materialize

# monotonically_increasing_id is the partition ID shifted left by this many bits, plus the row's index in the partition.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Spark prunes the others before the shuffle, so duplicates do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_ranking(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``ranking``. This sorts in a single task, so use it only for small, fixed-size reports."""
    return report.withColumn("ranking", F.row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``ranking``. Each task emits only its local top ``k``."""
    return with_ranking(df.orderBy(*order_by).limit(k), *order_by)


def with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a 0-based global ``position`` and also return the row count. ``order_by`` must have no ties.

    The sort is range-partitioned across all tasks, and only partition sizes are collected to the driver.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    *offsets, n_rows = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)), initial=0
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return (
        indexed_df.withColumn(
            "position", offset + col("position").bitwiseAND(2**_ROW_BITS - 1)
        ),
        n_rows,
    )


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows whose unique ``keys`` have the lowest hashes, so the result is independent of partitioning.
    """
    key_hash = uniform_hash(seed, *keys)
    # Without a cutoff, every task would send its top ``size`` rows to a single task. Oversampling to
    # 2 * size + 1000 rows leaves a margin of over 30 standard deviations against keeping too few.
    cutoff = df.agg(try_divide(lit(2.0 * size + 1000), count("*"))).scalar()
    return df.where(key_hash < cutoff).orderBy(key_hash, *keys).limit(size)
