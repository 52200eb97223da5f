"""Skew handling for joins and aggregations.

Strategies are chosen from measured sizes: a table is broadcast only after its size has been checked,
and a key is salted only after it has been identified as hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hazecast.session import materialize

BROADCAST_BYTES_SETTING = "spark.hazecast.maxBroadcastBytes"
GROUP_ROWS_SETTING = "spark.hazecast.maxGroupRows"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_GROUP_ROWS = 250_000
MAX_PUSHDOWN_VALUES = 1_000


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per key that one task may process before the key is salted."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def collect_pushdown_values(df: DataFrame, column: str) -> list[Any] | None:
    """Collect a column's distinct values for predicate pushdown, or return ``None`` if there are too many.

    The pushdown filter is only an optimization; it must be followed by a join that is correct without it.
    """
    distinct_rows = df.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    return (
        [row[0] for row in distinct_rows]
        if len(distinct_rows) <= MAX_PUSHDOWN_VALUES
        else None
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    if any(
        isinstance(field.dataType, (ArrayType, MapType, StructType)) for field in schema
    ):
        raise TypeError("Only tables without nested columns can be measured.")
    varlen_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return expr(
        " + ".join(
            [
                f"{16 * len(schema)}L",
                *(f"nvl(octet_length(`{name}`), 0)" for name in varlen_columns),
            ]
        )
    )


class LookupTable:
    """The side of a join with few rows per key, materialized once and sized to choose a join strategy."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = materialize(df)

    @cached_property
    def is_empty(self) -> bool:
        return self.rows.isEmpty()

    @cached_property
    def fits_broadcast(self) -> bool:
        max_bytes = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return (
            self.rows.agg(F.sum(_estimate_row_bytes(self.rows.schema))).first()[0] or 0
        ) <= max_bytes

    @property
    def hinted(self) -> DataFrame:
        """The lookup DataFrame, with a broadcast hint if it is within the size limit."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def join(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` (left) to this table using a broadcast join, or a salted shuffle join if it is too large.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        if self.fits_broadcast:
            return fact_df.join(self.hinted, list(keys), how)
        return HotKeys(fact_df, keys).join(fact_df, self.rows, how)


def filter_by_keys(df: DataFrame, keys: LookupTable) -> DataFrame:
    """Semi-join ``df`` to ``keys``, pushing down a filter on the first key column if it has few distinct values."""
    first_key = keys.rows.columns[0]
    if (values := collect_pushdown_values(keys.rows, first_key)) is not None:
        df = df.where(col(first_key).isin(values))
    return keys.join(df, keys.rows.columns, "semi")


class HotKeys:
    """The keys of a table that have too many rows for one task, and the number of salt buckets each needs.

    Detection costs one pre-aggregated pass over the key columns. If the counts are already available,
    pass one row per key instead and set ``size`` to the count column's name. Hot keys are stored as
    hashes, so there is at most one small row for every ``max_rows`` rows of the table.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        size: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._key = xxhash64(*keys)
        max_rows = max_rows or get_max_group_rows(df)
        if size:
            df = df.where(col(size) > max_rows)
        n_buckets = ceil((F.sum(size) if size else count("*")) / max_rows).cast("int")
        bucket_counts = df.groupBy(self._key.alias("_key")).agg(
            n_buckets.alias("_n_slices")
        )
        self._hot = LookupTable(bucket_counts.where("_n_slices > 1"))

    def __bool__(self) -> bool:
        return not self._hot.is_empty

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` (left) to ``lookup_df``, salting these hot keys, which should come from ``fact_df``.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        if not self:
            return fact_df.join(lookup_df, self._keys, how)
        salted = self.scatter(fact_df, "_salt", by=fact_df.columns)
        return salted.join(
            self.replicate(lookup_df, "_salt"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        with_counts = self._with_slice_count(df)
        return with_counts.where("_n_slices = 1").drop("_n_slices"), with_counts.where(
            "_n_slices > 1"
        ).drop("_n_slices")

    def scatter(self, df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
        """Add the salt column ``name``, computed by hashing ``by`` so it is deterministic across task retries."""
        salt = pmod(xxhash64(lit(name), *by), "_n_slices").cast("int")
        return self._with_slice_count(df).withColumn(name, salt).drop("_n_slices")

    def replicate(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each row for every salt value of its key so it can be joined to the salted side."""
        all_salts = explode(sequence(lit(0), col("_n_slices") - 1))
        return self._with_slice_count(df).withColumn(name, all_salts).drop("_n_slices")

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn("_n_slices", lit(1))
        with_counts = df.withColumn("_key", self._key).join(
            self._hot.hinted, "_key", "left"
        )
        return with_counts.drop("_key").fillna({"_n_slices": 1})
