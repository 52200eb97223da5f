"""Station-days that are delivered again after review: choosing, comparing and applying them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, isnull, lit, struct, trunc, when
from pyspark.sql.types import DoubleType, StructType

from hazecast import schemas
from hazecast.functions.numbers import finite_columns, is_close
from hazecast.operators.ordering import first_per_key
from hazecast.operators.quality import any_null
from hazecast.operators.scoring import with_aqi
from hazecast.operators.skew import Lookup
from hazecast.schemas import PLACE, STATION_DAY_KEY
from hazecast.standard import AqiStandard

_REQUIRED = ("date", *PLACE)


def rejected_revisions(revisions: DataFrame) -> DataFrame:
    """The revisions that can't be placed, with a ``reason`` that names everything they lack."""
    reasons = [when(isnull(name), f"no_{name}") for name in _REQUIRED]
    return revisions.where(any_null(_REQUIRED)).withColumn(
        "reason", concat_ws(",", *reasons)
    )


def accepted_revisions(revisions: DataFrame) -> DataFrame:
    """Each station-day's usable revision with the highest id, whenever it was made or arrived."""
    return first_per_key(
        revisions.where(~any_null(_REQUIRED)), STATION_DAY_KEY, desc("revision_id")
    )


def as_archive_rows(days: DataFrame, standard: AqiStandard) -> DataFrame:
    """Station-days or revisions as the scored archive stores them."""
    if "revision_id" not in days.columns:
        days = days.withColumn("revision_id", lit(None).cast("bigint"))
    scored = with_aqi(days, standard).withColumns(finite_columns(schemas.POLLUTANTS))
    return scored.select(*schemas.REVISED_STATION_DAYS.names)


def table_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """The keys that were 'added', 'removed' or 'changed' between two tables that are unique by ``keys``.

    Both must have the columns of ``schema``, and ``changed_columns`` lists those that differ. Doubles
    may differ by rounding, and two missing values are equal.
    """
    doubles = [field.name for field in schema if isinstance(field.dataType, DoubleType)]
    compared = [name for name in schema.names if name not in keys]

    def packed(rows: DataFrame, side: str) -> DataFrame:
        schemas.require_schema(rows.schema, schema, f"{side} side")
        return rows.withColumns(finite_columns(doubles)).select(
            *keys, struct(*compared).alias(side)
        )

    def is_same(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        return is_close(after, before) if name in doubles else after.eqNullSafe(before)

    changed = concat_ws(",", *(when(~is_same(name), name) for name in compared))
    difference = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        packed(old, "old")
        .join(packed(new, "new"), list(keys), "full")
        .withColumn("difference", difference)
        .withColumn("changed_columns", when(difference == "changed", changed))
        .where(~col("changed_columns").eqNullSafe(""))
        .drop("old", "new")
    )


def revision_diff(station_days: DataFrame, revisions: DataFrame) -> DataFrame:
    """:func:`table_diff` of the redelivered station months against the same months of the archive."""
    month = trunc("date", "month")
    months = Lookup(
        revisions.where(~any_null(_REQUIRED))
        .select("station", month.alias("month"))
        .distinct()
    )
    archived = months.join(
        station_days.withColumn("month", month), ["station", "month"], "semi"
    )
    return table_diff(
        archived, accepted_revisions(revisions), STATION_DAY_KEY, schemas.STATION_DAYS
    )
