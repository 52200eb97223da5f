"""Time-based splits of feature rows, so models are always trained on earlier data and evaluated on later data.

Every split strategy is encoded in one integer column, ``block``: fold ``i`` is trained on all
lower-numbered blocks and validated on block ``i``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    min_by,
    month,
    when,
    year,
)

from hazecast.operators.ordering import with_position

HOLDOUT_START = dt.date(2022, 4, 1)
N_FOLDS = 5


def with_split(features: DataFrame, cutoff: dt.date = HOLDOUT_START) -> DataFrame:
    """Add ``split``: 'train' before ``cutoff`` and 'test' on or after it. All cities share the same cutoff."""
    return features.withColumn(
        "split", when(col("date") < cutoff, "train").otherwise("test")
    )


def filter_training_period(
    features: DataFrame, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Return the rows dated before ``cutoff``."""
    return features.where(col("date") < cutoff)


def summarize_splits(split_df: DataFrame) -> DataFrame:
    """Return the row count, share of rows, city count and date range of each non-empty ``split``."""
    split_stats = split_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_distinct("city_id").alias("n_cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return split_stats.select(
        "split", "n_rows", share.alias("share"), "n_cities", "first_date", "last_date"
    )


def find_unseen_cities(
    features: DataFrame, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Return the cities that first appear on or after ``cutoff``."""
    cities = features.groupBy("city_id").agg(
        count("*").alias("n_test_rows"), F.min("date").alias("first_date")
    )
    return cities.where(col("first_date") >= cutoff)


def assign_holdout_blocks(
    features: DataFrame, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Assign blocks for a single fold: block 0 before ``cutoff`` and block 1 on or after it."""
    return features.withColumn("block", (col("date") >= cutoff).cast("int"))


def assign_monthly_blocks(
    features: DataFrame, first_month: dt.date = HOLDOUT_START
) -> DataFrame:
    """Assign one block per calendar month, numbered from 1 at ``first_month``. Earlier rows go in block 0."""
    month_offset = (
        (year("date") - first_month.year) * 12 + month("date") - first_month.month
    )
    return features.withColumn("block", greatest(month_offset + 1, lit(0)))


def assign_expanding_blocks(features: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign the last rows, ordered by date and city, to ``n_folds`` equal-sized validation blocks.

    Block 0 has the same size plus the remainder. Boundaries are row-based, so one date may span
    two blocks. If the row count is at most ``n_folds``, all rows go in block 0.
    """
    numbered, n_rows = with_position(features, ["date", "city_id"])
    block_size = n_rows // (n_folds + 1)
    block = (
        expr(
            f"int(greatest(0, {n_folds} - ({n_rows - 1} - position) DIV {block_size}))"
        )
        if block_size
        else lit(0)
    )
    return numbered.withColumn("block", block).drop("position")


def summarize_folds(blocks: DataFrame) -> DataFrame:
    """Return the row counts and date ranges of each fold's training and validation sets."""
    per_date = blocks.groupBy("block", "date").agg(
        count("*").alias("n_rows"), F.min("city_id").alias("city_id")
    )
    per_block = per_date.groupBy(col("block").alias("fold")).agg(
        F.sum("n_rows").alias("n_valid"),
        F.min("date").alias("valid_first"),
        F.max("date").alias("valid_last"),
        min_by("city_id", "date").alias("valid_first_city"),
    )
    train_window = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(
        "fold",
        F.sum("n_valid").over(train_window).alias("n_train"),
        "n_valid",
        F.min("valid_first").over(train_window).alias("train_first"),
        F.max("valid_last").over(train_window).alias("train_last"),
        "valid_first",
        "valid_last",
        "valid_first_city",
    ).where(col("n_train") > 0)
