"""Partition the pairwise comparisons within arbitrarily large buckets into bounded-size tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazecast.operators.skew import LookupTable

TILE_KEY = ("bucket", "left", "right")


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate bucket members across tiles so that each pair in a bucket is compared in exactly one tile.

    ``members`` has the columns ``bucket``, ``id``, ``weight`` and a nullable ``label``. Members with the
    same label are already known to match, so their comparison may be skipped. The result adds the
    member's ``block`` and the tile's two blocks, ``left <= right``. A tile covers the pairs with one
    member in each block.

    A bucket whose total weight is at most ``block_weight`` is a single tile. Larger buckets are
    hash-partitioned into blocks by id. If a dominant label fills its own blocks, no tiles are created
    between them, so the cost of a large cluster of known duplicates is its size times the number of
    other blocks, rather than quadratic.
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    is_heavy_label = col("label").isNotNull() & (col("weight") > block_weight)
    bucket_stats = label_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max(when(is_heavy_label, struct("weight", "label"))).alias("main"),
    )
    dominant_weight = coalesce("main.weight", lit(0))
    skewed_buckets = bucket_stats.where(col("total") > block_weight).select(
        "bucket",
        col("main.label").alias("main"),
        ceil((col("total") - dominant_weight) / block_weight).alias("n_open"),
        ceil(dominant_weight / block_weight).alias("n_settled"),
    )
    with_block_counts = (
        LookupTable(skewed_buckets)
        .join(members, ["bucket"], "left")
        .fillna({"n_open": 1, "n_settled": 0})
    )

    n_other_blocks = col("n_open")
    n_dominant_blocks = col("n_settled")
    id_hash = xxhash64("id")
    is_dominant = col("label") == col("main")
    block = when(
        is_dominant, n_other_blocks + pmod(id_hash, n_dominant_blocks)
    ).otherwise(pmod(id_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(is_dominant, n_other_blocks).otherwise(n_other_blocks + n_dominant_blocks)
        - 1,
    )
    replicated = with_block_counts.where(n_other_blocks > 0).select(
        *members.columns, block.alias("block"), explode(paired_blocks).alias("partner")
    )
    tile_columns = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")
