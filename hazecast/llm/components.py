"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from hazecast.llm.frames import checkpointed
from hazecast.operators.skew import HotKeys


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the component's minimum id) for every node other than that minimum.

    ``raw_edges`` has two id columns, in either order, and may contain duplicates. A node's parent is its
    smallest neighbour. Each iteration redirects parent edges to the grandparent (pointer jumping) and
    all other edges to their endpoints' parents. The edge count never grows, and a path of n nodes
    converges in about log n iterations. A high-degree node's edges never end up in a single task,
    whether it is the high or low endpoint: parents are pre-aggregated and the parent joins are salted.
    """
    edges = _canonicalize_edges(raw_edges.toDF("a", "b"), col("a"), col("b"), lit(True))
    while edges.where("moved").count():
        is_parent_edge = col("low") == col("high_parent")
        new_dst = coalesce("low_parent", "low")
        new_src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        edges = _canonicalize_edges(
            _with_parents(edges),
            new_src,
            new_dst,
            ~is_parent_edge | (new_dst != col("low")),
        )
    return edges.selectExpr("high AS id", "low AS component")


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return checkpointed(
        edges.where(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
    )


def _with_parents(edges: DataFrame) -> DataFrame:
    """Add ``high_parent`` and ``low_parent``. The latter is null for a node with no smaller neighbour."""
    parents = edges.groupBy(col("high").alias("id")).agg(F.min("low").alias("parent"))
    hot_keys = HotKeys(edges.select(explode(array("high", "low")).alias("id")), ["id"])
    for endpoint in ("high", "low"):
        joined = hot_keys.join(edges.withColumn("id", col(endpoint)), parents, "left")
        edges = joined.drop("id").withColumnRenamed("parent", f"{endpoint}_parent")
    return edges
