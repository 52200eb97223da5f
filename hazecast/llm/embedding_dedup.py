"""Embedding near-duplicate detection by collision counting over sorted one-dimensional projections.

Two nearby unit vectors are close in almost every random projection, so a window centred on a vector's
projected value contains its neighbours in most projections (query-aware LSH; Huang et al., 2015).
Candidate pairs with enough collisions are verified by cosine similarity in double precision.

Each window covers a fixed fraction of all vectors, so counting over the whole table would be quadratic.
The vectors are therefore first bucketed in several hash tables by the signs of separate projections,
which bounds the average bucket size, and collisions are counted within each bucket (cell).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from hazecast.functions.hashing import mix64
from hazecast.llm.arrays import flatten_list_array, to_list_array
from hazecast.llm.components import connected_components
from hazecast.llm.frames import checkpointed, deduplicate_by_id
from hazecast.llm.tiles import TILE_KEY, assign_tiles
from hazecast.operators.reshape import union_all
from hazecast.operators.skew import HotKeys
from hazecast.session import ship_package

_QUERY_BATCH_SIZE = 128
_EPSILON = 1e-9
_VALID_EMBEDDING_SQL = """
    size(embedding) > 0
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


@dataclass(frozen=True)
class EmbeddingDedupRules:
    """Similarity threshold, recall target and search settings for embedding deduplication.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, and more similar pairs
    with higher probability. The false-negative budget is split evenly between collision counting and
    bucketing. Buckets hold up to ``cell_rows`` vectors on average, and those over twice that size are
    split across tasks. Each hash table shuffles one copy of the vectors, and ``dealings_at_once`` copies
    are on disk at a time. ``sample_rows`` vectors are sampled to detect very large dense clusters,
    purely as an optimisation.
    """

    threshold: float = 0.95
    recall: float = 0.999
    n_projections: int = 24
    collision_chance: float = 0.9
    cell_rows: int = 1024
    dealings_at_once: int = 3
    sample_rows: int = 1024
    seed: int = 42

    @property
    def block_rows(self) -> int:
        return 2 * self.cell_rows

    @cached_property
    def half_width(self) -> float:
        """Window half-width at which a pair at the threshold collides with probability ``collision_chance``."""
        return (
            math.sqrt(2 - 2 * self.threshold)
            * NormalDist().inv_cdf((1 + self.collision_chance) / 2)
            + _EPSILON
        )

    @cached_property
    def min_collisions(self) -> int:
        """Highest collision cutoff that stays within the false-negative budget, from the binomial CDF."""
        n, p = self.n_projections, self.collision_chance
        cdf = np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)])
        return int(np.sum(cdf <= (1 - self.recall) / 2))

    def dealings(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of sign bits per table."""
        n_bits = max(1, math.ceil(math.log2(max(1, n_vectors) / self.cell_rows)))
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return (
            math.ceil(
                math.log((1 - self.recall) / 2) / math.log(max(miss_prob, _EPSILON))
            ),
            n_bits,
        )

    def directions(self, stream_id: int, n_dimensions: int, n: int) -> np.ndarray:
        """Return ``n`` Gaussian projection directions as columns, seeded identically in every task."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (n_dimensions, n)
        )


def embedding_components(
    embeddings: DataFrame, rules: EmbeddingDedupRules = EmbeddingDedupRules()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each vector.

    Pairs below the threshold are never linked, nor are vectors of different dimensions. Vectors that are
    null, empty or all zero, or contain a null or non-finite value, have no links. Exact duplicates are
    searched once, but every occurrence is counted. See :mod:`hazecast.llm.frames` for other edge cases.
    Tasks return link counts and a spanning forest rather than the pairs themselves.
    """
    ship_package(embeddings.sparkSession)
    vectors = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_valid = coalesce(expr(_VALID_EMBEDDING_SQL), lit(False))
    unique = (
        vectors.where(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    hashed, n_tables = _placed(checkpointed(unique), rules)
    matches = union_all(
        _search(hashed, start, rules)
        for start in range(0, n_tables, rules.dealings_at_once)
    )

    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    clusters = (
        hashed.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("id").alias("root"), F.sum("copies").alias("size"))
    )
    hashed = hashed.join(broadcast(checkpointed(clusters)), "label", "left")
    components = connected_components(
        matches.select("id", "root").union(hashed.select("id", "root").dropna())
    )
    counts = matches.groupBy("id").agg(F.sum("n_found").alias("n_found"))
    result_exprs = (
        "nvl(size, copies) - 1 + nvl(n_found, 0) AS n_links",
        "nvl(component, id) AS component",
    )
    results = (
        hashed.join(counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr("embedding", *result_exprs)
    )
    return (
        HotKeys(vectors, ["embedding"])
        .join(vectors, checkpointed(results.where("n_links > 0")), "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct embedding dimension."""
    dims = np.asarray(pc.list_value_length(embeddings))
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        values = (
            flatten_list_array(embeddings.take(indices))[0]
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and prevents overflow when squaring extreme values.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        yield indices, values / np.linalg.norm(values, axis=1, keepdims=True)


def _find_dense_centroids(
    vectors: DataFrame, n_vectors: int, rules: EmbeddingDedupRules
) -> list[np.ndarray]:
    """Return the centroids of clusters estimated from a sample to be larger than one block."""
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(rules.sample_rows)
        .select("embedding")
        .toArrow()
    )
    size_threshold = max(2, rules.block_rows * len(sample) / max(1, n_vectors))
    centroids = []
    for _, unit_vecs in _normalize_embeddings(sample["embedding"]):
        is_similar = unit_vecs @ unit_vecs.T >= rules.threshold
        while (
            in_cluster := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() > size_threshold:
            centroid = unit_vecs[in_cluster].sum(axis=0)
            centroids.append(centroid / np.linalg.norm(centroid))
            is_similar[:, in_cluster] = False
    return centroids


def _placed(vectors: DataFrame, rules: EmbeddingDedupRules) -> tuple[DataFrame, int]:
    """Add ``cells`` (one bucket per hash table) and a nullable dense-cluster ``label`` to each distinct vector.

    A dense cluster covers the vectors within half the threshold angle of its centroid. By the triangle
    inequality they are all linked to each other, so those links are counted without pairwise comparison.
    Also returns the number of hash tables.
    """
    n_vectors = vectors.count()
    centroids, (n_tables, n_bits) = _find_dense_centroids(
        vectors, n_vectors, rules
    ), rules.dealings(n_vectors)
    cluster_threshold = math.cos(math.acos(rules.threshold) / 2) + _EPSILON

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vecs in _normalize_embeddings(batch["embedding"]):
                dim = unit_vecs.shape[1]
                labels = np.full(len(indices), -1)
                for label, centroid in enumerate(centroids):
                    if len(centroid) == dim:
                        labels[
                            (labels < 0) & (unit_vecs @ centroid >= cluster_threshold)
                        ] = label
                signs = unit_vecs @ rules.directions(0, dim, n_tables * n_bits) > 0
                codes = signs.reshape(-1, n_tables, n_bits) @ 2 ** np.arange(
                    n_bits, dtype=np.uint64
                )
                buckets = codes + mix64(
                    np.arange(n_tables, dtype=np.uint64) + (dim << 32)
                )
                buckets = to_list_array(
                    buckets.view(np.int64).ravel(),
                    np.arange(len(indices) + 1) * n_tables,
                )
                labelled = batch.take(indices).append_column(
                    "label", pa.array(labels, mask=labels < 0)
                )
                yield labelled.append_column("cells", buckets)

    schema = f"{vectors.schema.toDDL()}, label long, cells array<long>"
    return checkpointed(vectors.mapInArrow(assign_buckets, schema)), n_tables


def _search(
    hashed: DataFrame, first_table: int, rules: EmbeddingDedupRules
) -> DataFrame:
    """Run :func:`_link_tile` on every tile in the batch of hash tables starting at ``first_table``."""
    exploded = posexplode(
        F.slice("cells", first_table + 1, rules.dealings_at_once)
    ).alias("number", "bucket")
    prev_buckets = f"slice(cells, 1, {first_table} + number) AS earlier"
    members = hashed.select("*", exploded).selectExpr(
        "bucket", "id", "label", "copies", "embedding", prev_buckets
    )
    tiles = assign_tiles(
        members.withColumn("weight", lit(1)), rules.block_rows
    ).groupBy(*TILE_KEY)
    return checkpointed(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, rules), "id long, root long, n_found long"
        )
    )


def find_similar_pairs(
    queries: np.ndarray, targets: np.ndarray | None, rules: EmbeddingDedupRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of verified pairs of unit vectors, one batch of queries at a time.

    If ``targets`` is None, self-join the queries, pairing each only with those after it.
    """
    is_self_join = targets is None
    targets = queries if targets is None else targets
    directions = rules.directions(1, queries.shape[1], rules.n_projections)
    windows = []
    dtype = np.min_scalar_type(2 * len(targets))
    for centres, values in zip(
        (queries @ directions).T, (targets @ directions).T, strict=True
    ):
        order = np.argsort(values)
        low, high = np.searchsorted(
            values[order], [centres - rules.half_width, centres + rules.half_width]
        )
        windows.append(
            (
                np.argsort(order).astype(dtype),
                low.astype(dtype),
                (high - low).astype(dtype),
            )
        )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        target_start = start if is_self_join else 0
        counts = np.zeros(
            (len(queries[batch]), len(targets) - target_start),
            np.min_scalar_type(rules.n_projections),
        )
        for ranks, low, width in windows:
            # Unsigned subtraction wraps ranks below the window to large values, so one comparison checks both bounds.
            counts += (
                ranks[target_start:] - low[batch, None] < width[batch, None]
            ).view(np.uint8)
        is_candidate = counts >= rules.min_collisions
        is_candidate = np.triu(is_candidate, 1) if is_self_join else is_candidate
        a = np.flatnonzero(is_candidate.any(axis=1))
        b = np.flatnonzero(is_candidate.any(axis=0))
        is_match = is_candidate[np.ix_(a, b)] & (
            queries[start + a] @ targets[target_start + b].T >= rules.threshold
        )
        a_idx, b_idx = np.nonzero(is_match)
        yield start + a[a_idx], target_start + b[b_idx]


def _link_tile(tile: pa.Table, rules: EmbeddingDedupRules) -> pa.Table:
    """Return the new link count and minimum connected id for each vector with new links in this tile."""
    tile = tile.sort_by("id")
    ids, copies, labels = (
        np.asarray(tile[name].fill_null(-1)) for name in ("id", "copies", "label")
    )
    vecs = next(_normalize_embeddings(tile["embedding"]))[1]
    left, right = (
        np.flatnonzero(np.asarray(pc.equal(tile["block"], tile[side])))
        for side in ("left", "right")
    )
    flat_buckets = flatten_list_array(tile["earlier"])[0]
    prev_buckets = flat_buckets.reshape(len(tile), len(flat_buckets) // len(tile)).T
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b in find_similar_pairs(
        vecs[left], None if tile["left"][0] == tile["right"][0] else vecs[right], rules
    ):
        a, b = left[a], right[b]
        # Count a pair only in the first hash table where it shares a bucket, and never within a dense cluster.
        is_new = (labels[a] < 0) | (labels[a] != labels[b])
        for buckets in prev_buckets:
            is_new &= buckets[a] != buckets[b]
        a, b = a[is_new], b[is_new]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return pa.table({"id": ids, "root": ids[roots], "n_found": link_counts}).filter(
        link_counts > 0
    )
