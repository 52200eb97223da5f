"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Each text is represented as a bag of lowercased word shingles, weighted by frequency. Two texts are
linked if the probability Jaccard similarity of their bags (Moulton and Jiang, 2018) meets a
threshold. When no shingle repeats, this equals the ordinary Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    xxhash64,
)

from hazecast.functions.hashing import GOLDEN_GAMMA, mix64
from hazecast.llm.arrays import to_list_array, find_run_offsets
from hazecast.llm.components import connected_components
from hazecast.llm.frames import (
    checkpointed,
    map_text_slices,
    select_texts,
    exclude_doc_ids,
)
from hazecast.llm.tiles import TILE_KEY, assign_tiles
from hazecast.llm.words import HashedWords
from hazecast.operators.skew import HotKeys, LookupTable

_SHINGLE_BITS = 48
_EPSILON = 1e-9
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class NearDedupRules:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** n_bands``: by
    default 5e-5 at 0.8 and 2e-10 at 0.9. ``block_docs`` and ``block_words`` only affect task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    block_docs: int = 256
    block_words: int = 2**19


@dataclass(frozen=True)
class WeightedShingles:
    """The distinct shingles of a batch of texts, sorted by text and hash, with weights normalised per text."""

    owners: np.ndarray
    shingles: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, shingle_words: int) -> WeightedShingles:
        """Build weighted shingles. A text shorter than a shingle yields one shingle containing all its words."""
        words = words.padded(0, after=np.maximum(shingle_words - words.sizes, 0))
        keys = words.owners.astype(np.uint64) << _SHINGLE_BITS | words.grams(
            shingle_words
        ) >> (64 - _SHINGLE_BITS)
        keys = np.sort(keys[words.starts_gram(shingle_words)])
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        doc_idx = (keys >> _SHINGLE_BITS).astype(np.int64)
        weights = np.diff(run_offsets) / (words.sizes - shingle_words + 1)[doc_idx]
        return cls(
            doc_idx, keys & (2**_SHINGLE_BITS - 1), weights, find_run_offsets(doc_idx)
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute ProbMinHash signatures (Ertl, 2020), whose slots match with probability equal to the similarity.

        Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each arrival
        is assigned to a random slot, which keeps the earliest shingle. A shingle stops once its arrival time
        exceeds the maximum over the text's slots, so most shingles of a long text need only one draw.
        """
        doc_idx = self.owners
        shingles = self.shingles
        weights = self.shares
        slots = np.full((len(self.bounds) - 1, size), 2**64 - 1, np.uint64)
        elapsed, n_drawn = np.zeros(len(doc_idx)), 0
        while len(doc_idx):
            draw_idx = np.arange(n_drawn, max(1, 2 * n_drawn), dtype=np.uint64)
            draws = mix64(shingles + (draw_idx * GOLDEN_GAMMA)[:, None])
            cum_waits = elapsed - np.cumsum(
                np.log(((draws >> 32) + 0.5) / 2**32), axis=0
            )
            # Positive floats sort like their bit patterns, so the packed minimum is the earliest time and its shingle.
            times = (
                (cum_waits / weights)
                .astype(np.float32)
                .view(np.uint32)
                .astype(np.uint64)
            )
            arrivals = times << 32 | shingles & (2**32 - 1)
            slot_idx = doc_idx * size + ((draws & (2**32 - 1)) * size >> 32).astype(
                np.int64
            )
            np.minimum.at(slots.reshape(-1), slot_idx.ravel(), arrivals.ravel())
            active = np.flatnonzero(arrivals[-1] < slots.max(axis=1)[doc_idx])
            doc_idx = doc_idx[active]
            shingles = shingles[active]
            weights = weights[active]
            elapsed = cum_waits[-1, active]
            n_drawn += len(draw_idx)
        return slots & (2**32 - 1)

    def similarity(self, a: int, b: int) -> float:
        """Return the probability Jaccard similarity of texts ``a`` and ``b``.

        This is the sum over common shingles i of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``.
        """
        a_slice = slice(*self.bounds[a : a + 2])
        b_slice = slice(*self.bounds[b : b + 2])
        _, a_idx, b_idx = np.intersect1d(
            self.shingles[a_slice], self.shingles[b_slice], True, True
        )
        x = self.shares[a_slice][a_idx]
        y = self.shares[b_slice][b_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, based on each text's total weight on the shared shingles."""
        n_texts = len(self.bounds) - 1
        order = np.argsort(self.shingles)
        doc_freqs = np.diff(find_run_offsets(self.shingles[order]))
        shared_idx = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        overlap = np.zeros((n_texts, n_texts))
        for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            weights = np.zeros((n_texts, min(_MATRIX_COLUMNS, len(doc_freqs) - start)))
            weights[self.owners[shared_idx[chunk]], columns[chunk] - start] = (
                self.shares[shared_idx[chunk]]
            )
            overlap += weights @ np.sign(weights).T
        product = overlap * overlap.T
        return product / np.maximum(overlap + overlap.T - product, _EPSILON)


def near_duplicate_classes(
    docs: DataFrame, rules: NearDedupRules = NearDedupRules()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the connected component's minimum id) and ``kept`` for each document.

    Texts with identical word sequences are grouped by digest, and one representative is searched. Null,
    empty and blank texts therefore form one class, and a text shorter than a shingle matches only its
    exact duplicates. See :mod:`hazecast.llm.frames` for other edge cases.

    Documents that share a band and meet the threshold always end up in the same class, regardless of
    bucket size. Pairs are never materialised: tasks compare bounded tiles and return a spanning forest.
    Joins on very large duplicate groups and skewed buckets are salted.
    """
    docs = select_texts(docs)
    schema = "doc_id long, digest binary, weight long, bands array<long>"
    sketches = checkpointed(
        map_text_slices(docs, lambda batch: _compute_sketches(batch, rules), schema)
    )
    sketch_aggs = (first(name).alias(name) for name in ("weight", "bands"))
    unique_docs = checkpointed(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies"), *sketch_aggs
        )
    )

    members = _bucket_members(unique_docs)
    docs_by_id = docs.withColumnRenamed("doc_id", "id")
    candidates = checkpointed(
        docs_by_id.join(
            LookupTable(members.select("id").distinct()).hinted, "id", "semi"
        )
    )
    components, remaining_members = _link_to_bucket_leaders(members, candidates, rules)
    components = _link_remaining_members(
        remaining_members, components, candidates, rules
    )

    classes = checkpointed(
        unique_docs.join(components, "id", "left").select(
            "digest", coalesce("component", "id").alias("class_id")
        )
    )
    doc_classes = HotKeys(unique_docs, ["digest"], size="copies").join(
        sketches.select("doc_id", "digest"), classes
    )
    return doc_classes.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, rules: NearDedupRules = NearDedupRules()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate class, preserving all columns."""
    return exclude_doc_ids(docs, near_duplicate_classes(docs, rules).where("NOT kept"))


def _tokenize(rows: pa.RecordBatch | pa.Table) -> HashedWords:
    return HashedWords.of(pc.utf8_lower(rows["text"]))


def _compute_sketches(batch: pa.RecordBatch, rules: NearDedupRules) -> dict:
    words = _tokenize(batch)
    signatures = WeightedShingles.of(words, rules.shingle_words).signatures(
        rules.n_bands * rules.band_size
    )
    bands = np.arange(rules.n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(rules.band_size):
        bands = mix64(bands + signatures[:, row :: rules.band_size])
    return {
        "doc_id": batch["doc_id"],
        "digest": [
            xxhash.xxh3_128_digest(words.hashes[start:stop])
            for start, stop in pairwise(words.bounds)
        ],
        "weight": np.maximum(words.sizes, rules.block_words // rules.block_docs),
        "bands": to_list_array(
            bands.view(np.int64).ravel(), np.arange(len(batch) + 1) * rules.n_bands
        ),
    }


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one text, with each bucket's minimum id as ``leader``."""
    members = unique_docs.select("id", "weight", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = checkpointed(buckets.where("size > 1"))
    return checkpointed(
        HotKeys(shared_buckets, ["bucket"], size="size").join(
            members, shared_buckets.drop("size")
        )
    )


def _link_to_bucket_leaders(
    members: DataFrame, candidates: DataFrame, rules: NearDedupRules
) -> tuple[DataFrame, DataFrame]:
    """Compare each leader and its bucket members from all bands in blocks, replicating the leader to each block.

    This takes linear time and connects most of each near-duplicate group. Returns the partial components
    and the members whose leader spans several blocks, as these have not all been compared with each other.
    """
    non_leaders = (
        members.where("id != leader").select("leader", "id", "weight").distinct()
    )
    n_blocks = ceil(F.sum("weight") / rules.block_words).alias("n_blocks")
    split_leaders = LookupTable(
        non_leaders.groupBy("leader").agg(n_blocks).where("n_blocks > 1")
    )
    block = pmod(xxhash64("id"), coalesce("n_blocks", lit(1))).alias("block")
    exploded_ids = explode(array("id", "leader")).alias("id")
    tiles = (
        split_leaders.join(non_leaders, ["leader"], "left")
        .select("leader", block, exploded_ids)
        .distinct()
    )
    links = _find_verified_links(
        tiles.withColumn("label", col("id")), ("leader", "block"), candidates, rules
    )
    return connected_components(links), split_leaders.join(members, ["leader"], "semi")


def _link_remaining_members(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    rules: NearDedupRules,
) -> DataFrame:
    """Complete ``components`` by comparing members of the same bucket that are still in different components."""
    label = coalesce("component", "id").alias("label")
    members = checkpointed(
        members.join(components, "id", "left").select("bucket", "id", "weight", label)
    )
    unresolved = LookupTable(
        members.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .where("mixed")
    )
    if unresolved.is_empty:
        return components
    members = unresolved.join(members, ["bucket"], "semi")
    isolated_ids = _find_isolated_docs(candidates.join(members, "id", "semi"), rules)
    tiles = assign_tiles(
        checkpointed(members.join(isolated_ids, "id", "anti")), rules.block_words
    )
    return connected_components(
        _find_verified_links(tiles, TILE_KEY, candidates, rules).union(components)
    )


def _find_isolated_docs(candidates: DataFrame, rules: NearDedupRules) -> DataFrame:
    """Return the ids of texts with too much weight on unshared shingles to match any other candidate.

    Boilerplate puts many unrelated texts into the same bucket, and this prunes them in linear time.
    """

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        bags = WeightedShingles.of(_tokenize(batch), rules.shingle_words)
        return {
            "id": batch["id"].take(bags.owners),
            "shingle": bags.shingles.view(np.int64),
            "share": bags.shares,
        }

    by_shingle = map_text_slices(
        candidates, extract_shingles, "id long, shingle long, share double"
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        count("*").alias("n"), F.min("id").alias("id"), F.min("share").alias("share")
    ).where("n = 1")
    totals = unshared.groupBy("id").agg(F.sum("share").alias("share"))
    return totals.where(col("share") > 1 - rules.threshold + _EPSILON).select("id")


def _find_verified_links(
    tiles: DataFrame, key: tuple[str, ...], candidates: DataFrame, rules: NearDedupRules
) -> DataFrame:
    """Return links between labels that connect all similar texts in each tile, with fewer links than texts per tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        bags = WeightedShingles.of(_tokenize(tile), rules.shingle_words)
        labels = np.asarray(tile["label"])
        min_similarity = rules.threshold - _EPSILON
        roots = labels.copy()
        is_candidate = np.triu(bags.similarity_bounds() >= min_similarity, 1)
        for a in np.flatnonzero(is_candidate.any(axis=1)):
            for b in np.flatnonzero(is_candidate[a] & (roots != roots[a])):
                if roots[a] != roots[b] and bags.similarity(a, b) >= min_similarity:
                    roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
        return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})

    # The leader of a very large group appears in all of the group's tiles, making its id a hot join key.
    tiles = checkpointed(tiles.select(*key, "id", "label"))
    return (
        HotKeys(tiles, ["id"])
        .join(tiles, candidates)
        .groupBy(*key)
        .applyInArrow(link_tile, "a long, b long")
    )
