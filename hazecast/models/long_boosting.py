"""Histogram-based gradient boosting for classifiers and for hyperparameter searches over large ensembles.

Each tree is built from row aggregates alone. A large fold stays distributed, cached as blocks of binned
rows, and Spark aggregates its histograms level by level. A fold within ``spark.hazecast.maxGroupRows``
needs no cross-task aggregation, so a single task trains all its trees, in parallel with other folds and
settings. Gradients are quantised to a binary grid and sampling is hash-based, so the sums are exact and
the local and distributed paths produce identical trees.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, lit

from hazecast.functions.hashing import hash_to_uniform
from hazecast.models.arrays import (
    apply_per_fold,
    coalesce_batches,
    matrix_to_list_array,
    to_numpy,
    to_records,
    with_predicted_class,
)
from hazecast.models.binning import BinEdgeFinder, bin_edges, binned_rows, bin_inputs
from hazecast.models.preparation import INPUTS
from hazecast.models.training import SEED, TrainingSet
from hazecast.operators.skew import get_max_group_rows
from hazecast.session import run_in_parallel, settle_worker, ship_package
from hazecast.standard import SEVERITIES

# Enough split points to isolate the worst 1% of days, which contain the Severe ones.
SPLIT_POINTS = 128

# Low bits reserved for the row count in a packed sum. A task has far fewer rows than would overflow them.
_COUNT_BITS = 26
# Small enough to aggregate a block within the CPU cache.
_BLOCK_ROWS = 20_000
_MAX_TASK_ROWS = 2_000_000
# Approximate limit on the rows a task buffers while packing them for the shuffle.
_DEALT_ROWS = 300_000
_MAX_COLLECTED_SUMS = 64
# Trade-off: each iteration reapplies the trees added since the last cache, but each re-cache extends the lineage.
_TREES_PER_CACHE = 6
_TREES_PER_CHECKPOINT = 20 * _TREES_PER_CACHE
# Up to this depth, evaluating every split on all rows is faster than looking up each row's split.
_COMPARED_LEVELS = 7
_ROW = np.dtype(
    [("row_id", "i8"), ("bins", "u1", len(INPUTS)), ("label", "f8"), ("weight", "f8")]
)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``row_share`` and ``input_share`` are the row and feature subsampling rates."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    row_share: float = 1.0
    input_share: float = 1.0
    seed: int = SEED


class Tree(NamedTuple):
    """Array-backed binary decision tree rooted at node 1.

    A row moves from node n to 2n + 1 if its bin for the split feature is at least ``cuts[n]``, and otherwise to 2n.
    Unsplit nodes have a threshold above every bin. ``values`` has one row per node at the deepest level.
    ``bins`` arguments have shape (features, rows).
    """

    inputs: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def nodes(self, bins: np.ndarray, depth: int) -> np.ndarray:
        top_levels = min(depth, _COMPARED_LEVELS)
        nodes = np.full(bins.shape[1], self._below(1, bins, top_levels), np.int64)
        for _ in range(top_levels, depth):
            nodes += nodes + (
                bins[self.inputs[nodes], np.arange(len(nodes))] >= self.cuts[nodes]
            )
        return nodes

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        return self.nodes(bins, len(self.cuts).bit_length() - 1) - len(self.cuts)

    def _below(self, node: int, bins: np.ndarray, depth: int) -> np.ndarray | int:
        """Return the node each row reaches after descending ``depth`` levels from ``node``."""
        if not depth:
            return node
        goes_right = (bins[self.inputs.item(node)] >= self.cuts.item(node)).view(
            np.uint8
        )
        if depth == 1:
            return 2 * node + goes_right
        left = self._below(2 * node, bins, depth - 1)
        return left + goes_right * (self._below(2 * node + 1, bins, depth - 1) - left)


def _update_margins(
    margins: np.ndarray | float, bins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    for tree in trees:
        leaf_values = tree.values.take(tree.leaves(bins), axis=0)
        margins = np.add(margins, leaf_values, out=leaf_values)
    return margins


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest of int16, int32 and float that can hold them."""
    max_abs = max(values.max(initial=0), -values.min(initial=0))
    return values.astype(
        next(
            (dtype for dtype in (np.int16, np.int32) if max_abs <= np.iinfo(dtype).max),
            float,
        )
    )


class _Block(NamedTuple):
    """A block of a fold's rows with their current ``margins`` (raw predictions).

    Stored compactly because every iteration reads it: ``kinds`` holds each row's index into the dictionary-encoded
    ``labels`` and ``weights``, and ``row_ids`` is only set when rows are subsampled.
    """

    row_ids: np.ndarray | None
    bins: np.ndarray
    kinds: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    @classmethod
    def start(cls, records: np.ndarray, learner: _BaseLongBoosting) -> _Block:
        row_ids = records["row_id"].copy() if learner.row_share < 1 else None
        distinct, codes = np.unique(
            records["label"] + 1j * records["weight"], return_inverse=True
        )
        codes = codes.astype(np.min_scalar_type(len(distinct)))
        margins = np.zeros((len(records), learner.n_outputs))
        return cls(
            row_ids,
            records["bins"].T.copy(),
            codes,
            distinct.real.copy(),
            distinct.imag.copy(),
            margins,
        )

    def take(self, indices: np.ndarray) -> _Block:
        if len(indices) == len(self.kinds):
            return self
        bins = self.bins.take(indices, axis=1, mode="wrap")
        margins = self.margins.take(indices, axis=0)
        return self._replace(
            row_ids=None, bins=bins, kinds=self.kinds.take(indices), margins=margins
        )

    def advanced(self, trees: Iterable[Tree]) -> _Block:
        return self._replace(margins=_update_margins(self.margins, self.bins, trees))

    def sample(
        self, learner: _BaseLongBoosting, number: int, pending: Iterable[Tree] = ()
    ) -> _TreeSample:
        """Sample rows for tree ``number`` and compute their derivatives after applying any ``pending`` trees."""
        block = self
        if number and learner.row_share < 1:
            block = self.take(
                np.flatnonzero(
                    hash_to_uniform(learner.seed, number, self.row_ids)
                    < learner.row_share
                )
            )
        weights = learner.grid * (
            block.weights.take(block.kinds)
            if np.ptp(block.weights)
            else block.weights[0]
        )

        def quantise(values: np.ndarray) -> np.ndarray:
            values *= weights
            return _downcast_integers(np.rint(values, out=values))

        derivatives = learner.derivatives(
            block.labels.take(block.kinds), block.advanced(pending).margins.T.copy()
        )
        return _TreeSample(
            block.bins,
            _downcast_integers(np.rint(weights)),
            *map(quantise, derivatives),
        )


def _pack_by_partition(
    batches: Iterable[pa.RecordBatch], n_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Partition rows by id into binary packets, so Spark shuffles only a few records and avoids a sort."""
    for batch in coalesce_batches(
        _settled(batches), min(_DEALT_ROWS, n_tasks * _BLOCK_ROWS // 4)
    ):
        records = to_records(batch, _ROW)
        for partition_id, group in _group_by_key(records, records["row_id"] % n_tasks):
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "records": [group.tobytes()],
                }
            )


def _group_by_key(
    records: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        yield keys.item(indices[0]), records.take(indices)


def _blocks(packets: Iterable[Row], learner: _BaseLongBoosting) -> Iterator[_Block]:
    """Unpack a partition's packets into blocks of equally weighted rows. A fold has at most one weight per class."""
    buffers = defaultdict(bytearray)
    for packet in _settled(packets):
        records = np.frombuffer(packet.records, _ROW)
        for weight, group in _group_by_key(records, records["weight"]):
            buffers[weight] += group.tobytes()
            while len(buffers[weight]) >= (block_bytes := _BLOCK_ROWS * _ROW.itemsize):
                yield _Block.start(
                    np.frombuffer(buffers[weight][:block_bytes], _ROW), learner
                )
                del buffers[weight][:block_bytes]
    yield from (
        _Block.start(np.frombuffer(buffer, _ROW), learner)
        for buffer in buffers.values()
        if buffer
    )


class _TreeSample(NamedTuple):
    """A block's training data for one tree, stored compactly because every pass reads it.

    ``pulls`` holds the weighted residuals (negative gradients) and ``curvatures`` the weighted Hessians, each with
    one row per output. These and the weights are quantised to integer grid units. Rows are grouped into blocks
    by weight, so most samples need only a scalar weight.
    """

    bins: np.ndarray
    weights: np.ndarray | np.number
    pulls: np.ndarray
    curvatures: np.ndarray | None = None

    def add_to(
        self,
        histogram: np.ndarray,
        tree: Tree,
        nodes: np.ndarray,
        bundles: _FeatureBundles,
    ) -> None:
        """Accumulate into the :func:`_build_histogram` buffer, shaped (bundles, statistic pairs, nodes * bins)."""
        bins, residuals, offsets, indices = self.bins, self.pulls, 0, slice(None)
        if depth := int(nodes[0]).bit_length() - 1:
            offsets = np.full(
                len(tree.cuts), -1, np.min_scalar_type(-histogram.shape[2])
            )
            offsets[nodes] = np.arange(len(nodes)) * bundles.width
            offsets = offsets.take(tree.nodes(bins, depth))
            indices = np.flatnonzero(offsets >= 0)
            bins, residuals, offsets = (
                arr.take(indices, axis=-1, mode="wrap")
                for arr in (bins, residuals, offsets)
            )
        stats = (
            (1, *residuals)
            if len(residuals) == 1
            else (1 + (residuals.sum(axis=0, dtype=int) << _COUNT_BITS), *residuals[1:])
        )
        if self.weights.ndim:
            stats += (self.weights[indices], 0)
        pairs = np.empty((len(stats) // 2, bins.shape[1]), complex)
        for index, stat in enumerate(stats):
            (pairs.imag if index % 2 else pairs.real)[index // 2] = stat
        for totals, joint_bins in zip(histogram, bundles.joined(bins), strict=True):
            cells = (offsets + joint_bins).astype(np.intp)
            for total, pair in zip(totals, pairs, strict=False):
                np.add.at(total, cells, pair)


class _FeatureBundles:
    """Groups of candidate features, each aggregated as one feature whose joint bins fit the per-feature bin limit."""

    def __init__(self, features: np.ndarray, n_bins: Sequence[int]) -> None:
        self.tried = features
        self.groups = []
        self.width = max(SPLIT_POINTS, *n_bins)
        for feature in sorted(features.tolist(), key=n_bins.__getitem__):
            if (
                not self.groups
                or math.prod(self.groups[-1].values()) * n_bins[feature] > self.width
            ):
                self.groups.append({})
            self.groups[-1][feature] = n_bins[feature]

    def joined(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        for group in self.groups:
            first, *others = group
            joint_bins = bins[first]
            for feature in others:
                joint_bins = joint_bins * group[feature] + bins[feature]
            yield joint_bins

    def parted(self, histogram: np.ndarray) -> np.ndarray:
        """Unbundle a histogram, converting its last axes from (bundle, joint bin) to (candidate feature, bin)."""
        unbundled = np.zeros((*histogram.shape[:2], len(self.tried), self.width))
        features = self.tried.tolist()
        for bundle, group in enumerate(self.groups):
            joint = histogram[:, :, bundle, : math.prod(group.values())].reshape(
                *histogram.shape[:2], *group.values()
            )
            for axis, (feature, size) in enumerate(group.items(), 2):
                unbundled[:, :, features.index(feature), :size] = joint.sum(
                    axis=tuple({*range(2, joint.ndim)} - {axis})
                )
        return unbundled


def _build_histogram(
    samples: Iterable[_TreeSample],
    n_outputs: int,
    tree: Tree,
    nodes: np.ndarray,
    bundles: _FeatureBundles,
) -> np.ndarray:
    """Aggregate row counts, weights (multi-output only) and residuals by node, bundle and bin for one tree level.

    Statistics are packed in pairs as complex numbers, which accumulate about as fast as a single value.
    With multiple outputs, a row's residuals sum to zero apart from rounding error. That error is bit-packed with
    the count and used to recover the first residual from the others. For equally weighted blocks, the total
    weight is derived from the count.
    """
    histogram = np.zeros(
        (len(bundles.groups), n_outputs // 2 + 1, len(nodes) * bundles.width), complex
    )
    by_stat = (
        histogram.view(float)
        .reshape(len(histogram), -1, len(nodes), bundles.width, 2)
        .transpose(1, 4, 2, 0, 3)
    )
    weights = counts = packed = np.zeros(by_stat.shape[2:], np.int64)
    for weight, group in groupby(
        samples, lambda sample: 0 if sample.weights.ndim else sample.weights.item()
    ):
        for sample in group:
            sample.add_to(histogram, tree, nodes, bundles)
        if n_outputs > 1:
            packed = by_stat[0, 0].astype(np.int64)
            previous_counts = counts
            counts = packed & (2**_COUNT_BITS - 1)
            weights = weights + weight * (counts - previous_counts)
    stats = by_stat.reshape(-1, *by_stat.shape[2:])
    if n_outputs == 1:
        return stats
    residuals = stats[1:n_outputs]
    return np.array(
        [
            counts,
            weights + stats[n_outputs],
            (packed >> _COUNT_BITS) - residuals.sum(axis=0),
            *residuals,
        ]
    )


def _sum_leaf_hessians(samples: Iterable[_TreeSample], tree: Tree) -> np.ndarray:
    sums = np.zeros(tree.values.T.shape)
    for sample in samples:
        leaves = tree.leaves(sample.bins)
        sums += [
            np.bincount(leaves, hessians, len(tree.cuts))
            for hessians in sample.curvatures
        ]
    return sums


class _LocalFold:
    """A fold held in memory by a single task."""

    def __init__(self, learner: _BaseLongBoosting, table: pa.Table) -> None:
        chunks = np.array_split(
            to_records(table.sort_by("weight"), _ROW),
            math.ceil(len(table) / _BLOCK_ROWS),
        )
        self._learner = learner
        self._blocks = [_Block.start(chunk, learner) for chunk in chunks]
        self._samples = [block.sample(learner, 0) for block in self._blocks]

    def total(
        self, aggregate: Callable[[Iterable[_TreeSample]], np.ndarray]
    ) -> np.ndarray:
        return aggregate(self._samples)

    def add(self, tree: Tree, number: int) -> None:
        self._blocks = [block.advanced([tree]) for block in self._blocks]
        self._samples = [
            block.sample(self._learner, number + 1) for block in self._blocks
        ]


class _DistributedFold:
    """A fold cached as blocks on the executors. The cached margins exclude a few pending trees.

    Only a tree's first pass reads the blocks; it caches the samples for later passes. Bins never change, so
    without row subsampling they are cached once for all trees, separately from the samples.
    Using RDDs avoids query planning and row conversion on each of the hundreds of passes.
    """

    def __init__(self, learner: _BaseLongBoosting, df: DataFrame, n_tasks: int) -> None:
        packed_df = df.select(*_ROW.names).mapInArrow(
            partial(_pack_by_partition, n_tasks=n_tasks), "task int, records binary"
        )
        self._learner, self._cached = learner, []
        self._cache(
            packed_df.repartitionById(n_tasks, "task").rdd.mapPartitions(
                partial(_blocks, learner=learner)
            )
        )
        self._bins = (
            _cache_unbatched(self._cached[-1].map(lambda block: block.bins))
            if learner.row_share >= 1
            else None
        )
        self._draw(0)

    def _cache(self, blocks: RDD[_Block]) -> None:
        self._cached.append(_cache_unbatched(blocks))
        self._pending = ()

    def _draw(self, number: int) -> None:
        sample_block = partial(
            _Block.sample, learner=self._learner, number=number, pending=self._pending
        )
        samples = self._cached[-1].mapPartitions(_settled).map(sample_block)
        if self._bins is None:
            self._drawn = self._samples = _cache_unbatched(samples)
        else:
            self._drawn = _cache_unbatched(samples.map(lambda sample: sample[1:]))
            self._samples = self._drawn.zip(self._bins).map(
                lambda pair: _TreeSample(pair[1], *pair[0])
            )

    def total(
        self, aggregate: Callable[[Iterable[_TreeSample]], np.ndarray]
    ) -> np.ndarray:
        partial_sums = self._samples.mapPartitions(
            lambda samples: [_downcast_integers(aggregate(_settled(samples)))]
        )
        reduce_fn = (
            partial_sums.treeReduce
            if partial_sums.getNumPartitions() > _MAX_COLLECTED_SUMS
            else partial_sums.reduce
        )
        sums = reduce_fn(partial(np.add, dtype=float))
        # This pass materialised the latest cache, so its parent can be unpersisted.
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return np.asarray(sums, float)

    def add(self, tree: Tree, number: int) -> None:
        self._drawn.unpersist()
        self._pending = (*self._pending, tree)
        if len(self._pending) == _TREES_PER_CACHE:
            self._cache(
                self._cached[-1]
                .mapPartitions(_settled)
                .map(partial(_Block.advanced, trees=self._pending))
            )
            if (number + 1) % _TREES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()
        self._draw(number + 1)

    def close(self) -> None:
        for rdd in filter(None, (self._drawn, self._bins, *self._cached)):
            rdd.unpersist()


def _cache_unbatched(parts: RDD) -> RDD:
    """Persist an RDD with each element pickled separately, so ``zip`` doesn't have to re-batch both sides."""
    return parts._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _settled(parts: Iterable) -> Iterable:
    settle_worker()
    return parts


def _n_tasks(training: TrainingSet, fold: int) -> int:
    """Return a fold's task count: its share of the cores, multiplied to limit task size and capped for small folds."""
    n_rows = training.n_rows[fold]
    n_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    fold_cores = max(2, round(n_cores * n_rows / sum(training.n_rows.values())))
    return min(
        fold_cores * math.ceil(n_rows / (fold_cores * _MAX_TASK_ROWS)),
        2 * n_rows // get_max_group_rows(training.rows),
    )


@dataclass(frozen=True)
class LongRegressionModel:
    """Per-fold bin edges and stacked tree arrays. The predicted AQI is the sum of the tree outputs."""

    edges: Mapping[int, ArrayLike]
    inputs: Mapping[int, ArrayLike]
    cuts: Mapping[int, ArrayLike]
    values: Mapping[int, ArrayLike]

    def margins(self, fold: int, inputs: np.ndarray) -> np.ndarray:
        trees = map(
            Tree,
            *(
                np.asarray(field[fold])
                for field in (self.inputs, self.cuts, self.values)
            ),
        )
        return _update_margins(
            0.0, bin_inputs(inputs, self.edges[fold]).T.copy(), trees
        )

    def predict(self, df: DataFrame) -> DataFrame:
        def predict(folds: pa.Array, inputs: pa.Array) -> pa.Array:
            return pa.array(apply_per_fold(folds, inputs, self.margins)[:, 0])

        ship_package(df.sparkSession)
        return df.withColumn(
            "predicted_aqi", arrow_udf(predict, "double")("fold", "inputs")
        )


@dataclass(frozen=True)
class LongClassificationModel(LongRegressionModel):
    """Tree ensemble that scores each severity and predicts the highest-scoring of the fold's ``classes``."""

    classes: Mapping[int, Sequence[int]]

    def predict(self, df: DataFrame) -> DataFrame:
        return with_predicted_class(
            df,
            self.classes,
            lambda fold, x: self.margins(fold, x)[:, self.classes[fold]],
        )


@dataclass(frozen=True)
class _BaseLongBoosting(BoostingSettings, ABC):
    """Base booster. Tree 0 is a single leaf with the initial prediction; later trees subsample rows and features."""

    n_outputs: ClassVar[int]
    label_type: ClassVar[type]
    starting_rate: ClassVar[float]
    is_weighted: ClassVar[bool]
    grid: ClassVar[float] = 2.0**14
    leaf_penalty: ClassVar[float] = 1.0
    find_edges: ClassVar[BinEdgeFinder] = staticmethod(bin_edges)

    @abstractmethod
    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the negative gradient of the loss, then its Hessian unless constant. Each has one row per output."""

    @abstractmethod
    def curvatures(
        self,
        tree: Tree,
        leaf_counts: np.ndarray,
        fold_data: _LocalFold | _DistributedFold,
    ) -> np.ndarray:
        """Return the Hessian sum of each leaf, given the number of rows per leaf."""

    def tried_inputs(self, number: int) -> np.ndarray:
        shuffled = np.argsort(
            hash_to_uniform(self.seed, -number, np.arange(len(INPUTS)))
        )
        return shuffled[: math.ceil(self.input_share * len(INPUTS))]

    def rate(self, number: int) -> float:
        return self.learning_rate if number else self.starting_rate

    def _penalised(self, sums: np.ndarray) -> np.ndarray:
        """Return the regularised denominator for a node's residuals. Nonzero even for an empty, unpenalised node."""
        return sums + self.leaf_penalty if self.leaf_penalty else np.maximum(sums, 1)

    def _fit_parts(
        self, training: TrainingSet, label: str, weight: Column
    ) -> list[dict[int, np.ndarray]]:
        """Fit every fold and return the fields of a :class:`LongRegressionModel`."""
        training_columns = {"label": col(label), "weight": weight}
        binned_df = training.shared(binned_rows, SPLIT_POINTS, self.find_edges)
        df = binned_df.withColumns(training_columns).select("fold", *_ROW.names)
        large_folds = [
            fold
            for fold, n_rows in training.n_rows.items()
            if n_rows > get_max_group_rows(df)
        ]
        edges = training.shared(self.find_edges, SPLIT_POINTS)
        n_bins = {
            fold: (1 + np.sum(fold_edges < np.inf, axis=1)).tolist()
            for fold, fold_edges in edges.items()
        }

        def fit_distributed(fold: int) -> list[np.ndarray]:
            with closing(
                _DistributedFold(
                    self, df.where(col("fold") == fold), _n_tasks(training, fold)
                )
            ) as fold_data:
                return self._boost(fold_data, n_bins[fold])

        def fit_local(table: pa.Table) -> pa.Table:
            trees = self._boost(
                _LocalFold(self, table), n_bins[table["fold"][0].as_py()]
            )
            columns = (matrix_to_list_array(field.reshape(1, -1)) for field in trees)
            return pa.table([table["fold"][:1], *columns], ["fold", *Tree._fields])

        fitted = dict(
            zip(
                large_folds,
                run_in_parallel(df.sparkSession, fit_distributed, large_folds),
                strict=True,
            )
        )
        small_fold_groups = (
            df.where(~col("fold").isin(large_folds))
            .repartitionById(len(training.folds), "fold")
            .groupBy("fold")
        )
        schema = "fold int, inputs array<long>, cuts array<long>, values array<double>"
        for row in (
            small_fold_groups.applyInArrow(fit_local, schema)
            .toArrow()
            .to_struct_array()
        ):
            fitted[row["fold"].as_py()] = [
                to_numpy(row[name].values) for name in Tree._fields
            ]

        shape = (self.n_trees + 1, 2**self.max_depth)
        shapes = (shape, shape, (*shape, self.n_outputs))
        fields = (
            {
                fold: arrays[index].reshape(shapes[index])
                for fold, arrays in fitted.items()
            }
            for index in range(3)
        )
        return [edges, *fields]

    def _boost(
        self, fold_data: _LocalFold | _DistributedFold, n_bins: Sequence[int]
    ) -> list[np.ndarray]:
        trees, n_leaves = [], 2**self.max_depth
        for number in range(self.n_trees + 1):
            bundles = _FeatureBundles(self.tried_inputs(number), n_bins)
            tree = Tree(
                np.zeros(n_leaves, int),
                np.full(n_leaves, bundles.width),
                np.zeros((n_leaves, self.n_outputs)),
            )
            leaf_stats = self._grow(tree, bundles, fold_data, may_split=number > 0)
            residuals = leaf_stats[-self.n_outputs :]
            hessians = self.curvatures(tree, leaf_stats[0], fold_data)
            tree.values[:] = (
                self.rate(number) * residuals / self._penalised(hessians)
            ).T
            fold_data.add(tree, number)
            trees.append(tree)
        return [np.array(field) for field in zip(*trees, strict=True)]

    def _grow(
        self,
        tree: Tree,
        bundles: _FeatureBundles,
        fold_data: _LocalFold | _DistributedFold,
        may_split: bool,
    ) -> np.ndarray:
        """Set the tree's splits in place and return the aggregated statistics of each leaf.

        Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the parent.
        """
        features = bundles.tried
        weight_index = int(self.is_weighted)
        n_stats = weight_index + 1 + self.n_outputs

        def build_cumulative_histogram(nodes: np.ndarray) -> np.ndarray:
            sums = fold_data.total(
                partial(
                    _build_histogram,
                    n_outputs=self.n_outputs,
                    tree=tree,
                    nodes=nodes,
                    bundles=bundles,
                )
            )
            sums[1:] *= 1 / self.grid
            return bundles.parted(sums).cumsum(axis=3).reshape(n_stats, len(nodes), -1)

        def score_nodes(sums: np.ndarray) -> np.ndarray:
            return np.square(sums[weight_index + 1 :]).sum(axis=0) / self._penalised(
                sums[weight_index]
            )

        nodes = np.array([1])
        left = build_cumulative_histogram(nodes)
        leaf_stats = np.zeros((n_stats, len(tree.cuts)))
        leaf_stats[:, 0] = left[:, 0, -1]
        for levels_below in reversed(range(self.max_depth if may_split else 0)):
            right = left[:, :, -1:] - left
            scores = (score_nodes(left) + score_nodes(right)) * (
                np.minimum(left[0], right[0]) >= self.min_leaf_rows
            )
            split = np.flatnonzero(scores.max(axis=1) > score_nodes(left[:, :, -1]))
            best = scores.argmax(axis=1)[split]
            tree.inputs[nodes[split]], tree.cuts[nodes[split]] = (
                features[best // bundles.width],
                best % bundles.width + 1,
            )
            # Rows of an unsplit node are routed to its leftmost descendant leaf.
            for side, sums in enumerate((left, right)):
                leaf_stats[
                    :, ((2 * nodes[split] + side) << levels_below) - len(tree.cuts)
                ] = sums[:, split, best]

            child_counts = np.array([left[0, split, best], right[0, split, best]])
            has_splittable_child = child_counts.max(axis=0) >= 2 * self.min_leaf_rows
            if not (levels_below and has_splittable_child.any()):
                break
            parents = split[has_splittable_child]
            child_counts = child_counts[:, has_splittable_child]
            smaller = 2 * nodes[parents] + child_counts.argmin(axis=0)
            smaller_hist = build_cumulative_histogram(smaller)
            is_splittable = child_counts.min(axis=0) >= 2 * self.min_leaf_rows
            nodes = np.concatenate([smaller ^ 1, smaller[is_splittable]])
            left = np.concatenate(
                [
                    left.take(parents, axis=1) - smaller_hist,
                    smaller_hist.compress(is_splittable, axis=1),
                ],
                axis=1,
            )
        return leaf_stats


@dataclass(frozen=True)
class LongBoostedRegressor(_BaseLongBoosting):
    """Gradient-boosted trees with squared error loss, initialised to the mean."""

    n_outputs = 1
    label_type = float
    starting_rate = 1.0
    is_weighted = False

    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> Iterator[np.ndarray]:
        yield labels - margins

    def curvatures(
        self,
        tree: Tree,
        leaf_counts: np.ndarray,
        fold_data: _LocalFold | _DistributedFold,
    ) -> np.ndarray:
        return leaf_counts

    def fit(self, training: TrainingSet) -> LongRegressionModel:
        return LongRegressionModel(*self._fit_parts(training, "target_aqi", lit(1.0)))


@dataclass(frozen=True)
class LongBoostedClassifier(_BaseLongBoosting):
    """Gradient-boosted trees with multinomial log loss. Each leaf holds one score per class."""

    n_outputs = len(SEVERITIES)
    label_type = np.uint8
    starting_rate = 0.0
    is_weighted = True

    balanced: bool = False

    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> Iterator[np.ndarray]:
        probs = margins - margins.max(axis=0)
        np.exp(probs, out=probs)
        probs /= probs.sum(axis=0)
        residuals = (
            (labels == np.array(SEVERITIES, labels.dtype)[:, None])
            .view(np.uint8)
            .astype(float)
        )
        yield np.subtract(residuals, probs, out=residuals)
        yield np.multiply(probs, 1 - probs, out=probs)

    def curvatures(
        self,
        tree: Tree,
        leaf_counts: np.ndarray,
        fold_data: _LocalFold | _DistributedFold,
    ) -> np.ndarray:
        return fold_data.total(partial(_sum_leaf_hessians, tree=tree)) / self.grid

    def fit(self, training: TrainingSet) -> LongClassificationModel:
        fields = self._fit_parts(
            training, "target_severity", training.weight(self.balanced)
        )
        return LongClassificationModel(*fields, training.classes)
