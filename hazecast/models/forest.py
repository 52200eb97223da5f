"""Unpruned decision trees and random forests.

An unpruned tree has about as many nodes as it has training rows. MLlib collects all nodes in one
process, so this module stores the model as a table instead, trained as in PLANET (Panda et al., 2009):

* Features are binned once and stored in blocks, along with each row's bootstrap count for each tree.
* The top levels of every tree (the *trunk*) are split level by level from histograms that Spark
  aggregates, for many trees and all folds at once, until each node's rows fit in one task.
* Rows are then shuffled by node, and each node's *subtree* is grown locally within a task.

Trunks and subtrees share the split criterion in :mod:`hazecast.models.branches`, so trunk depth has no
effect on the tree. For prediction, rows are routed through the trunks and cogrouped with their subtrees.

Rows are never stored once per tree. Trees are processed in batches (*waves*), and each wave's shuffle
files are released before the next starts. Only the trunks are collected to the driver; they have about
one split per task-sized group of rows.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import accumulate, zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    monotonically_increasing_id,
    rint,
    sequence,
    transform,
    when,
)

from hazecast.functions.numbers import array_argmax, uniform_hash
from hazecast.models.arrays import (
    fold_parameters_literal,
    coalesce_batches,
    matrix_to_list_array,
    to_numpy,
    to_records,
)
from hazecast.models.binning import bin_edges, binned_rows, with_bins
from hazecast.models.branches import (
    N_BINS,
    Subtree,
    InputDraws,
    find_best_splits,
    grow_subtree,
)
from hazecast.models.preparation import INPUTS
from hazecast.models.training import ROW_KEY, SEED, TrainingSet
from hazecast.operators.reshape import union_all
from hazecast.operators.skew import HotKeys, get_max_group_rows
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import materialize, materialize_and_release
from hazecast.standard import SEVERITIES

_NODE = ("fold", "tree", "node")
_NODE_SCHEMA = "fold bigint, tree bigint, node bigint"
_VOTES_SCHEMA = "block bigint, tree bigint, votes binary"
_ROW = np.dtype(
    [("bins", "u1", len(INPUTS)), ("label", "f8"), ("units", "i4"), ("weight", "i8")]
)
_VISITOR = np.dtype([("bins", "u1", len(INPUTS)), ("place", "i4")])
_BLOCK_ROWS = 60_000
# Prediction blocks are smaller because each one receives leaf values from every tree in a wave.
_VOTING_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000
# Approximate number of full row groups per core in each wave.
_WAVE_GROUPS = 32
# A task flushes its buffered histograms once it exceeds this count.
_MAX_HELD_HISTOGRAMS = 384
# Split finding uses fixed-point weights and labels so that sums don't depend on summation order.
_WEIGHT_BITS = 16
_LABEL_BITS = 24
# Growing a subtree on this many rows in one task is cheaper than adding another trunk level.
_QUICK_BRANCH_ROWS = 8_000
# Each row's count in a bootstrap sample follows a Poisson(1) distribution.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)

# (fold, tree, node ID within the tree).
Node = tuple[int, int, int]
# Maps each internal node to its split feature and threshold.
Splits = Mapping[Node, tuple[int, int]]


def _waves(blocks_df: DataFrame, n_rows: int, n_trees: int) -> list[range]:
    """Split the trees into even batches, sized so the cluster can shuffle ``n_rows`` per tree at once."""
    max_shuffle_rows = (
        _WAVE_GROUPS
        * get_max_group_rows(blocks_df)
        * blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    wave_size = math.ceil(
        n_trees / max(1, math.ceil(n_rows * n_trees / max_shuffle_rows))
    )
    return [
        range(start, min(start + wave_size, n_trees))
        for start in range(0, n_trees, wave_size)
    ]


def _pack_blocks(
    df: DataFrame, pack: Callable[[pa.Table], dict[str, Any]], schema: str, n_rows: int
) -> DataFrame:
    """Pack rows into single-fold blocks, returning one row per block with the columns produced by ``pack``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, n_rows):
            folds = to_numpy(table["fold"])
            for fold in np.unique(folds).tolist():
                yield pa.record_batch(
                    {"fold": [fold], **pack(table.filter(folds == fold))}
                )

    return df.mapInArrow(pack_partition, f"fold bigint, {schema}")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _concat_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(payload.as_buffer() for payload in payloads), dtype)


def _factorize_labels(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bins, the records deduplicated by label and weight, and each row's index into those records.

    Sorting by label and weight also makes floating-point rounding in the leaf means deterministic.
    """
    order = np.lexsort((records["weight"], records["label"]))
    is_first = np.arange(len(records)) == 0
    for name in ("label", "weight"):
        values = records[name][order]
        is_first[1:] |= values[1:] != values[:-1]
    return (
        records["bins"][order],
        records[order[is_first]],
        is_first.cumsum(dtype=np.int32) - 1,
    )


def _collect_splits(trunk: Iterable[Splits], trees: range) -> Splits:
    return {
        node: split
        for level in trunk
        for node, split in level.items()
        if node[1] in trees
    }


def _route_to_subtrees(
    splits: Splits, node: Node, columns: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield each subtree root reached from ``node``, with its row indices. ``columns`` holds bins by feature."""
    if len(rows) and node in splits:
        (fold, tree, node_id), (feature, threshold) = node, splits[node]
        goes_right = columns[feature][rows] >= threshold
        yield from _route_to_subtrees(
            splits, (fold, tree, 2 * node_id), columns, rows.compress(~goes_right)
        )
        yield from _route_to_subtrees(
            splits, (fold, tree, 2 * node_id + 1), columns, rows.compress(goes_right)
        )
    elif len(rows):
        yield node, rows


def _samples(
    batches: Iterable[pa.RecordBatch],
    splits: Splits,
    trees: range,
    only: Set[Node] | None = None,
) -> Iterator[dict[Node, np.ndarray]]:
    """Yield the sampled rows for each block and tree, grouped by subtree root and weighted by bootstrap count."""
    for block in _iter_blocks(batches):
        records = np.frombuffer(block["records"], _ROW)
        columns = records["bins"].T.copy()
        for tree, packed_counts in zip(trees, block["copies"], strict=True):
            counts = np.frombuffer(packed_counts, np.int8)
            sample = {}
            for node, rows in _route_to_subtrees(
                splits, (block["fold"], tree, 1), columns, np.flatnonzero(counts > 0)
            ):
                if only is None or node in only:
                    sample[node] = records.take(rows)
                    sample[node]["weight"] *= counts[rows]
            if sample:
                yield sample


def _serialize_records(
    records: Mapping[Node, np.ndarray], **labels: int
) -> pa.RecordBatch:
    rows = [
        dict(zip(_NODE, node, strict=True), records=node_records.tobytes(), **labels)
        for node, node_records in records.items()
    ]
    return pa.RecordBatch.from_pylist(rows)


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest: bin edges per fold, splits per trunk level, and a DataFrame with one row per subtree."""

    learner: _BaseForest
    edges: Mapping[int, np.ndarray]
    trunk: Sequence[Splits]
    branches: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        learner = self.learner

        def pack(block: pa.Table) -> dict[str, Any]:
            records = to_records(
                block.append_column("place", pa.array(np.arange(len(block)))), _VISITOR
            )
            keys = block.select(CITY_DAY_KEY).to_struct_array().combine_chunks()
            return {
                "records": [records.tobytes()],
                "keys": pa.ListArray.from_arrays([0, len(block)], keys),
            }

        def unpack(block: pa.Table, packed_votes: pa.Table) -> pa.Table:
            votes = learner.total_votes(packed_votes)
            keys = pa.Table.from_struct_array(block["keys"][0].values).take(
                votes["place"]
            )
            folds = pa.array(np.full(len(votes), block["fold"][0].as_py(), np.int32))
            return pa.table(
                [folds, *keys.columns, matrix_to_list_array(votes["sums"])],
                [*ROW_KEY, "sums"],
            )

        binned_df = with_bins(df.select(*ROW_KEY, "inputs"), self.edges)
        packed_df = _pack_blocks(
            binned_df,
            pack,
            "records binary, keys array<struct<city_id string, date date>>",
            _VOTING_ROWS,
        )
        blocks_df = materialize(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        (n_rows,) = blocks_df.selectExpr("nvl(sum(size(keys)), 0)").first()
        votes_df = union_all(
            self._votes(blocks_df, trees)
            for trees in _waves(blocks_df, n_rows, learner.n_trees)
        )
        by_block = (
            blocks_df.drop("records")
            .groupBy("block")
            .cogroup(votes_df.groupBy("block"))
        )
        totals_df = by_block.applyInArrow(
            unpack, "fold int, city_id string, date date, sums array<double>"
        )
        return df.join(
            totals_df.groupBy(*ROW_KEY).agg(learner.verdict(col("sums"))), list(ROW_KEY)
        )

    def _votes(self, blocks_df: DataFrame, trees: range) -> DataFrame:
        """Sum each row's leaf values across ``trees``, returning the totals packed by block."""
        learner = self.learner
        splits = _collect_splits(self.trunk, trees)

        def route_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                records = np.frombuffer(block["records"], _VISITOR)
                columns = records["bins"].T.copy()
                for tree in trees:
                    routed = _route_to_subtrees(
                        splits,
                        (block["fold"], tree, 1),
                        columns,
                        np.arange(len(records)),
                    )
                    yield _serialize_records(
                        {node: records.take(rows) for node, rows in routed},
                        block=block["block"],
                    )

        def sum_votes(packed_votes: pa.Table) -> pa.Table:
            total = learner.total_votes(packed_votes).tobytes()
            return pa.table(
                {
                    "block": packed_votes["block"][:1],
                    "tree": [trees.start],
                    "votes": [total],
                }
            )

        routed_df = blocks_df.drop("keys").mapInArrow(
            route_records, f"{_NODE_SCHEMA}, records binary, block bigint"
        )
        sizes_df = routed_df.groupBy(*_NODE).agg(
            (F.sum(length("records")) / _VISITOR.itemsize).alias("n_rows")
        )
        hot_keys = HotKeys(sizes_df, _NODE, size="n_rows")
        salted_groups = hot_keys.scatter(routed_df, "slice", by=["block"]).groupBy(
            *_NODE, "slice"
        )
        subtrees_df = hot_keys.replicate(
            self.branches.where(col("tree").between(trees[0], trees[-1])), "slice"
        )
        cogrouped = salted_groups.cogroup(subtrees_df.groupBy(*_NODE, "slice"))
        votes_df = cogrouped.applyInArrow(
            lambda packed_records, subtree: learner.votes(packed_records, subtree),
            _VOTES_SCHEMA,
        )
        return materialize_and_release(
            votes_df.groupBy("block").applyInArrow(sum_votes, _VOTES_SCHEMA)
        )


@dataclass(frozen=True)
class _BaseForest(ABC):
    """Trains ``n_trees`` trees, each on a bootstrap sample or all rows, sampling ``n_tried`` features per split."""

    n_trees: int = 100
    bootstrap: bool = True
    n_tried: int = len(INPUTS)
    max_depth: int = 30
    seed: int = SEED

    @abstractmethod
    def labels(self, training: TrainingSet) -> dict[str, Column]:
        """Return expressions for the ``label``, its fixed-point form ``units``, and the integer ``weight``."""

    @abstractmethod
    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Encode each label as the target vector that leaves average."""

    @abstractmethod
    def condense(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[Sequence[float], Sequence[int]]:
        """Pre-aggregate labels and weights into a few entries with the same contribution to a leaf."""

    @abstractmethod
    def verdict(self, sums: Column) -> Column:
        """Return the aggregate expression for a prediction. ``sums`` holds summed leaf values, then the leaf count."""

    @property
    def _width(self) -> int:
        return self.targets(np.zeros(1)).shape[1]

    @property
    def _node_layout(self) -> np.dtype:
        return np.dtype(
            [
                ("input", "i1"),
                ("cut", "i2"),
                ("left", "i4"),
                ("value", "f8", (self._width,)),
            ]
        )

    @property
    def _vote_layout(self) -> np.dtype:
        return np.dtype([("place", "i4"), ("sums", "f8", (self._width + 1,))])

    def fit(self, training: TrainingSet) -> ForestModel:
        n_cores = training.rows.sparkSession.sparkContext.defaultParallelism
        n_rows = sum(training.n_rows.values())
        max_rows = min(
            get_max_group_rows(training.rows),
            max(n_rows * self.n_trees // n_cores, _QUICK_BRANCH_ROWS),
        )
        n_tasks = n_cores * math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS))
        blocks_df = self._blocks(
            training, min(n_tasks, math.ceil(n_rows / _QUICK_BRANCH_ROWS))
        )
        trunks, subtree_dfs = [], []
        for trees in _waves(blocks_df, n_rows, self.n_trees):
            wave_df = blocks_df.withColumn(
                "copies", F.slice("copies", trees.start + 1, len(trees))
            )
            levels, leaves = self._grow_trunks(wave_df, training.folds, trees, max_rows)
            splits = _collect_splits(levels, trees)
            # Binned rows are small but expensive to process, so byte size is a poor guide to the task count.
            n_subtrees = len(training.folds) * len(trees) + len(splits)
            n_tasks = max(min(n_subtrees, 4 * n_cores), n_rows * len(trees) // max_rows)
            subtree_dfs.append(
                self._grow_branches(wave_df, splits, leaves, trees, n_tasks)
            )
            trunks.append(levels)
        trunk = [
            dict(ChainMap(*level_splits))
            for level_splits in zip_longest(*trunks, fillvalue={})
        ]
        return ForestModel(
            self, training.shared(bin_edges, N_BINS), trunk, union_all(subtree_dfs)
        )

    def _copies(self, tree: Column) -> Column:
        """Return a row's bootstrap count for a tree. Hashing the row key makes it stable across partitioning and retries."""
        if not self.bootstrap:
            return lit(1).cast("tinyint")
        draw = uniform_hash(self.seed, "row_id", tree)
        count_expr = when(draw < _POISSON_CDF[0], 0)
        for count, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
            count_expr = count_expr.when(draw < cumulative_prob, count)
        return count_expr.otherwise(len(_POISSON_CDF)).cast("tinyint")

    def _blocks(self, training: TrainingSet, n_tasks: int) -> DataFrame:
        """Pack training rows into blocks of ``records``, with a one-byte count per tree and row in ``copies``."""

        def pack(block: pa.Table) -> dict[str, Any]:
            packed_counts = [
                tree_counts.tobytes() for tree_counts in to_numpy(block["copies"]).T
            ]
            return {
                "records": [to_records(block, _ROW).tobytes()],
                "copies": [packed_counts],
            }

        labelled_df = training.shared(binned_rows, N_BINS).withColumns(
            self.labels(training)
        )
        partitioned_df = labelled_df.repartition(
            n_tasks, "row_id"
        ).sortWithinPartitions("fold")
        counts = transform(sequence(lit(0), lit(self.n_trees - 1)), self._copies).alias(
            "copies"
        )
        records_df = partitioned_df.select("fold", *_ROW.names, counts)
        return materialize_and_release(
            _pack_blocks(
                records_df, pack, "records binary, copies array<binary>", _BLOCK_ROWS
            )
        )

    def _grow_trunks(
        self, blocks_df: DataFrame, folds: Sequence[int], trees: range, max_rows: int
    ) -> tuple[list[Splits], set[Node]]:
        """Split the roots, then continue level by level until no node has more than ``max_rows`` rows.

        Returns each level's splits and the unsplittable nodes, which become leaves regardless of size.
        """
        trunk = []
        leaves = set()
        large = {(fold, tree, 1) for fold in folds for tree in trees}
        while large and len(trunk) < self.max_depth:
            best_splits = self._best_splits(
                blocks_df, _collect_splits(trunk, trees), trees, large
            ).collect()
            trunk.append({row[:3]: (row.input, row.cut) for row in best_splits})
            leaves |= large - trunk[-1].keys()
            large = {
                (row.fold, row.tree, 2 * row.node + side)
                for row in best_splits
                for side, size in enumerate((row.n_left, row.n_right))
                if size > max_rows
            }
        return trunk, leaves | large

    def _grow_branches(
        self,
        blocks_df: DataFrame,
        splits: Splits,
        leaves: Set[Node],
        trees: range,
        n_tasks: int,
    ) -> DataFrame:
        def route_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sample in _samples(batches, splits, trees):
                yield _serialize_records(
                    {
                        node: self._as_leaf(records) if node in leaves else records
                        for node, records in sample.items()
                    }
                )

        by_node = (
            blocks_df.mapInArrow(route_records, f"{_NODE_SCHEMA}, records binary")
            .repartition(n_tasks, *_NODE)
            .groupBy(*_NODE)
        )
        subtrees_df = by_node.applyInArrow(
            lambda packed_records: self._grow(packed_records),
            f"{_NODE_SCHEMA}, nodes binary",
        )
        return materialize_and_release(subtrees_df)

    def _as_leaf(self, records: np.ndarray) -> np.ndarray:
        """Pre-aggregate a leaf's records, discarding the features since they are no longer needed."""
        labels, weights = self.condense(records["label"], records["weight"])
        aggregated = np.zeros(len(labels), _ROW)
        aggregated["label"], aggregated["weight"] = labels, weights
        return aggregated

    def _best_splits(
        self, blocks_df: DataFrame, splits: Splits, trees: range, large: Set[Node]
    ) -> DataFrame:
        """Return the best split for each splittable node in ``large``. Only histograms are shuffled, not rows."""
        stat_cols = ["n", "weight", *(f"y{k}" for k in range(self._width))]
        schema = ", ".join(
            [_NODE_SCHEMA, *(f"{name} bigint" for name in ("cell", *stat_cols))]
        )
        partials_df = blocks_df.mapInArrow(
            lambda batches: self._histograms(
                _samples(batches, splits, trees, large), stat_cols
            ),
            schema,
        )
        by_node = (
            partials_df.groupBy(*_NODE, "cell")
            .agg(array(*map(F.sum, stat_cols)).alias("sums"))
            .groupBy(*_NODE)
        )
        split_schema = (
            f"{_NODE_SCHEMA}, input bigint, cut bigint, n_left bigint, n_right bigint"
        )
        return materialize_and_release(
            by_node.applyInArrow(lambda histogram: self._split(histogram), split_schema)
        )

    def _sums(self, records: np.ndarray) -> np.ndarray:
        return np.vstack(
            [records["weight"], self.targets(records["units"]).T * records["weight"]]
        )

    def _add_up(self, records: np.ndarray, histogram: np.ndarray) -> None:
        """Accumulate row counts, weights and weighted targets into ``histogram``, by term, feature and bin.

        Assumes each row has at most one nonzero target.
        """
        targets = self.targets(records["units"])
        weights = records["weight"].copy()
        target_indices = targets.argmax(axis=1)
        terms = targets[np.arange(len(target_indices)), target_indices] * weights
        offsets = target_indices * histogram[0].size
        for feature, bins in enumerate(records["bins"].T):
            bins = bins.astype(np.intp)
            histogram[0, feature] += np.bincount(bins, minlength=N_BINS)
            np.add.at(histogram[1, feature], bins, weights)
            np.add.at(histogram[2:].ravel()[feature * N_BINS :], offsets + bins, terms)

    def _histograms(
        self, samples: Iterable[Mapping[Node, np.ndarray]], stat_cols: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial histograms for each node, keyed by ``cell`` (``feature * N_BINS + bin``)."""
        histograms = defaultdict(
            lambda: np.zeros((len(stat_cols), N_BINS * len(INPUTS)), np.int64)
        )

        def flush() -> Iterator[pa.RecordBatch]:
            while histograms:
                node, histogram = histograms.popitem()
                cells = np.flatnonzero(histogram[0])
                keys = {
                    name: np.full(len(cells), key)
                    for name, key in zip(_NODE, node, strict=True)
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "cell": cells,
                        **dict(zip(stat_cols, histogram[:, cells], strict=True)),
                    }
                )

        for sample in samples:
            for node, records in sample.items():
                self._add_up(
                    records,
                    histograms[node].reshape(len(stat_cols), len(INPUTS), N_BINS),
                )
                if len(histograms) > _MAX_HELD_HISTOGRAMS:
                    yield from flush()
        yield from flush()

    def _split(self, histogram: pa.Table) -> pa.Table:
        (features, bins), sums = (
            np.divmod(to_numpy(histogram["cell"]), N_BINS),
            to_numpy(histogram["sums"]).T,
        )
        is_varying = np.bincount(features) > 1
        if not is_varying.any():
            return pa.table({})
        tried = self._draws(histogram).of(
            to_numpy(histogram["node"][:1]), is_varying[None]
        )
        candidates, indices = np.nonzero(tried.T == features)
        cells = candidates * N_BINS + bins[indices]
        (feature,), (threshold,) = find_best_splits(
            tried, np.sort(cells), sums[1:, indices[np.argsort(cells)]]
        )
        n_left, n_right = (
            sums[0, (features == feature) & side].sum()
            for side in (bins < threshold, bins >= threshold)
        )
        split = {
            "input": [feature],
            "cut": [threshold],
            "n_left": [n_left],
            "n_right": [n_right],
        }
        return pa.table({name: histogram[name][:1] for name in _NODE} | split)

    def _draws(self, table: pa.Table) -> InputDraws:
        return InputDraws(self.seed, table["tree"][0].as_py(), self.n_tried)

    def _grow(self, packed_records: pa.Table) -> pa.Table:
        bins, distinct, entries = _factorize_labels(
            _concat_records(packed_records["records"], _ROW)
        )
        targets = self.targets(distinct["label"]).astype(float)
        root = packed_records["node"][0].as_py()
        subtree = grow_subtree(
            bins,
            targets,
            self._sums(distinct),
            root,
            self.max_depth,
            self._draws(packed_records),
            entries,
        )
        nodes = np.empty(len(subtree.left), self._node_layout)
        for field, values in subtree._asdict().items():
            nodes[field] = values.reshape(nodes[field].shape)
        compressed = pa.compress(nodes.view(np.uint8), "zstd", asbytes=True)
        return (
            packed_records.select(_NODE)
            .slice(0, 1)
            .append_column("nodes", pa.array([compressed]))
        )

    def votes(self, packed_records: pa.Table, subtree: pa.Table) -> pa.Table:
        """Return the leaf values for each batch of records routed to a subtree."""
        payloads = []
        if packed_records.num_rows and subtree.num_rows:
            nodes = np.frombuffer(
                pa.input_stream(subtree["nodes"][0].as_buffer(), "zstd").read(),
                self._node_layout,
            )
            records = _concat_records(packed_records["records"], _VISITOR)
            votes = np.ones(len(records), self._vote_layout)
            votes["place"] = records["place"]
            votes["sums"][:, :-1] = Subtree(
                *(nodes[field].copy() for field in Subtree._fields)
            ).predict(records["bins"])
            end_offsets = (
                to_numpy(pc.binary_length(packed_records["records"])).cumsum()
                // _VISITOR.itemsize
            )
            payloads = [batch.tobytes() for batch in np.split(votes, end_offsets[:-1])]
        return packed_records.select(["block", "tree"])[: len(payloads)].append_column(
            "votes", pa.array(payloads, pa.binary())
        )

    def total_votes(self, packed_votes: pa.Table) -> np.ndarray:
        """Sum the votes for each row of one block, in tree order."""
        sorted_payloads = (
            packed_votes["votes"][int(index)]
            for index in np.argsort(to_numpy(packed_votes["tree"]))
        )
        batches = [
            np.frombuffer(payload.as_buffer(), self._vote_layout)
            for payload in sorted_payloads
        ]
        sums = np.zeros(
            (
                max((batch["place"].max() + 1 for batch in batches), default=0),
                self._width + 1,
            )
        )
        for batch in batches:
            sums[batch["place"]] += batch["sums"]
        scored_rows = np.flatnonzero(sums[:, -1])
        totals = np.empty(len(scored_rows), self._vote_layout)
        totals["place"], totals["sums"] = scored_rows, sums[scored_rows]
        return totals


def _label_scales(training: TrainingSet) -> dict[int, float]:
    max_abs_labels = (
        training.rows.groupBy("fold").agg(F.max(F.abs("target_aqi"))).collect()
    )
    return {
        fold: 2.0 ** (_LABEL_BITS - math.frexp(max(value, 1))[1])
        for fold, value in max_abs_labels
    }


@dataclass(frozen=True)
class ForestRegressor(_BaseForest):
    """Random forest that splits on squared error and predicts the mean leaf value across trees."""

    def labels(self, training: TrainingSet) -> dict[str, Column]:
        units = rint(
            col("target_aqi")
            * fold_parameters_literal(training.shared(_label_scales))[0]
        ).cast("bigint")
        return {
            "label": col("target_aqi"),
            "units": units,
            "weight": lit(1).cast("bigint"),
        }

    def targets(self, labels: np.ndarray) -> np.ndarray:
        return labels[:, None]

    def condense(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[Sequence[float], Sequence[int]]:
        return [labels @ weights, 0.0], [1, weights.sum() - 1]

    def verdict(self, sums: Column) -> Column:
        return (F.sum(sums[0]) / F.sum(sums[1])).alias("predicted_aqi")


@dataclass(frozen=True)
class ForestClassifier(_BaseForest):
    """Random forest that splits on Gini impurity and predicts the class with the highest mean probability."""

    n_tried: int = math.isqrt(len(INPUTS))
    balanced: bool = False

    def labels(self, training: TrainingSet) -> dict[str, Column]:
        weight = rint(training.weight(self.balanced) * 2**_WEIGHT_BITS).cast("bigint")
        return {
            "label": col("target_severity"),
            "units": col("target_severity"),
            "weight": weight,
        }

    def targets(self, labels: np.ndarray) -> np.ndarray:
        return labels[:, None] == np.array(SEVERITIES)

    def condense(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[Sequence[float], Sequence[int]]:
        return SEVERITIES, weights @ self.targets(labels)

    def verdict(self, sums: Column) -> Column:
        class_scores = array(
            *(F.sum(sums[severity]).cast("float") for severity in SEVERITIES)
        )
        return array_argmax(class_scores).alias("predicted_severity")
