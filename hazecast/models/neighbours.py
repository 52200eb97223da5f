"""Exact or approximate k-nearest-neighbour regression using Euclidean distance.

Training rows are clustered into Voronoi *cells*, as in an inverted file (IVF) index. Approximate search
probes only the few cells nearest to each query. Exact search then probes every other cell that the
triangle inequality can't prune. A probe is an equi-join on the cell and returns at most ``k`` rows, so
the full set of row pairs is never materialized. Skewed cells are salted on both sides of the join. Within
each task, a cell is clustered again into smaller inner cells, most of which the same bounds prune.

The number of probes per query grows with the data, so each query is stored once with an array of cell IDs.
Cells are searched in sequential batches (waves). Queries are replicated only in the shuffle of the current
wave, whose shuffle files are released before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lit,
    row_number,
)

from hazecast.functions.numbers import uniform_hash
from hazecast.models.arrays import (
    FoldSums,
    fold_parameters_literal,
    apply_per_fold,
    to_numpy,
)
from hazecast.models.training import ROW_KEY, SEED, TrainingSet
from hazecast.operators.reshape import union_all
from hazecast.operators.skew import HotKeys, get_max_group_rows
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import materialize, materialize_and_release

# Smaller inner cells prune more rows, but building and probing them costs more than the matrix products saved.
_INNER_CELL_ROWS = 192
_KMEANS_ITERATIONS = 2
_MAX_DISTANCES_PER_BATCH = 1_000_000
# Number of distances that fit in the CPU cache.
_CACHED_DISTANCES = 100_000
# Distances from a matrix product have rounding error, so candidates within this tolerance of a bound are kept.
_DISTANCE_TOLERANCE = 1e-5
_EPSILON = 1e-13
# Lower bound on the target number of probes per wave, as a multiple of the maximum group size.
_WAVE_GROUPS = 4
_CELL_KEY = ("fold", "cell")
_NEIGHBOUR_ORDER = ("distance", "near_date", "near_city")
_NEIGHBOURS_SCHEMA = "fold int, city_id string, date date, near_date date, near_city string, near_aqi double, distance double"

# Maps (fold, squared distances from rows to centres, rows) to a boolean mask of the cells to probe for each row.
CellSelector = Callable[[int, np.ndarray, pa.RecordBatch], np.ndarray]


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_distances = (-2 * queries) @ points.T
    sq_distances += (points**2).sum(axis=1)
    sq_distances += (queries**2).sum(axis=1)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def _lifted(points: np.ndarray) -> np.ndarray:
    """Augment each point ``p`` so that its dot product with ``[q, 1]`` is ``|q - p|^2 - |q|^2``."""
    return np.column_stack([-2 * points, (points**2).sum(axis=1)])


def _append_ones_column(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries, np.ones(len(queries))])


def _split_into_chunks(
    rows: np.ndarray, n_points: int, max_distances: int = _MAX_DISTANCES_PER_BATCH
) -> list[np.ndarray]:
    chunk_size = max(1, max_distances // n_points)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _top_k_per_group(
    group_ids: np.ndarray, k: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the first ``k`` rows per group by ``sort_keys``, breaking ties by position."""
    order = np.lexsort((*sort_keys, group_ids))
    return order[
        np.arange(len(group_ids)) - np.searchsorted(group_ids[order], group_ids[order])
        < k
    ]


class Cells(NamedTuple):
    """The centre, row count and radius (distance to the farthest row) of each cell in one fold."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def first_visits(
        self, sq_distances: np.ndarray, n_probes: int, k: int
    ) -> np.ndarray:
        """Return a mask of each query's nearest ``n_probes`` cells, extended until they cover ``k`` rows."""
        probe_mask, remaining = (
            np.zeros(sq_distances.shape, dtype=bool),
            sq_distances.copy(),
        )
        query_idx, n_covered = np.arange(len(sq_distances)), np.zeros(
            len(sq_distances), dtype=int
        )
        for probe in range(1, len(self.sizes) + 1):
            nearest = remaining.argmin(axis=1)
            (
                probe_mask[query_idx, nearest],
                remaining[np.arange(len(query_idx)), nearest],
            ) = (True, np.inf)
            n_covered += self.sizes[nearest]
            if probe >= n_probes:
                query_idx, remaining, n_covered = [
                    arr[n_covered < k] for arr in (query_idx, remaining, n_covered)
                ]
            if not len(query_idx):
                break
        return probe_mask

    def within_reach(
        self, sq_distances: np.ndarray, search_radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells that may contain a row within each query's search radius.

        Two bounds apply: a cell's rows lie within the cell's radius, and on its side of the hyperplane
        bisecting its centre and the query's nearest centre.
        """
        search_radii = (
            search_radii[:, None] * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE
        )
        nearest, inverse = np.unique(sq_distances.argmin(axis=1), return_inverse=True)
        centre_dists = (
            np.sqrt(_squared_distances(self.centres[nearest], self.centres))
            + _DISTANCE_TOLERANCE
        )[inverse]
        crosses_plane = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
            <= 2 * centre_dists * search_radii
        )
        return crosses_plane & (np.sqrt(sq_distances) - self.radii <= search_radii)


def _assign_cells(df: DataFrame, centres: Mapping[int, np.ndarray]) -> DataFrame:
    """Add ``cell``, the index of each row's nearest centre, and ``to_centre``, the distance to it."""

    def find_nearest_centre(fold: int, inputs: np.ndarray) -> np.ndarray:
        cell_ids = _nearest_centres(inputs, centres[fold])
        return np.column_stack(
            [cell_ids, np.linalg.norm(inputs - centres[fold][cell_ids], axis=1)]
        )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cell_ids, distances = apply_per_fold(
                batch["fold"], batch["inputs"], find_nearest_centre
            ).T
            assigned = batch.append_column("cell", pa.array(cell_ids.astype(np.int32)))
            yield assigned.append_column("to_centre", pa.array(distances))

    return df.mapInArrow(
        add_cell_columns,
        f"{df.schema.toNullable().toDDL()}, cell int, to_centre double",
    )


def _with_probe_cells(
    df: DataFrame, centres: Mapping[int, np.ndarray], select_cells: CellSelector
) -> DataFrame:
    """Add ``route``, the array of cell IDs to probe for each row."""

    def add_probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = to_numpy(batch["fold"])
            for fold in np.unique(folds).tolist():
                for chunk in map(
                    batch.take,
                    _split_into_chunks(
                        np.flatnonzero(folds == fold), len(centres[fold])
                    ),
                ):
                    mask = select_cells(
                        fold,
                        _squared_distances(to_numpy(chunk["inputs"]), centres[fold]),
                        chunk,
                    )
                    offsets = np.append(0, mask.sum(axis=1).cumsum())
                    cell_ids = np.flatnonzero(mask) % mask.shape[1]
                    probe_cells = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), cell_ids.astype(np.int32)
                    )
                    yield chunk.append_column("route", probe_cells)

    return df.mapInArrow(
        add_probe_cells, f"{df.schema.toNullable().toDDL()}, route array<int>"
    )


def _cell_sums(inputs: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return, for each centre, the count of its assigned rows followed by their vector sum."""
    cell_ids = _nearest_centres(inputs, centres)
    return np.column_stack(
        [np.bincount(cell_ids, weights, len(centres)) for weights in (None, *inputs.T)]
    )


def _nearest_centres(inputs: np.ndarray, centres: np.ndarray) -> np.ndarray:
    augmented = _lifted(centres).T
    chunks = _split_into_chunks(
        _append_ones_column(inputs), len(centres), _CACHED_DISTANCES
    )
    return np.concatenate([(chunk @ augmented).argmin(axis=1) for chunk in chunks])


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    """Compute centroids from :func:`_cell_sums`. This k-means update makes cells more compact and balanced."""
    sums = sums[sums[:, 0] > 0]
    return sums[:, 1:] / sums[:, :1]


class InnerCells:
    """A second-level index that clusters the points of one cell into smaller cells."""

    def __init__(self, points: np.ndarray) -> None:
        centres = points[::_INNER_CELL_ROWS]
        for _ in range(_KMEANS_ITERATIONS):
            centres = _compute_centroids(_cell_sums(points, centres))
        cell_ids = _nearest_centres(points, centres)
        radii = np.full(len(centres), -np.inf)
        np.maximum.at(
            radii, cell_ids, np.linalg.norm(points - centres[cell_ids], axis=1)
        )
        self.points = points
        self.cells = Cells(
            centres, np.bincount(cell_ids, minlength=len(centres)), radii
        )
        self._members = np.split(np.argsort(cell_ids), self.cells.sizes.cumsum()[:-1])
        self._lifted = [_lifted(points[members]).T for members in self._members]

    def nearest(
        self, queries: np.ndarray, search_radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest points within its search radius.

        Returns parallel arrays of query indices, point indices and distances.
        """
        sq_distances = _squared_distances(queries, self.cells.centres)
        search_radii = search_radii.copy()
        if len(self.points) >= k and len(
            unbounded := np.flatnonzero(np.isinf(search_radii))
        ):
            search_radii[unbounded] = self._first_reach(
                queries[unbounded], sq_distances[unbounded], k
            )
        return self.compare(
            queries,
            search_radii,
            self.cells.within_reach(sq_distances, search_radii),
            k,
        )

    def _products(
        self, queries: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, point indices and ``|q - p|^2 - |q|^2`` for each probed cell, in chunks."""
        augmented_queries = _append_ones_column(queries)
        for members, augmented_points, query_mask in zip(
            self._members, self._lifted, probe_mask.T.copy(), strict=True
        ):
            if len(members):
                for chunk_idx in _split_into_chunks(
                    np.flatnonzero(query_mask), len(members), _CACHED_DISTANCES
                ):
                    yield chunk_idx, members, augmented_queries.take(
                        chunk_idx, axis=0
                    ) @ augmented_points

    def _first_reach(
        self, queries: np.ndarray, sq_distances: np.ndarray, k: int
    ) -> np.ndarray:
        """Return initial search radii: each query's distance to the ``k``-th nearest point in its nearest cells."""
        top_k = np.full((len(queries), k), np.inf)
        for chunk_idx, _, products in self._products(
            queries, self.cells.first_visits(sq_distances, 3, k)
        ):
            top_k[chunk_idx] = np.partition(
                np.hstack([top_k[chunk_idx], products]), k - 1, axis=1
            )[:, :k]
        return np.sqrt(
            np.maximum(top_k.max(axis=1) + (queries**2).sum(axis=1) * (1 + _EPSILON), 0)
        )

    def compare(
        self,
        queries: np.ndarray,
        search_radii: np.ndarray,
        probe_mask: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`nearest`, but search only the cells in ``probe_mask``. Ties go to the lower point index."""
        candidates = [np.empty((2, 0), dtype=int)]
        thresholds = search_radii**2 * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE
        thresholds -= (queries**2).sum(axis=1) * (1 - _EPSILON)
        for chunk_idx, members, products in self._products(queries, probe_mask):
            query_idx, point_idx = np.divmod(
                np.flatnonzero(products <= thresholds[chunk_idx, None]), len(members)
            )
            candidates.append(np.array([chunk_idx[query_idx], members[point_idx]]))
        query_idx, point_idx = np.concatenate(candidates, axis=1)
        distances = np.sqrt(
            ((queries[query_idx] - self.points[point_idx]) ** 2).sum(axis=1)
        )
        top_k = _top_k_per_group(query_idx, k, point_idx, distances)
        return query_idx[top_k], point_idx[top_k], distances[top_k]


def _nearest_in_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest points within its search radius (the ``reach`` column)."""
    results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    points = points.sort_by([("near_date", "ascending"), ("near_city", "ascending")])
    if queries.num_rows and points.num_rows:
        # Keep the first k duplicates of each point. The rest can't be selected and would inflate every candidate list.
        point_vectors = to_numpy(points["inputs"])
        duplicate_groups = np.unique(
            point_vectors.view(f"V{point_vectors[0].nbytes}").ravel(),
            return_inverse=True,
        )[1]
        points = points.take(np.sort(_top_k_per_group(duplicate_groups, k)))
        query_vectors = to_numpy(queries["inputs"])
        search_radii = to_numpy(queries["reach"])
        inner_cells = InnerCells(to_numpy(points["inputs"]))
        for chunk_idx in _split_into_chunks(
            np.arange(len(query_vectors)), max(len(inner_cells.cells.centres), 256)
        ):
            query_idx, point_idx, distances = inner_cells.nearest(
                query_vectors[chunk_idx], search_radii[chunk_idx], k
            )
            results.append((chunk_idx[query_idx], point_idx, distances))
    query_idx, point_idx, distances = map(np.concatenate, zip(*results, strict=True))
    pairs = queries.select(ROW_KEY).take(query_idx)
    for name in ("near_date", "near_city", "near_aqi"):
        pairs = pairs.append_column(name, points[name].take(point_idx))
    return pairs.append_column("distance", pa.array(distances))


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model, holding the training points indexed by cell."""

    learner: NearestNeighbours
    cells: Mapping[int, Cells]
    points: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_aqi`` and ``mean_distance``, both unweighted means over the neighbours."""
        means = avg("near_aqi").alias("predicted_aqi"), avg("distance").alias(
            "mean_distance"
        )
        return df.join(self.neighbours(df).groupBy(*ROW_KEY).agg(*means), list(ROW_KEY))

    def neighbours(self, df: DataFrame) -> DataFrame:
        """Return each row's ``k`` nearest neighbours, or all training rows if there are fewer than ``k``."""
        cells = self.cells
        k = self.learner.k
        n_probes = self.learner.n_probes

        def select_initial_cells(
            fold: int, sq_distances: np.ndarray, chunk: pa.RecordBatch
        ) -> np.ndarray:
            return cells[fold].first_visits(sq_distances, n_probes, k)

        def select_remaining_cells(
            fold: int, sq_distances: np.ndarray, chunk: pa.RecordBatch
        ) -> np.ndarray:
            probe_mask = cells[fold].within_reach(
                sq_distances, to_numpy(chunk["reach"])
            )
            probe_mask[
                to_numpy(chunk["seen"].value_parent_indices()),
                to_numpy(chunk["seen"].flatten()),
            ] = False
            return probe_mask

        queries = df.select(*ROW_KEY, "inputs")
        initial_probes = self._routed(
            queries.withColumn("reach", lit(math.inf)), select_initial_cells
        )
        approx_neighbours = self._search(initial_probes)
        if not self.learner.exact:
            return approx_neighbours
        # The distance to the farthest approximate neighbour is an upper bound for the exact neighbours.
        search_radii = approx_neighbours.groupBy(*ROW_KEY).agg(
            F.max("distance").alias("reach")
        )
        probed_cells = flatten(collect_list("route")).alias("seen")
        probed_queries = initial_probes.groupBy(*ROW_KEY).agg(
            first("inputs").alias("inputs"), probed_cells
        )
        remaining_probes = self._routed(
            probed_queries.join(search_radii, list(ROW_KEY)), select_remaining_cells
        )
        return self._best(approx_neighbours.unionByName(self._search(remaining_probes)))

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(*_NEIGHBOUR_ORDER)
        )
        return (
            candidates.withColumn("place", rank)
            .where(col("place") <= self.learner.k)
            .drop("place")
        )

    def _routed(self, queries: DataFrame, select_cells: CellSelector) -> DataFrame:
        centres = {fold: cells.centres for fold, cells in self.cells.items()}
        return materialize_and_release(
            _with_probe_cells(queries, centres, select_cells).drop("seen")
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours in the cells listed in its ``route`` column.

        Each wave processes about as many probes as the query and point tables have rows in total.
        """
        n_queries, total_probes = queries.selectExpr(
            "count(*)", "nvl(sum(size(route)), 0)"
        ).first()
        n_points = sum(int(cells.sizes.sum()) for cells in self.cells.values())
        n_waves = max(
            1,
            math.ceil(
                total_probes
                / max(n_points + n_queries, _WAVE_GROUPS * get_max_group_rows(queries))
            ),
        )
        probes = queries.withColumn("cell", explode("route")).drop("route")
        # A task's cost is queries times points, so each side is capped at a tenth of the usual group size limit.
        k = self.learner.k
        max_rows = math.ceil(get_max_group_rows(probes) / 10)
        hot_query_keys = HotKeys(probes, _CELL_KEY, max_rows)
        hot_point_keys = HotKeys(self.points, _CELL_KEY, max_rows)
        salted_queries = hot_point_keys.replicate(
            hot_query_keys.scatter(probes, "query_slice", CITY_DAY_KEY), "point_slice"
        )
        salted_points = hot_query_keys.replicate(
            hot_point_keys.scatter(
                self.points, "point_slice", ["near_city", "near_date"]
            ),
            "query_slice",
        )
        join_keys = [*_CELL_KEY, "query_slice", "point_slice"]

        def search_wave(wave_id: int) -> DataFrame:
            in_wave = col("cell") % n_waves == wave_id
            groups = (
                salted_queries.where(in_wave)
                .groupBy(*join_keys)
                .cogroup(salted_points.where(in_wave).groupBy(*join_keys))
            )
            candidates = groups.applyInArrow(
                lambda left, right: _nearest_in_cell(left, right, k), _NEIGHBOURS_SCHEMA
            )
            return materialize_and_release(self._best(candidates))

        return (
            search_wave(0)
            if n_waves == 1
            else self._best(union_all(map(search_wave, range(n_waves))))
        )


@dataclass(frozen=True)
class NearestNeighbours:
    """Predicts the mean target of the ``k`` nearest training rows across all cities.

    Distance ties are broken by earlier date, then lower city ID. If ``exact`` is false, only the nearest
    ``n_probes`` cells are searched, which keeps the cost far below quadratic.
    """

    k: int = 5
    exact: bool = True
    n_probes: int = 3
    seed: int = SEED

    def fit(self, training: TrainingSet) -> NeighbourModel:
        centres = _update_centres(training, self._draw_centres(training))
        training_df = training.rows.selectExpr(
            "fold",
            "inputs",
            "date AS near_date",
            "city_id AS near_city",
            "target_aqi AS near_aqi",
        )
        points = materialize(_assign_cells(training_df, centres))
        cells = {
            fold: Cells(
                fold_centres,
                np.zeros(len(fold_centres), dtype=int),
                np.full(len(fold_centres), -np.inf),
            )
            for fold, fold_centres in centres.items()
        }
        for fold, cell, size, radius in (
            points.groupBy(*_CELL_KEY).agg(count("*"), F.max("to_centre")).collect()
        ):
            cells[fold].sizes[cell], cells[fold].radii[cell] = size, radius
        return NeighbourModel(self, cells, points.drop("to_centre"))

    def _draw_centres(self, training: TrainingSet) -> dict[int, np.ndarray]:
        """Sample about ``sqrt(n_rows) / 8`` training rows per fold as initial centres (25 MB for a trillion rows)."""
        n_centres = {
            fold: max(2, math.isqrt(n_rows) // 8)
            for fold, n_rows in training.n_rows.items()
        }
        oversample_rates = {
            fold: (2 * n_cells + 100) / training.n_rows[fold]
            for fold, n_cells in n_centres.items()
        }
        row_hash = uniform_hash(self.seed, *CITY_DAY_KEY)
        sampled_rows = sorted(
            training.rows.where(row_hash < fold_parameters_literal(oversample_rates)[0])
            .select(
                "fold",
                row_number()
                .over(Window.partitionBy("fold").orderBy(row_hash))
                .alias("place"),
                "inputs",
            )
            .where(col("place") <= fold_parameters_literal(n_centres)[0])
            .collect()
        )
        return {
            fold: np.array([row.inputs for row in sampled_rows if row.fold == fold])
            for fold in n_centres
        }


def _update_centres(
    training: TrainingSet, centres: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Run one k-means iteration per fold, moving each centre to the mean of its assigned rows."""
    sums_by_fold = FoldSums(training.rows, ["inputs"])(
        lambda fold, inputs: _cell_sums(inputs, centres[fold])
    )
    return {
        fold: _compute_centroids(sums.reshape(len(centres[fold]), -1))
        for fold, sums in sums_by_fold.items()
    }
