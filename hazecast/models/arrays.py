"""Conversions of numeric data between DataFrames, Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from hazecast.functions.numbers import double_sql
from hazecast.session import settle_worker, ship_package

# With more tasks than this, partial sums are merged into this many partitions before being collected.
_MAX_COLLECTED_SUMS = 64
_SUMS_SCHEMA = "fold int, total binary"


def fold_parameters_literal(
    parameters: Mapping[int, ArrayLike], container: Literal["array", "struct"] = "array"
) -> Column:
    """Build a literal of the flattened parameters for each row's ``fold``. With one fold, that column is optional.

    Struct fields are named ``col1``, ``col2`` and so on. Reading many fields generates far less code
    than indexing an array, which needs a bounds check on every access.
    """
    *branches, (_, default) = (
        (fold, f"{container}({', '.join(map(double_sql, np.ravel(values)))})")
        for fold, values in parameters.items()
    )
    cases = " ".join(f"WHEN {fold} THEN {values}" for fold, values in branches)
    return expr(f"CASE fold {cases} ELSE {default} END" if branches else default)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length lists or binary values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        fixed = column.cast(pa.binary(width := len(column[0].as_py())))
        return np.frombuffer(
            fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
        ).reshape(-1, width)
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last may be smaller, but is never empty."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Pack the columns named in ``dtype`` into a structured array, whose bytes Spark can pass as a single value."""
    records = np.empty(len(table), dtype)
    for name in dtype.names:
        records[name] = to_numpy(table[name])
    return records


def apply_per_fold(
    folds: pa.Array, inputs: pa.Array, func: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func(fold, inputs)`` to each fold in a batch and return the results in the original row order."""
    fold_ids = to_numpy(folds)
    matrix = to_numpy(inputs)
    results = np.concatenate(
        [func(fold, matrix[fold_ids == fold]) for fold in np.unique(fold_ids).tolist()]
    )
    return results[np.argsort(np.argsort(fold_ids, kind="stable"))]


def with_predicted_class(
    df: DataFrame,
    classes: Mapping[int, Sequence[int]],
    score_func: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``predicted_severity``: the class in the fold's ``classes`` with the highest ``score_func(fold, inputs)``.

    Ties resolve to the lower severity. A SQL expression covering every class and feature is too large
    for codegen, and interpreted evaluation is many times slower than this Arrow UDF.
    """

    def predict_fold(fold: int, inputs: np.ndarray) -> np.ndarray:
        return np.take(classes[fold], score_func(fold, inputs).argmax(axis=1)).astype(
            np.int32
        )

    def predict_batch(folds: pa.Array, inputs: pa.Array) -> pa.Array:
        return pa.array(apply_per_fold(folds, inputs, predict_fold))

    ship_package(df.sparkSession)
    return df.withColumn(
        "predicted_severity", arrow_udf(predict_batch, "int")("fold", "inputs")
    )


def _add_up(partial_sums: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for fold, partial_sum in partial_sums:
        totals[fold] = totals.get(fold, 0.0) + partial_sum
    return totals


def _serialize_totals(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    serialized = pa.array([total.tobytes() for total in totals.values()], pa.binary())
    yield pa.record_batch(
        {"fold": pa.array(totals.keys(), pa.int32()), "total": serialized}
    )


def _deserialize_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (row["fold"], np.frombuffer(row["total"]))
        for batch in batches
        for row in batch.to_pylist()
    )


class FoldSums:
    """Sums a NumPy statistic over the rows of each fold, in one pass per call.

    Input rows are not shuffled. Each task aggregates its own partition, and the driver collects a
    bounded number of partial sums, each with the statistic's fixed size.
    """

    def __init__(self, df: DataFrame, columns: Sequence[Column | str]) -> None:
        self._rows = df.select("fold", *columns)
        self._n_tasks = self._rows.rdd.getNumPartitions()

    def __call__(
        self, statistic: Callable[..., np.ndarray], only: Iterable[int] | None = None
    ) -> dict[int, np.ndarray]:
        """Sum ``statistic(fold, *columns)`` into a flat vector per fold. It may receive any subset of a fold's rows.

        If ``only`` is given, rows from other folds are filtered out in the JVM.
        """

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            settle_worker()
            for batch in batches:
                folds, *columns = map(to_numpy, batch.columns)
                for fold in np.unique(folds).tolist():
                    yield fold, np.ravel(
                        statistic(fold, *(column[folds == fold] for column in columns))
                    )

        df = (
            self._rows
            if only is None
            else self._rows.where(col("fold").isin(list(only)))
        )
        sums_df = df.mapInArrow(
            lambda batches: _serialize_totals(_add_up(compute_partial_sums(batches))),
            _SUMS_SCHEMA,
        )
        if self._n_tasks > _MAX_COLLECTED_SUMS:
            sums_df = sums_df.repartition(_MAX_COLLECTED_SUMS)
            sums_df = sums_df.mapInArrow(
                lambda batches: _serialize_totals(
                    _add_up(_deserialize_totals(batches))
                ),
                _SUMS_SCHEMA,
            )
        return _add_up(
            (row.fold, np.frombuffer(row.total)) for row in sums_df.collect()
        )
