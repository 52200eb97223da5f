"""Quantile binning of features into the one-byte bin indices that tree models use in place of raw values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from hazecast.functions.numbers import uniform_hash
from hazecast.models.arrays import fold_parameters_literal, apply_per_fold, to_numpy
from hazecast.models.preparation import INPUTS
from hazecast.models.training import SEED, TrainingSet
from hazecast.schemas import CITY_DAY_KEY
from hazecast.session import materialize

# Approximate number of rows per fold, sampled by key hash, used to estimate the quantile bin edges.
SAMPLE_ROWS = 20_000

_BINNED_ROW_TYPE = pa.binary(len(INPUTS))

BinEdgeFinder = Callable[[TrainingSet, int], dict[int, np.ndarray]]


def bin_edges(training: TrainingSet, n_bins: int) -> dict[int, np.ndarray]:
    """Return a matrix per fold with one row of ``n_bins - 1`` bin edges per feature, padded with infinity."""
    fractions = {fold: SAMPLE_ROWS / n_rows for fold, n_rows in training.n_rows.items()}
    sample_df = training.rows.where(
        uniform_hash(SEED, *CITY_DAY_KEY) < fold_parameters_literal(fractions)[0]
    )
    folds, inputs = map(to_numpy, sample_df.select("fold", "inputs").toArrow().columns)
    return {
        fold: np.array(
            [_compute_bin_edges(values, n_bins) for values in inputs[folds == fold].T]
        )
        for fold in fractions
    }


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    distinct, ranks = np.unique(np.sort(values), return_index=True)
    bins = ranks if len(distinct) <= n_bins else ranks * n_bins // len(values)
    bin_ends = np.flatnonzero(np.diff(bins))
    return np.append(
        (distinct[bin_ends] + distinct[bin_ends + 1]) / 2,
        np.full(n_bins - 1 - len(bin_ends), np.inf),
    )


def bin_inputs(inputs: np.ndarray, edges: ArrayLike) -> np.ndarray:
    """Convert a feature matrix to bin indices."""
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, inputs.T, strict=True)]
    ).astype(np.uint8)


def with_bins(df: DataFrame, edges: Mapping[int, np.ndarray]) -> DataFrame:
    """Replace ``inputs`` with ``bins``, a binary column with one byte per feature."""

    def bin_batch(folds: pa.Array, inputs: pa.Array) -> pa.Array:
        bins = apply_per_fold(
            folds, inputs, lambda fold, matrix: bin_inputs(matrix, edges[fold])
        )
        return pa.Array.from_buffers(
            _BINNED_ROW_TYPE, len(bins), [None, pa.py_buffer(bins.tobytes())]
        ).cast(pa.binary())

    return df.withColumn("bins", arrow_udf(bin_batch, "binary")("fold", "inputs")).drop(
        "inputs"
    )


def binned_rows(
    training: TrainingSet, n_bins: int, find_edges: BinEdgeFinder = bin_edges
) -> DataFrame:
    """Materialize the training rows with their ``bins``, replacing the key columns with a hashed ``row_id``."""
    df = training.rows.withColumn("row_id", xxhash64(*CITY_DAY_KEY)).drop(*CITY_DAY_KEY)
    return materialize(with_bins(df, training.shared(find_edges, n_bins)))
