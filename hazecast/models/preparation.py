"""Feature imputation, scaling and encoding, with statistics fitted on training rows only."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, posexplode, var_pop

from hazecast.functions.dates import SEASONS
from hazecast.functions.numbers import varies
from hazecast.models.arrays import fold_parameters_literal
from hazecast.operators.quantiles import exact_quantiles
from hazecast.schemas import MODEL_POLLUTANTS, NUMERIC_FEATURES
from hazecast.sources import files

_RAW_INPUTS = {
    **{name: f"double(`{name}`)" for name in NUMERIC_FEATURES},
    **{
        f"season_{name.lower().replace('-', '_')}": f"double(season = '{name}')"
        for name in sorted(SEASONS)
    },
}
INPUTS = tuple(_RAW_INPUTS)


class Scaling(NamedTuple):
    """Parameters for scaling one input as ``(value - centre) * gain``, with nulls imputed as ``fill``."""

    fill: float = 0.0
    centre: float = 0.0
    gain: float = 0.0


def _fit_scaling(stats: Row) -> Scaling:
    """Derive the post-imputation scaling from pre-imputation statistics, avoiding another pass over the data."""
    if not stats.varies:
        return Scaling(stats.least, stats.least, 1.0)
    fill = stats.mean if stats.median is None else stats.median
    non_null_fraction = stats.n_values / stats.n_rows
    offset = stats.mean - fill
    variance = (
        non_null_fraction * stats.variance
        + non_null_fraction * (1 - non_null_fraction) * offset**2
    )
    return Scaling(fill, fill + non_null_fraction * offset, 1 / math.sqrt(variance))


@dataclass(frozen=True)
class Preparation:
    """Per-fold imputation and scaling parameters for the 25 :data:`INPUTS`.

    Missing pollutants are imputed with their exact training median; no other feature can be null.
    Numeric features are then standardised using the mean and population standard deviation, and the
    season is one-hot encoded without scaling. A season absent from training, or a feature that was
    entirely null in training, is always encoded as 0.
    """

    scalings: Mapping[int, Sequence[Scaling]]

    @classmethod
    def fit(cls, df: DataFrame, folds: Sequence[int]) -> Preparation:
        """Fit all folds at once from training feature rows with a ``fold`` column."""
        keys = ["fold", "input"]
        values = df.selectExpr(
            "fold",
            f"posexplode(array({', '.join(_RAW_INPUTS.values())})) AS (input, x)",
        )
        moments = values.groupBy(*keys).agg(
            count("*").alias("n_rows"),
            count("x").alias("n_values"),
            F.min("x").alias("least"),
            avg("x").alias("mean"),
            var_pop("x").alias("variance"),
            varies("x").alias("varies"),
        )
        pollutants = df.select(
            "fold", posexplode(array(*MODEL_POLLUTANTS)).alias("input", "x")
        )
        medians = exact_quantiles(pollutants, keys, "x", {"median": 0.5})
        scalings = {fold: [Scaling()] * len(INPUTS) for fold in folds}
        for stats in (
            moments.where("n_values > 0").join(medians, keys, "left").collect()
        ):
            is_season = stats.input >= len(NUMERIC_FEATURES)
            scaling = (
                Scaling(gain=float(stats.mean > 0))
                if is_season
                else _fit_scaling(stats)
            )
            scalings[stats.fold][stats.input] = scaling
        return cls(scalings)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``inputs``, an array of preprocessed features in :data:`INPUTS` order."""
        fields = (f"_p.col{index}" for index in itertools.count(1))
        # A negative value times a gain of 0 gives -0.0. Adding zero normalises it to 0.0.
        inputs_sql = ", ".join(
            f"(coalesce({raw}, {fill}) - {centre}) * {gain} + 0D"
            for raw, fill, centre, gain in zip(
                _RAW_INPUTS.values(), fields, fields, fields
            )
        )
        with_params = df.withColumn(
            "_p", fold_parameters_literal(self.scalings, "struct")
        )
        return with_params.withColumn("inputs", expr(f"array({inputs_sql})")).drop("_p")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters as JSON, keyed by fold and input name."""
        payload = {
            fold: {
                name: scaling._asdict()
                for name, scaling in zip(INPUTS, scalings, strict=True)
            }
            for fold, scalings in self.scalings.items()
        }
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        payload = files.read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"There is no saved preparation at {path}.")
        return cls(
            {
                int(fold): [Scaling(**by_name[name]) for name in INPUTS]
                for fold, by_name in payload.items()
            }
        )
