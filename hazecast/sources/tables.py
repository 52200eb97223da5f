"""Readers for a monitoring network's input tables, using their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from hazecast import schemas
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources import files
from hazecast.standard import CPCB, AqiStandard, BreakpointBand, Category, CategoryScale

MAX_STANDARD_ROWS = 1_000

TABLE_SCHEMAS = {
    "station_registry": schemas.STATION_REGISTRY,
    "station_lines": schemas.STATION_LINES,
    "hourly_readings": schemas.HOURLY_FEED,
    "station_days": schemas.STATION_DAYS,
    "station_day_revisions": schemas.REVISIONS,
    "city_days": schemas.CITY_DAYS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
    "prediction_log": schemas.PREDICTION_LOG,
    "model_runs": schemas.MODEL_RUNS,
    "aqi_breakpoints": schemas.AQI_BREAKPOINTS,
    "aqi_categories": schemas.AQI_CATEGORIES,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table.

    Column names and types are validated first, since Spark reads a missing column as all nulls.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}.")
    schemas.require_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table or a landing directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


@dataclass
class Tables:
    """The input tables in :data:`TABLE_SCHEMAS`, each a file or directory at ``<folder>/<name>.parquet``.

    Only the tables that a job reads need to exist.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, self.path(name), TABLE_SCHEMAS[name], files_per_batch
        )

    def version(self, *names: str, paths: Sequence[str] = ()) -> str:
        """Return a fingerprint that changes when a file in the tables or ``paths`` is added, removed or rewritten."""
        existing_paths = [
            str(path)
            for path in (*map(self.path, names), *paths)
            if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return "0"
        files_df = self.spark.read.format("binaryFile").load(
            existing_paths, recursiveFileLookup=True
        )
        return (
            files_df.agg(
                F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
            ).first()[0]
            or "0"
        )

    @cached_property
    def scale(self) -> CategoryScale:
        """The category scale from ``aqi_categories``, or the CPCB scale if that table is missing."""
        if not self.has("aqi_categories"):
            return CPCB.scale
        rows = self._standard_rows("aqi_categories")
        return CategoryScale(
            tuple(Category(row.category, row.aqi_high, row.advisory) for row in rows)
        )

    @cached_property
    def standard(self) -> AqiStandard:
        """The AQI standard from :attr:`scale` and ``aqi_breakpoints``, using CPCB bands if that table is missing."""
        if not self.has("aqi_breakpoints"):
            return AqiStandard(CPCB.bands, self.scale)
        bands: dict[str, tuple[BreakpointBand, ...]] = {}
        for row in self._standard_rows("aqi_breakpoints"):
            band = BreakpointBand(
                row.conc_low, row.conc_high, row.index_low, row.index_high
            )
            bands[row.pollutant] = (*bands.get(row.pollutant, ()), band)
        return AqiStandard(bands, self.scale)

    def _standard_rows(self, name: str) -> list[Row]:
        rows = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self.path(name))
            .take(MAX_STANDARD_ROWS + 1)
        )
        if len(rows) > MAX_STANDARD_ROWS:
            raise ValueError(
                f"{name} has over {MAX_STANDARD_ROWS} rows, too many for an index standard."
            )
        return sorted(set(rows), key=lambda row: (row.severity, *row))
