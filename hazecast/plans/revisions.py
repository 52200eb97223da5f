"""Jobs that apply station-day revisions incrementally, without a full rebuild.

Use the same ``output`` and ``settings`` for every revision batch: the first run creates the tables,
and later runs append only the changes. An interrupted run is safe to rerun. Pass ``compact``
periodically to merge the accumulated changes into the base tables and keep reads fast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, isnull, struct, when

from hazecast import schemas
from hazecast.functions.numbers import is_close
from hazecast.models import serving
from hazecast.models.champions import Champions
from hazecast.operators import cleaning, features, quality, revisions
from hazecast.operators.skew import LookupTable, filter_by_keys
from hazecast.schemas import NUMERIC_FEATURES, LOCATION_KEY, STATION_DAY_KEY
from hazecast.session import materialize, resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.partitioned import (
    YEAR,
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
)
from hazecast.sources.tables import Tables

CITY_BUCKETS = 32

_REVISION_KEY = ("revision_id", "revised_at")
_PLACE_DAY = [*LOCATION_KEY, "date"]
_PREDICTED = ("aqi", "category", "advisory")


def _validate_archive(days: DataFrame) -> None:
    quality.raise_on_violations(
        quality.check_scored_days(days), "revised archive", allow_empty=True
    )


def _validate_features(rows: DataFrame) -> None:
    quality.raise_on_violations(
        quality.check_features(rows), "features", allow_empty=True
    )


class RevisedArchive:
    """Maintain the scored archive in ``<folder>/station_days`` and rejected revisions in ``<folder>/rejected``."""

    def __init__(self, tables: Tables, folder: str) -> None:
        spark = tables.spark
        self.standard = tables.standard
        by_year = partition_by_period("date", YEAR)
        self.table = PartitionedTable(
            spark,
            f"{folder}/station_days",
            schemas.REVISED_STATION_DAYS,
            STATION_DAY_KEY,
            by_year,
            _validate_archive,
        )
        self.rejected = PartitionedTable(
            spark,
            f"{folder}/rejected",
            schemas.REJECTED_REVISIONS,
            _REVISION_KEY,
            partition_by_period("revised_at", YEAR),
        )
        self.changing = [self.table, self.rejected]
        self.table.create_once(
            lambda: revisions.to_archive_rows(
                tables.read("station_days"), self.standard
            )
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the ``batch`` rows that are newer than the archive's, with the archived location in ``stored``."""
        accepted = revisions.to_archive_rows(
            revisions.get_latest_valid_revisions(batch), self.standard
        )
        is_newer = "stored.revision_id IS NULL OR revision_id > stored.revision_id"
        return self.table.winners(
            accepted, [*LOCATION_KEY, "revision_id"], wins=is_newer
        )

    def merge(self, batch: DataFrame, changes: DataFrame) -> None:
        """Upsert a batch's :meth:`changes` into the archive and record its rejected rows."""
        rejected = revisions.get_rejected_revisions(batch)
        self.rejected.upsert(
            self.rejected.winners(rejected, ["revision_id"], wins="false")
        )
        self.table.upsert(changes)


class RevisedSeries:
    """Maintain the city series in ``<folder>/city_days`` from the :class:`RevisedArchive` in ``<folder>/archive``."""

    def __init__(self, tables: Tables, folder: str) -> None:
        self.rules = tables.settings.pin_cleaning(tables.spark, folder)
        self.standard = tables.standard
        self.archive = RevisedArchive(tables, f"{folder}/archive")
        by_location = partition_by_hash(LOCATION_KEY, CITY_BUCKETS)
        self.table = PartitionedTable(
            tables.spark,
            f"{folder}/city_days",
            schemas.CITY_DAYS,
            _PLACE_DAY,
            by_location,
            self._validate,
        )
        self.changing = [*self.archive.changing, self.table]
        self.table.create_once(lambda: self._series_of(self.archive.table.read()))

    def _series_of(self, station_days: DataFrame) -> DataFrame:
        return cleaning.city_series(station_days, self.standard, self.rules)

    def _validate(self, rows: DataFrame) -> None:
        cleaning.validate_city_series(rows, self.standard, self.rules, allow_empty=True)

    def refresh(
        self,
        batch: DataFrame,
        on_rebuild: Callable[[LookupTable, DataFrame], None] | None = None,
    ) -> None:
        """Rebuild the series of cities with added, removed or updated station-days.

        ``on_rebuild`` is called with the affected cities and their rebuilt series.
        """
        changes = self.archive.changes(batch)
        cities = LookupTable(
            changes.select(*LOCATION_KEY)
            .union(changes.select("stored.city", "stored.state"))
            .dropna()
            .distinct()
        )
        archived_days = filter_by_keys(self.archive.table.read(), cities)
        unrevised = LookupTable(changes.select(*STATION_DAY_KEY)).join(
            archived_days, STATION_DAY_KEY, "anti"
        )
        rebuilt = materialize(
            self._series_of(unrevised.unionByName(changes.drop("stored")))
        )
        # Merge the archive last so that a rerun after a failure finds the same cities to rebuild.
        self.table.replace(cities, rebuilt)
        if on_rebuild:
            on_rebuild(cities, rebuilt)
        self.archive.merge(batch, changes)


class RevisedForecasts:
    """Maintain ``<folder>/features`` and ``<folder>/forecasts`` from a :class:`RevisedSeries` using fixed models.

    ``<folder>/first_forecasts`` is an immutable snapshot of the forecasts before any revision. Its
    ``features`` column holds the input values used for each forecast.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        spark = tables.spark
        by_location = partition_by_hash(LOCATION_KEY, CITY_BUCKETS)
        self.scale = tables.scale
        self.series = RevisedSeries(tables, folder)
        self.features = PartitionedTable(
            spark,
            f"{folder}/features",
            schemas.FEATURES,
            _PLACE_DAY,
            by_location,
            _validate_features,
        )
        self.first = PartitionedTable(
            spark,
            f"{folder}/first_forecasts",
            schemas.FIRST_FORECASTS,
            _PLACE_DAY,
            by_location,
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/forecasts",
            schemas.DAILY_FORECASTS,
            _PLACE_DAY,
            by_location,
        )
        self.changing = [*self.series.changing, self.features, self.table]

        self.features.create_once(
            lambda: features.feature_rows(self.series.table.read(), self.scale)
        )
        if not Champions.are_saved(spark, f"{folder}/models"):
            Champions.fit(self.features.read(), self.scale, is_stored=True).save(
                spark, f"{folder}/models"
            )
        self._champions = Champions.load(spark, f"{folder}/models")
        self.first.create_once(lambda: self._forecast(self.features.read()))
        self.table.create_once(self.first.read)

    def refresh(self, batch: DataFrame) -> None:
        """Propagate a revision batch to the features and forecasts of the affected cities."""
        self.series.refresh(batch, self._follow)

    def comparison(self) -> DataFrame:
        """Return the original and current forecast for each city-day, with its change ``status``."""
        current_features = self.features.read().select(
            *_PLACE_DAY, struct(*NUMERIC_FEATURES).alias("features")
        )
        joined = _join_old_and_new(
            self.first.read(),
            self.table.read().join(current_features, _PLACE_DAY),
            "full",
        )
        status = when(isnull("old"), "added").when(isnull("new"), "withdrawn")
        return joined.select(
            coalesce("new.city_id", "old.city_id").alias("city_id"),
            col("date").alias("base_date"),
            date_add("date", 1).alias("forecast_date"),
            status.when(_is_unchanged(), "unchanged")
            .otherwise("revised")
            .alias("status"),
            *(col(f"old.{name}").alias(f"old_{name}") for name in ("aqi", "category")),
            *(f"new.{name}" for name in _PREDICTED),
        )

    def _follow(self, cities: LookupTable, city_days: DataFrame) -> None:
        self.features.replace(cities, features.feature_rows(city_days, self.scale))
        joined = _join_old_and_new(
            self.first.find(cities), self._forecast(self.features.find(cities)), "right"
        )
        selected_forecast = when(_is_unchanged(), col("old")).otherwise(col("new"))
        self.table.replace(
            cities,
            joined.select(*_PLACE_DAY, selected_forecast.alias("kept")).select(
                *_PLACE_DAY, "kept.*"
            ),
        )

    def _forecast(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("made_from", struct(*NUMERIC_FEATURES))
        forecasts = serving.forecast(
            rows,
            self._champions,
            self.scale,
            identity=["city_id", *LOCATION_KEY, "made_from"],
        )
        return forecasts.withColumnsRenamed(
            {"base_date": "date", "made_from": "features"}
        )


def _join_old_and_new(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    forecast_struct = struct("city_id", *_PREDICTED, "features")
    old = old.select(*_PLACE_DAY, forecast_struct.alias("old"))
    new = new.select(*_PLACE_DAY, forecast_struct.alias("new"))
    return old.join(new, _PLACE_DAY, how)


def _is_unchanged() -> Column:
    feature_matches = (
        is_close(col(f"new.features.{name}"), col(f"old.features.{name}"))
        for name in NUMERIC_FEATURES
    )
    return reduce(and_, feature_matches)


def _compact_if_requested(
    mutable_tables: list[PartitionedTable], compact: bool
) -> None:
    for table in mutable_tables if compact else ():
        table.compact()


def station_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revised station-months with the archive column by column and return the days that differ."""
    tables = Tables(spark, data_dir)
    return revisions.diff_revisions(
        tables.read("station_days"), tables.read("station_day_revisions")
    )


def upsert_station_days(
    spark: SparkSession, data_dir: str, output: str | None = None, compact: bool = False
) -> DataFrame:
    """Upsert station-day revisions into the stored, scored archive, writing only inserted or updated rows.

    The highest revision for each station and date is kept, regardless of the order in which batches are applied.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "archive")
    archive = RevisedArchive(tables, folder)
    batch = tables.read("station_day_revisions")
    archive.merge(batch, archive.changes(batch))
    _compact_if_requested(archive.changing, compact)
    return archive.table.read()


def refresh_city_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compact: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge station-day revisions and rebuild only the affected cities in ``<output>/city_days``."""
    tables = Tables(spark, data_dir, settings)
    series = RevisedSeries(tables, resolve_output_folder(spark, output, "city_series"))
    series.refresh(tables.read("station_day_revisions"))
    _compact_if_requested(series.changing, compact)
    refreshed = series.table.read()
    if refreshed.isEmpty():
        raise quality.DataQualityError("city-days: empty")
    return refreshed


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compact: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propagate station-day revisions to the stored features and forecasts, and report each forecast's status.

    The first run fits the models on the unrevised archive and saves them; revisions never change them.
    The status is 'added', 'withdrawn', 'revised' (a feature changed beyond the rounding tolerance) or
    'unchanged' (the original forecast is kept).
    """
    tables = Tables(spark, data_dir, settings)
    forecasts = RevisedForecasts(
        tables, resolve_output_folder(spark, output, "revised_forecasts")
    )
    forecasts.refresh(tables.read("station_day_revisions"))
    _compact_if_requested(forecasts.changing, compact)
    return forecasts.comparison()
