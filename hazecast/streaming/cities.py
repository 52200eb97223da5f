"""City tables updated incrementally from the hourly feed: daily aggregates, latest AQI and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    sequence,
    to_json,
)

from hazecast import schemas
from hazecast.functions.aqi import advisory, category_to_severity
from hazecast.models import serving
from hazecast.models.champions import Champions
from hazecast.operators import features, series
from hazecast.operators.cleaning import CleaningRules, labelled_city_days
from hazecast.operators.ordering import first_per_key
from hazecast.operators.reshape import union_all
from hazecast.operators.skew import LookupTable, filter_by_keys
from hazecast.schemas import MODEL_POLLUTANTS, LOCATION_KEY, STATION_DAY_KEY
from hazecast.sources.partitioned import (
    MONTH,
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
)
from hazecast.standard import AqiStandard
from hazecast.streaming.readings import LiveStationDays

BOARD_BUCKETS = 8

_LOCATION_DAY_KEY = (*LOCATION_KEY, "date")
_HISTORY_DAYS = max(schemas.LAG_DAYS)


class LiveCityDays:
    """Maintains ``<folder>/city_days``: city-days with an AQI, aggregated from :class:`LiveStationDays`."""

    def __init__(self, spark: SparkSession, folder: str, standard: AqiStandard) -> None:
        self.standard = standard
        self.station_days = LiveStationDays(spark, folder, standard)
        by_month = partition_by_period("date", MONTH)
        self.table = PartitionedTable(
            spark,
            f"{folder}/city_days",
            schemas.POOLED_DAYS,
            _LOCATION_DAY_KEY,
            by_month,
        )
        self.changing = [*self.station_days.changing, self.table]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> LookupTable:
        """Apply a micro-batch and return the ``(city, state, date)`` keys that were recomputed."""
        station_keys = self.station_days.apply_batch(batch_df, batch_id)
        station_table = self.station_days.table
        # If a correction moves a station to another city, older versions identify its previous city, even on replay.
        versions_df = station_keys.join(
            station_table.versions(station_table.partitions_of(station_keys.rows)),
            STATION_DAY_KEY,
            "semi",
        )
        affected_keys = LookupTable(versions_df.select(*_LOCATION_DAY_KEY).distinct())
        self.table.replace(
            affected_keys,
            labelled_city_days(station_table.find(affected_keys), self.standard),
        )
        return affected_keys


class LiveCityBoard:
    """Maintains ``<folder>/city_board``: the latest :class:`LiveCityDays` row per city, with its advisory."""

    def __init__(self, spark: SparkSession, folder: str, standard: AqiStandard) -> None:
        self.scale = standard.scale
        self.days = LiveCityDays(spark, folder, standard)
        by_location = partition_by_hash(LOCATION_KEY, BOARD_BUCKETS)
        self.table = PartitionedTable(
            spark, f"{folder}/city_board", schemas.CITY_BOARD, LOCATION_KEY, by_location
        )
        self.changing = [*self.days.changing, self.table]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = self.days.apply_batch(batch_df, batch_id)
        city_keys = LookupTable(affected_keys.rows.select(*LOCATION_KEY).distinct())
        existing_df = self.table.find(city_keys)
        updated_df = self.days.table.find(affected_keys)
        candidate_dfs = [
            affected_keys.join(existing_df, _LOCATION_DAY_KEY, "anti"),
            updated_df,
        ]

        # In the rare case that a city's latest day no longer has an AQI, fall back to its full history.
        deleted_df = affected_keys.join(existing_df, _LOCATION_DAY_KEY, "semi").join(
            updated_df, list(_LOCATION_DAY_KEY), "anti"
        )
        if not (
            fallback_keys := LookupTable(deleted_df.select(*LOCATION_KEY))
        ).is_empty:
            candidate_dfs.append(
                self.days.table.where(
                    None, lambda df: filter_by_keys(df, fallback_keys)
                )
            )

        latest_df = first_per_key(union_all(candidate_dfs), LOCATION_KEY, desc("date"))
        advisory_col = advisory(
            category_to_severity("aqi_bucket", self.scale), self.scale
        )
        self.table.replace(city_keys, latest_df.withColumn("advisory", advisory_col))


def _expand_date_ranges(df: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Return each location's distinct dates in ``[date - days_before, date + days_after]`` for any date in ``df``.

    Each range is clipped to start after the previous one ends, so no deduplication is needed.
    """
    prev_date = lag("date").over(Window.partitionBy(*LOCATION_KEY).orderBy("date"))
    start = greatest(date_sub("date", days_before), date_add(prev_date, days_after + 1))
    end = date_add("date", days_after)
    ranges_df = df.select(*LOCATION_KEY, start.alias("first"), end.alias("last")).where(
        "first <= last"
    )
    return ranges_df.select(
        *LOCATION_KEY, explode(sequence("first", "last")).alias("date")
    )


class LiveCityForecasts:
    """Maintains ``<folder>/forecasts``: a forecast from each :class:`LiveCityDays` row with a week of history."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        standard: AqiStandard,
        champions: Champions,
        rules: CleaningRules,
    ) -> None:
        self.scale = standard.scale
        self.champions = champions
        self.rules = rules
        self.days = LiveCityDays(spark, folder, standard)
        self.table = PartitionedTable(
            spark,
            f"{folder}/forecasts",
            schemas.CITY_FORECASTS,
            [*LOCATION_KEY, "base_date"],
            partition_by_period("base_date", MONTH),
        )
        self.changing = [*self.days.changing, self.table]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.days.apply_batch(batch_df, batch_id).rows
        stale_keys = LookupTable(
            _expand_date_ranges(affected_df, 0, _HISTORY_DAYS).withColumnRenamed(
                "date", "base_date"
            )
        )
        days_df = self.days.table.find(
            LookupTable(_expand_date_ranges(affected_df, _HISTORY_DAYS, _HISTORY_DAYS))
        )
        self.table.replace(
            stale_keys,
            stale_keys.join(self._forecasts(days_df), stale_keys.rows.columns, "semi"),
        )

    def _forecasts(self, days_df: DataFrame) -> DataFrame:
        # Forecasts require a week without gaps, so forward-filling by row matches filling by day for the rows used.
        filtered_df = days_df.where(col("date") >= self.rules.first_date)
        filled_df = series.forward_fill(
            filtered_df, LOCATION_KEY, MODEL_POLLUTANTS, self.rules.fill_days
        )
        # Use a JSON array as the id because "<city>, <state>" can collide across locations.
        features_df = features.forecastable_rows(
            filled_df.withColumn("city_id", to_json(array(*LOCATION_KEY))), self.scale
        )
        return serving.forecast(
            features_df, self.champions, self.scale, identity=LOCATION_KEY
        )
