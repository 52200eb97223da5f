"""Reading and station-day tables updated incrementally from the hourly feed.

Each table is derived from the previous one. A micro-batch reads and writes only around the dates it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from hazecast import schemas
from hazecast.operators import quality
from hazecast.operators.reshape import union_all
from hazecast.operators.rollup import (
    EIGHT_HOURS,
    ROLLUP_KEY,
    first_readings,
    roll_up_days,
)
from hazecast.operators.scoring import with_aqi
from hazecast.operators.series import date_window
from hazecast.operators.skew import LookupTable
from hazecast.schemas import READING_KEY, STATION_DAY_KEY
from hazecast.session import materialize
from hazecast.sources.partitioned import (
    DAY,
    MONTH,
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
)
from hazecast.standard import AqiStandard
from hazecast.streaming.batches import AppendOnlyTable

STATION_BUCKETS = 4

_INITIAL_RADIUS_DAYS = 2
_RADIUS_GROWTH_FACTOR = 8


def _select_station_day_keys(readings_df: DataFrame) -> DataFrame:
    return readings_df.select(
        "station", col("datetime").cast("date").alias("date")
    ).dropna()


class LiveReadings:
    """Maintains ``<folder>/hourly``: readings deduplicated by station and timestamp.

    The lowest id is kept regardless of arrival order. Readings with a null timestamp go to ``<folder>/rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        by_day = partition_by_period("datetime", DAY)
        self.table = PartitionedTable(
            spark, f"{folder}/hourly", schemas.STORED_HOURLY, READING_KEY, by_day
        )
        self.rejected = AppendOnlyTable(
            spark, f"{folder}/rejected", schemas.HOURLY_FEED
        )
        self.changing = [self.table]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejected.append(batch_df.where(isnull("datetime")), batch_id)
        deduped_df = first_readings(batch_df.drop("received_at"), "reading_id")
        self.table.upsert(
            self.table.winners(
                deduped_df, ["reading_id"], wins="reading_id < stored.reading_id"
            )
        )

    def of_days(self, day_keys: LookupTable) -> DataFrame:
        """Return the readings for the given ``(station, date)`` keys, scanning only their date partitions."""

        def filter_by_day(df: DataFrame) -> DataFrame:
            return day_keys.join(
                df.withColumn("date", col("datetime").cast("date")),
                STATION_DAY_KEY,
                "semi",
            )

        return self.table.where(
            self.table.partitions_of(
                day_keys.rows.withColumnRenamed("date", "datetime")
            ),
            filter_by_day,
        )


def get_days_to_aggregate(
    counts_df: DataFrame, updated_df: DataFrame, reach: int
) -> DataFrame:
    """Return the station-days to read after the days in ``updated_df`` receive new readings.

    ``counts_df`` provides ``n_readings`` for the surrounding days. A day is flagged ``is_stale`` if it was updated
    or contains one of the ``reach`` readings after an updated day. The other days returned contain the ``reach``
    readings before a stale day, which its rolling means require. Gaps of any length are handled.
    """
    station_window = date_window(["station"])
    cumulative_window = station_window.rowsBetween(Window.unboundedPreceding, 0)
    # Every listed day has at least one reading, so ``reach`` readings span at most ``reach`` rows.
    lookback = station_window.rowsBetween(-reach, 0)
    lookahead = station_window.rowsBetween(0, reach)
    first_index = col("last") - col("n_readings") + 1
    last_index = col("last")
    return (
        counts_df.join(
            updated_df.withColumn("is_touched", lit(True)),
            list(STATION_DAY_KEY),
            "left",
        )
        .withColumn("last", F.sum("n_readings").over(cumulative_window))
        .withColumn(
            "is_stale",
            first_index - F.max(when(col("is_touched"), last_index)).over(lookback)
            <= reach,
        )
        .withColumn(
            "is_needed",
            F.min(when(col("is_stale"), first_index)).over(lookahead) - last_index
            <= reach,
        )
        .where("is_needed")
        .select(*STATION_DAY_KEY, col("is_stale").eqNullSafe(True).alias("is_stale"))
    )


class LiveStationDays:
    """Maintains ``<folder>/station_days``: daily rollups of :class:`LiveReadings` with AQI, recomputed on late data.

    ``<folder>/station_spans`` stores each station's first and last date to bound the search for readings.
    """

    def __init__(self, spark: SparkSession, folder: str, standard: AqiStandard) -> None:
        self.standard = standard
        self.readings = LiveReadings(spark, folder)
        by_station = partition_by_hash(["station"], STATION_BUCKETS)
        by_month = partition_by_period("date", MONTH)
        self.spans = PartitionedTable(
            spark,
            f"{folder}/station_spans",
            schemas.STATION_DATE_RANGES,
            ["station"],
            by_station,
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/station_days",
            schemas.SCORED_STATION_DAYS,
            ROLLUP_KEY,
            by_month,
            self._validate,
        )
        self.changing = [*self.readings.changing, self.spans, self.table]

    @staticmethod
    def _validate(days_df: DataFrame) -> None:
        quality.raise_on_violations(
            quality.check_scored_days(days_df, ROLLUP_KEY),
            "station-days",
            allow_empty=True,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> LookupTable:
        """Apply a micro-batch and return the ``(station, date)`` keys that were recomputed."""
        self.readings.apply_batch(batch_df, batch_id)
        batch_keys = LookupTable(_select_station_day_keys(batch_df).distinct())
        counts_df = self._counts_around(
            batch_keys.rows.join(self._widen_spans(batch_keys.rows), "station"),
            EIGHT_HOURS.reach,
        )
        required_keys = LookupTable(
            get_days_to_aggregate(counts_df, batch_keys.hinted, EIGHT_HOURS.reach)
        )
        stale_keys = LookupTable(required_keys.rows.where("is_stale").drop("is_stale"))
        days_df = stale_keys.join(
            roll_up_days(self.readings.of_days(required_keys)), STATION_DAY_KEY, "semi"
        )
        self.table.replace(stale_keys, with_aqi(days_df, self.standard))
        return stale_keys

    def _widen_spans(self, days_df: DataFrame) -> DataFrame:
        existing_df = self.spans.find(LookupTable(days_df.select("station").distinct()))
        date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
            "last_date"
        )
        ranges_df = materialize(
            existing_df.union(days_df.select("station", "date", "date"))
            .groupBy("station")
            .agg(*date_bounds)
        )
        self.spans.upsert(ranges_df)
        return ranges_df

    def _counts_around(self, days_df: DataFrame, reach: int) -> DataFrame:
        """Count readings per station-day around ``days_df``, searching until ``reach`` are found on each side.

        The search radius only needs to grow for days next to an outage.
        """
        radius, count_dfs = _INITIAL_RADIUS_DAYS, []
        while not count_dfs or not days_df.isEmpty():
            dates_expr = f"explode(sequence(greatest(first_date, date - {radius}), least(last_date, date + {radius})))"
            expanded_df = days_df.selectExpr(
                "station",
                "date AS centre",
                "first_date",
                "last_date",
                f"{dates_expr} AS date",
            )
            readings_df = _select_station_day_keys(
                self.readings.of_days(
                    LookupTable(expanded_df.select(*STATION_DAY_KEY).distinct())
                )
            )
            count_dfs.append(
                materialize(
                    readings_df.groupBy(*STATION_DAY_KEY).agg(
                        count("*").alias("n_readings")
                    )
                )
            )
            needs_more_readings = expr(f"""
                first_date < centre - {radius} AND nvl(sum(n_readings) FILTER (WHERE date < centre), 0) < {reach}
                OR last_date > centre + {radius} AND nvl(sum(n_readings) FILTER (WHERE date > centre), 0) < {reach}
            """)
            joined_df = expanded_df.join(count_dfs[-1], list(STATION_DAY_KEY), "left")
            coverage_df = joined_df.groupBy(
                "station", "centre", "first_date", "last_date"
            ).agg(needs_more_readings.alias("is_short"))
            days_df = materialize(
                coverage_df.where("is_short").withColumnRenamed("centre", "date")
            )
            radius = radius * _RADIUS_GROWTH_FACTOR
        return union_all(count_dfs).distinct()
