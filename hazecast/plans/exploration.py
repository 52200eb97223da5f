"""Jobs that profile the station archive: coverage, AQI distribution, seasonality and correlations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from hazecast.functions.text import city_id
from hazecast.operators import cleaning, profiling, scoring, statistics
from hazecast.operators.ordering import deterministic_sample
from hazecast.operators.reshape import union_with_label
from hazecast.schemas import LOCATION_KEY, POLLUTANTS, STATION_DAY_KEY
from hazecast.session import cached, run_in_parallel, resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.sinks import write_table
from hazecast.sources.tables import Tables

AQI_BINS = 60
COVERAGE_BINS = 50
SAMPLE_SIZE = 20_000
SAMPLE_SEED = 42


class Archive:
    """A snapshot of the station archive's files, with the AQI computed lazily when a report needs it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.min_days = settings.min_days
        self.days = self.tables.read("station_days")

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.with_aqi(self.days, self.tables.standard)

    @cached_property
    def labelled(self) -> DataFrame:
        return scoring.get_labelled_days(self.days, self.tables.standard)

    @contextmanager
    def scored_once(self) -> Iterator[None]:
        """Score the archive once and cache it for all reports run inside the ``with`` block."""
        with cached(self.scored):
            self.days, self.labelled = self.scored, self.scored.where(isnotnull("aqi"))
            self.scored.count()
            yield


def _coverage_histogram(archive: Archive) -> DataFrame:
    bins = statistics.histogram(
        profiling.days_per_city(archive.days), "n_days", COVERAGE_BINS
    )
    return bins.withColumnRenamed("n_rows", "n_cities")


def _city_extremes(archive: Archive) -> DataFrame:
    return profiling.city_extremes(
        profiling.city_means(archive.labelled, min_days=archive.min_days)
    )


def _sample_day_pairs(archive: Archive) -> DataFrame:
    return deterministic_sample(
        profiling.get_consecutive_day_pairs(archive.labelled),
        STATION_DAY_KEY,
        SAMPLE_SIZE,
        SAMPLE_SEED,
    )


REPORTS: dict[str, Callable[[Archive], DataFrame]] = {
    "city_coverage": lambda archive: profiling.city_coverage(archive.days),
    "coverage_thresholds": lambda archive: profiling.coverage_thresholds(
        profiling.days_per_city(archive.days)
    ),
    "coverage_histogram": _coverage_histogram,
    "column_missingness": lambda archive: statistics.summarize_missingness(
        archive.scored
    ),
    "aqi_summary": lambda archive: statistics.describe(archive.labelled, "aqi"),
    "aqi_histogram": lambda archive: statistics.histogram(
        archive.labelled, "aqi", AQI_BINS
    ),
    "category_distribution": lambda archive: profiling.category_distribution(
        archive.labelled, archive.tables.scale
    ),
    "aqi_by_period": lambda archive: profiling.aqi_by_period(archive.scored),
    "persistence_signal": lambda archive: profiling.persistence_signal(
        archive.labelled
    ),
    "sample_day_pairs": _sample_day_pairs,
    "city_aqi_stats": lambda archive: profiling.city_aqi_stats(
        archive.labelled, min_days=archive.min_days
    ),
    "city_extremes": _city_extremes,
    "stations_per_city": lambda archive: profiling.stations_per_city(
        archive.labelled, min_days=archive.min_days
    ),
    "pollutant_correlations": lambda archive: statistics.correlation_matrix(
        archive.labelled, [*POLLUTANTS, "aqi"]
    ),
    "aqi_drivers": lambda archive: profiling.aqi_drivers(archive.labelled),
}


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every report to ``<output>/<report>`` from the same archive snapshot and return their row counts."""
    folder = resolve_output_folder(spark, output, "exploration")
    archive = Archive(spark, data_dir, settings)

    def write_report(name: str) -> DataFrame:
        return write_table(REPORTS[name](archive), f"{folder}/{name}").agg(
            count("*").alias("n_rows")
        )

    with archive.scored_once():
        return union_with_label(
            "report",
            dict(
                zip(REPORTS, run_in_parallel(spark, write_report, REPORTS), strict=True)
            ),
        )


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and completeness of each city's history in the archive."""
    return REPORTS["city_coverage"](Archive(spark, data_dir))


def coverage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities that meet each candidate minimum-history threshold."""
    return REPORTS["coverage_thresholds"](Archive(spark, data_dir))


def coverage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cities by days of history, in 50 equal-width bins."""
    return REPORTS["coverage_histogram"](Archive(spark, data_dir))


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the scored archive by missing-value count."""
    return REPORTS["column_missingness"](Archive(spark, data_dir))


def aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-day AQI statistics: count, mean, standard deviation, range, exact quartiles and skewness."""
    return REPORTS["aqi_summary"](Archive(spark, data_dir))


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-days by AQI, in 60 equal-width bins."""
    return REPORTS["aqi_histogram"](Archive(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of station-days across the six categories, with the class imbalance ratio."""
    return REPORTS["category_distribution"](Archive(spark, data_dir))


def aqi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI by month of the year, season and year, to show seasonality and drift."""
    return REPORTS["aqi_by_period"](Archive(spark, data_dir))


def persistence_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a station's AQI today predicts its AQI tomorrow."""
    return REPORTS["persistence_signal"](Archive(spark, data_dir))


def sample_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20,000 consecutive-day AQI pairs for a scatter plot."""
    return REPORTS["sample_day_pairs"](Archive(spark, data_dir))


def city_aqi_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean and median AQI of each city with enough history."""
    return REPORTS["city_aqi_stats"](Archive(spark, data_dir, settings))


def city_extremes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the bottom ten and top ten cities by mean AQI, among those with enough history."""
    return REPORTS["city_extremes"](Archive(spark, data_dir, settings))


def stations_per_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stations in each city with enough history, and the cities with multiple stations."""
    return REPORTS["stations_per_city"](Archive(spark, data_dir, settings))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the twelve pollutants and the AQI."""
    return REPORTS["pollutant_correlations"](Archive(spark, data_dir))


def aqi_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pollutants by their correlation with the AQI."""
    return REPORTS["aqi_drivers"](Archive(spark, data_dir))


def established_station_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the input to the city comparisons: station-days with an AQI in cities with enough history."""
    eligible_days = profiling.filter_by_min_history(
        Archive(spark, data_dir).labelled, min_days=settings.min_days
    )
    return eligible_days.select(*LOCATION_KEY, *STATION_DAY_KEY, "aqi", "aqi_bucket")


def consecutive_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all consecutive-day AQI pairs for each station."""
    return profiling.get_consecutive_day_pairs(Archive(spark, data_dir).labelled)


def top_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the cities with the most and fewest days of history, the most stations and the most missing days."""
    archive = Archive(spark, data_dir, settings)
    city_col = col("city")
    coverage = profiling.days_per_city(archive.days)
    gaps = cleaning.city_gaps(archive.days, archive.tables.standard, settings.cleaning)
    rankings = {
        "most_days": profiling.top_places(coverage, city_col, "n_days", 10),
        "fewest_days": profiling.top_places(
            coverage, city_col, "n_days", 10, largest=False
        ),
        "most_stations": profiling.top_places(
            REPORTS["stations_per_city"](archive), city_col, "n_stations", 10
        ),
        "most_missing_days": profiling.top_places(gaps, city_id(), "missing_days", 5),
    }
    return union_with_label("list_name", rankings)
