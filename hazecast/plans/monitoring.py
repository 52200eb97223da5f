"""Data quality and profiling jobs. Each check counts violations and, if ``strict`` is set, raises on any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hazecast.functions.aqi import has_aqi
from hazecast.functions.numbers import finite_or_null
from hazecast.operators import features, quality, scoring
from hazecast.operators.profiling import table_summary
from hazecast.operators.quantiles import QUARTILES, approximate_quantiles
from hazecast.operators.reshape import union_with_label
from hazecast.plans.features import read_features, read_split, write_split
from hazecast.schemas import LOCATION_KEY, POLLUTANTS, SCORED_STATION_DAYS
from hazecast.session import materialize, resolve_output_folder
from hazecast.settings import DEFAULTS, Settings
from hazecast.sources.tables import Tables, read_table


def _validate_report(report: DataFrame, dataset_name: str, strict: bool) -> DataFrame:
    if strict:
        report = materialize(report)
        quality.raise_on_violations(report, dataset_name)
    return report


def _validate_audit(audit: DataFrame, dataset_name: str, strict: bool) -> DataFrame:
    if strict:
        audit = materialize(audit)
        totals = audit.agg(
            *(F.sum(column).alias(column) for column in features.AUDIT_COUNTS)
        )
        quality.raise_on_violations(
            totals.unpivot([], totals.columns, "check_name", "violations"), dataset_name
        )
    return audit


def check_hourly(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check the raw hourly feed against the constraints required for daily aggregation."""
    return _validate_report(
        quality.check_hourly(Tables(spark, data_dir).read("hourly_readings")),
        "hourly feed",
        strict,
    )


def check_station_days(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the station archive and the revisions table separately against the station-day constraints."""
    tables = Tables(spark, data_dir)
    table_names = ("station_days", "station_day_revisions")
    report = union_with_label(
        "table_name",
        {name: quality.check_station_days(tables.read(name)) for name in table_names},
    )
    return _validate_report(report, "station-days", strict)


def check_scored_days(
    spark: SparkSession,
    data_dir: str,
    scored_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that every AQI in a stored table of scored station-days is in range and has a category.

    If ``scored_path`` is omitted, the archive is scored first, so only the AQI standard is tested.
    """
    if scored_path:
        scored = read_table(spark, scored_path, SCORED_STATION_DAYS)
    else:
        tables = Tables(spark, data_dir)
        scored = scoring.with_aqi(tables.read("station_days"), tables.standard)
    return _validate_report(
        quality.check_scored_days(scored), "scored station-days", strict
    )


def check_city_days(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the city series against the constraints required for feature engineering."""
    tables = Tables(spark, data_dir, settings)
    report = quality.check_city_days(
        tables.read("city_days"), tables.scale, settings.min_days
    )
    return _validate_report(report, "city-days", strict)


def check_features(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check a stored feature table, or by default a newly computed one, against the model input constraints."""
    return _validate_report(
        quality.check_features(read_features(Tables(spark, data_dir, settings))),
        "features",
        strict,
    )


def check_split(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that stored train and test rows respect the hold-out cutoff and have same-day labels and a known target.

    Reads ``<split_dir>/train`` and ``<split_dir>/test``, taking each row's split from its source table.
    If ``split_dir`` is omitted, the features are split and written first.
    """
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, split_dir, "holdout")
    if not split_dir:
        write_split(tables, folder)
    report = quality.check_split(
        read_split(tables, folder), settings.cutoff, tables.scale
    )
    return _validate_report(report, "hold-out split", strict)


def leakage_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check, per city, that targets, lags and rolling means based on row offsets align with the expected dates."""
    return _validate_audit(
        features.audit_row_positions(Tables(spark, data_dir).read("city_days")),
        "row positions",
        strict,
    )


def feature_audit(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute a feature table's targets, lags and rolling means from the city series and count mismatches."""
    tables = Tables(spark, data_dir, settings)
    audit = features.audit_feature_table(
        read_features(tables), tables.read("city_days")
    )
    return _validate_audit(audit, "features", strict)


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, entity count, date range and labelled row count for each pipeline stage."""
    tables = Tables(spark, data_dir)
    city_days = tables.read("city_days")
    date = col("date")
    aqi_is_finite = isnotnull(finite_or_null("aqi"))
    summaries = {
        "hourly": table_summary(
            tables.read("hourly_readings"), "station", col("datetime").cast("date")
        ),
        "station_day": table_summary(
            tables.read("station_days"), "station", date, has_aqi(tables.standard)
        ),
        "city_day": table_summary(city_days, "city_id", date, aqi_is_finite),
        "features": table_summary(
            features.feature_rows(city_days, tables.scale),
            "city_id",
            date,
            aqi_is_finite,
        ),
    }
    return union_with_label("stage", summaries)


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw hourly values for each city and pollutant."""
    readings = (
        Tables(spark, data_dir)
        .read("hourly_readings")
        .where(~quality.any_null(LOCATION_KEY))
    )
    return approximate_quantiles(
        readings, LOCATION_KEY, POLLUTANTS, QUARTILES
    ).withColumnRenamed("column_name", "pollutant")
