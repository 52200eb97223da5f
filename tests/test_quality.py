import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from hazecast import schemas
from hazecast.operators import features, quality, splits
from hazecast.operators.quality import DataQualityError
from hazecast.plans import monitoring
from hazecast.schemas import SchemaError
from tests.helpers import (
    SCALE,
    collect_as_dict,
    day,
    create_dataframe,
    hour,
    write_tables,
)
from tests.networks import city_day, station_day


def violations(report_df):
    return collect_as_dict(report_df.where("violations > 0"))


@pytest.fixture
def sound_features(spark):
    days_df = create_dataframe(
        spark, [city_day("Ash", day(i), 40 + i) for i in range(14)], schemas.CITY_DAYS
    )
    return [
        row.asDict()
        for row in features.feature_rows(days_df, SCALE).orderBy("date").collect()
    ]


def test_hourly_rows_with_null_datetime_are_not_duplicates(spark):
    rows = [{"station": "A", "datetime": hour(0), "city": "", "state": "North"}] * 3 + [
        {"station": "A"}
    ] * 2
    report_df = quality.check_hourly(create_dataframe(spark, rows, schemas.HOURLY))
    assert violations(report_df) == {
        "repeated_station_hour": 2,
        "no_datetime": 2,
        "no_city": 2,
        "no_state": 2,
    }


def test_empty_table_fails_only_the_empty_check(spark):
    assert violations(
        quality.check_city_days(
            create_dataframe(spark, [], schemas.CITY_DAYS), SCALE, 730
        )
    ) == {"empty": 1}


def test_detects_violations_in_scored_days(spark):
    rows = [
        station_day("A", day(0), aqi=501, aqi_bucket="Severe"),
        station_day("A", day(0), aqi=20, city=None),
    ]
    days_df = create_dataframe(spark, rows, schemas.SCORED_STATION_DAYS)
    expected = {
        "repeated_station_day": 1,
        "no_city": 1,
        "label_mismatch": 1,
        "aqi_out_of_range": 1,
    }
    assert violations(quality.check_scored_days(days_df)) == expected
    with pytest.raises(PySparkException, match="AQI out of range: 501"):
        quality.assert_aqi_in_range(days_df).collect()


def test_detects_violations_in_city_days(spark):
    rows = [
        *[city_day("Repeats", day(0), 10)] * 2,
        city_day("Skips", day(0), 600),
        city_day("Skips", day(2), 10, aqi_bucket=""),
        city_day("Skips", day(3), math.nan, aqi_bucket="Good"),
    ]
    report_df = quality.check_city_days(
        create_dataframe(spark, rows, schemas.CITY_DAYS), SCALE, min_days=2
    )
    assert collect_as_dict(report_df) == dict.fromkeys(
        collect_as_dict(report_df), 1
    ) | {"empty": 0}


def test_detects_violations_in_features(spark, sound_features):
    assert (
        violations(
            quality.check_features(
                create_dataframe(spark, sound_features, schemas.FEATURES)
            )
        )
        == {}
    )
    overrides = [
        {"aqi_lag_2": None},
        {"target_bucket": None},
        {"month": 13},
        {"season": None},
        {"date": day(7)},
        {},
    ]
    rows = [
        row | override for row, override in zip(sound_features, overrides, strict=True)
    ]
    expected = {
        "no_history": 1,
        "no_target": 1,
        "calendar_out_of_range": 2,
        "repeated_city_day": 1,
    }
    assert (
        violations(
            quality.check_features(create_dataframe(spark, rows, schemas.FEATURES))
        )
        == expected
    )


def test_detects_violations_in_split(spark, sound_features):
    rows = [
        sound_features[0] | {"aqi": None},
        sound_features[1] | {"target_bucket": "Fine"},
        *sound_features[2:],
    ]
    late_split_df = splits.with_split(
        create_dataframe(spark, rows, schemas.FEATURES), day(11)
    )
    report_df = quality.check_split(late_split_df, day(9), SCALE)
    assert violations(report_df) == {
        "crosses_cutoff": 2,
        "no_label_today": 1,
        "unknown_target": 1,
    }


@pytest.mark.parametrize(
    "job",
    [
        monitoring.check_hourly,
        monitoring.check_station_days,
        monitoring.check_city_days,
        monitoring.leakage_audit,
    ],
)
def test_strict_mode_raises_on_violation(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, city_days=[city_day("Ash", day(i), 10 * i) for i in (1, 2, 3, 5, 6)]
    )
    with pytest.raises(DataQualityError):
        job(spark, data_dir, strict=True)


def test_detects_training_row_crossing_cutoff_in_stored_split(
    spark, tmp_path, sound_features
):
    holdout_row = sound_features[0] | {"date": splits.HOLDOUT_START}
    for split_name, rows in {
        "train": [*sound_features, holdout_row],
        "test": [holdout_row],
    }.items():
        create_dataframe(spark, rows, schemas.FEATURES).write.parquet(
            str(tmp_path / split_name)
        )
    assert violations(monitoring.check_split(spark, str(tmp_path), str(tmp_path))) == {
        "crosses_cutoff": 1
    }
    with pytest.raises(DataQualityError, match="crosses_cutoff"):
        monitoring.check_split(spark, str(tmp_path), str(tmp_path), strict=True)


def test_detects_out_of_range_aqi_in_stored_table(spark, tmp_path):
    path = str(tmp_path / "scored")
    rows = [station_day("A", day(0), aqi=501, aqi_bucket="Severe")]
    create_dataframe(spark, rows, schemas.SCORED_STATION_DAYS).write.parquet(path)
    assert violations(monitoring.check_scored_days(spark, str(tmp_path), path)) == {
        "aqi_out_of_range": 1
    }
    with pytest.raises(DataQualityError, match="aqi_out_of_range"):
        monitoring.check_scored_days(spark, str(tmp_path), path, strict=True)


def test_strict_mode_returns_report_for_valid_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, city_days=[city_day("Ash", day(i), 10 * i) for i in range(12)]
    )
    assert violations(monitoring.check_features(spark, data_dir, strict=True)) == {}
    assert collect_as_dict(monitoring.leakage_audit(spark, data_dir, strict=True)) == {
        "Ash, North": (9, 0, 0, 0)
    }


def test_stored_table_with_schema_mismatch_is_rejected(spark, tmp_path):
    mismatched_df = (
        create_dataframe(spark, [{}], schemas.HOURLY_FEED)
        .drop("co")
        .withColumn("pm25", lit("12"))
    )
    mismatched_df.write.parquet(str(tmp_path / "hourly_readings.parquet"))
    with pytest.raises(
        SchemaError, match="pm25 is string, expected double; co is absent"
    ):
        monitoring.check_hourly(spark, str(tmp_path))
