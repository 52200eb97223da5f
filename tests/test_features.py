import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hazecast import schemas
from hazecast.operators import features, history, splits
from tests.helpers import (
    SCALE,
    assert_same_rows,
    collect_as_dict,
    collect_column,
    day,
    create_dataframe,
)
from tests.networks import city_day, generate_city_days


def series(spark, aqi_by_day):
    return create_dataframe(
        spark,
        [city_day("Ash", day(i), aqi) for i, aqi in aqi_by_day.items()],
        schemas.CITY_DAYS,
    )


def make_increasing_series(n_days):
    return {i: 10 * (i + 1) for i in range(n_days)}


def test_nine_consecutive_days_produce_one_feature_row(spark):
    (row,) = features.feature_rows(
        series(spark, make_increasing_series(9)), SCALE
    ).collect()
    assert [row[name] for name in schemas.HISTORY_FEATURES] == pytest.approx(
        [70, 60, 50, 10, 70, 10, 50, 21.602469]
    )
    assert (row.date, row.target_aqi, row.target_bucket) == (day(7), 90, "Satisfactory")
    assert (
        row.month,
        row.day_of_year,
        row.day_of_week,
        row.is_weekend,
        row.season,
    ) == (1, 8, 2, 0, "Winter")


def test_forecastable_rows_include_latest_day_without_target(spark):
    assert collect_column(
        features.forecastable_rows(series(spark, make_increasing_series(9)), SCALE),
        "target_aqi",
    ) == [90, None]


@pytest.mark.parametrize(
    "fault", [None, {"aqi": math.nan}, {"aqi_bucket": "good"}, {"aqi_bucket": None}]
)
def test_one_missing_or_unlabelled_day_drops_nine_feature_rows(spark, fault):
    rows = [city_day("Ash", day(i), 40) for i in range(30)]
    rows[15:16] = [] if fault is None else [rows[15] | fault]
    feature_dates = collect_column(
        features.feature_rows(create_dataframe(spark, rows, schemas.CITY_DAYS), SCALE),
        "date",
    )
    assert feature_dates == [day(i) for i in range(7, 29) if not 14 <= i <= 22]


def test_lags_use_date_offsets_across_missing_days(spark):
    latest_row = (
        features.with_features(series(spark, {0: 10, 5: 20, 7: 30}), SCALE)
        .orderBy(desc("date"))
        .first()
    )
    assert (
        latest_row.aqi_lag_1,
        latest_row.aqi_lag_2,
        latest_row.aqi_lag_7,
        latest_row.aqi_roll_mean_3,
    ) == (None, 20, 10, None)


def test_lags_and_windows_are_configurable(spark):
    features_df = features.with_features(
        series(spark, make_increasing_series(15)), SCALE, lags=[14], windows=[2]
    )
    latest_row = features_df.orderBy(desc("date")).first()
    assert (latest_row.aqi_lag_14, latest_row.aqi_roll_mean_2) == (10, 145)


def test_rolling_std_of_constant_series_is_exactly_zero(spark):
    (row,) = features.feature_rows(
        series(spark, dict.fromkeys(range(9), 0.1 + 0.2)), SCALE
    ).collect()
    assert (row.aqi_roll_std_3, row.aqi_roll_std_7, row.aqi_roll_mean_7) == (
        0,
        0,
        0.1 + 0.2,
    )


def test_features_have_no_leakage_from_future_dates_or_other_cities(spark):
    cutoff_date = dt.date(2022, 1, 15)
    rows = generate_city_days()
    modified_rows = [
        (
            row
            if row["city"] == "Ash" and row["date"] <= cutoff_date
            else row | {"aqi": 499, "aqi_bucket": "Severe", "pm25": 1}
        )
        for row in rows
    ]
    before_df, after_df = (
        features.forecastable_rows(
            create_dataframe(spark, input_rows, schemas.CITY_DAYS), SCALE
        )
        .where((col("city") == "Ash") & (col("date") <= cutoff_date))
        .drop(*schemas.TARGETS)
        for input_rows in (rows, modified_rows)
    )
    assert not before_df.isEmpty()
    assert_same_rows(after_df, before_df, tolerance=0)


def test_row_position_audit_detects_misalignment_from_missing_date(spark):
    city_days_df = series(
        spark, {i: aqi for i, aqi in make_increasing_series(10).items() if i != 5}
    )
    assert collect_as_dict(features.audit_row_positions(city_days_df)) == {
        "Ash, North": (6, 1, 1, 2)
    }


def test_feature_table_audit_detects_stale_features(spark):
    features_df = features.feature_rows(
        series(spark, make_increasing_series(15)), SCALE
    )
    assert collect_as_dict(
        features.audit_feature_table(
            features_df, series(spark, make_increasing_series(15))
        )
    ) == {"Ash, North": (7, 0, 0, 0)}
    modified_df = series(spark, make_increasing_series(15) | {9: 5})
    assert collect_as_dict(features.audit_feature_table(features_df, modified_df)) == {
        "Ash, North": (7, 1, 1, 3)
    }


def test_expanding_window_folds_split_by_row_count(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        {"city_id": city, "date": day(i)}
        for i in range(5)
        for city in ("b", "É", "a", "Z")
    ]
    folds_df = splits.summarize_folds(
        splits.assign_expanding_blocks(
            create_dataframe(spark, rows, "city_id string, date date")
        )
    )
    assert collect_as_dict(
        folds_df.select(
            "n_train", "n_valid", "train_last", "valid_first", "valid_first_city"
        )
    ) == {
        5: (3, day(1), day(1), "a"),
        8: (3, day(1), day(2), "Z"),
        11: (3, day(2), day(2), "É"),
        14: (3, day(3), day(3), "b"),
        17: (3, day(4), day(4), "a"),
    }


@pytest.mark.parametrize("n_rows", [0, 5])
def test_too_few_rows_produce_no_folds(spark, n_rows):
    df = create_dataframe(
        spark,
        [{"city_id": "a", "date": day(i)} for i in range(n_rows)],
        "city_id string, date date",
    )
    assert splits.summarize_folds(splits.assign_expanding_blocks(df)).isEmpty()


def test_recent_history_covers_up_to_thirty_days_per_matched_request(spark):
    requests = [(1, "Ash, North", day(45))] * 2 + [
        (2, "Ash, North", day(45)),
        (3, "Ash, North", day(8)),
        (4, "Ash, North", day(6)),
        (5, "ash, North", day(45)),
        (6, None, None),
    ]
    requests_df = spark.createDataFrame(
        requests, "request_id long, city_id string, base_date date"
    )
    history_df = history.get_recent_history(
        features.feature_rows(series(spark, make_increasing_series(50)), SCALE),
        requests_df,
    )
    coverage_df = history_df.groupBy("request_id").agg(count("*"), F.min("date"))
    assert collect_as_dict(coverage_df) == {
        1: (30, day(16)),
        2: (30, day(16)),
        3: (2, day(7)),
    }
