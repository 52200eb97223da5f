"""Test reports on a synthetic monitoring network simple enough to calculate the expected values by hand.

PM2.5 values of 30, 60 and 120 map to AQI values of 50, 100 and 300. Ash has two stations, with PM2.5 of 30 and 60,
covering all of 2020 and 2021. Elm has one station with PM2.5 of 120, which is missing five days in April 2020 and
extends five days into 2022. Oak has two days of data, one with a null AQI. Ash's city-level AQI series starts at 10,
increases by 10 per day, and reaches the holdout date on its thirteenth day.
"""

import datetime as dt
from functools import partial

import numpy as np
import pytest

from hazecast.operators import metrics
from hazecast.plans import features, holdout
from hazecast.schemas import MODEL_POLLUTANTS
from hazecast.settings import Settings
from tests.helpers import (
    SCALE,
    collect_as_dict,
    collect_column,
    day,
    hour,
    write_tables,
)
from tests.networks import city_day, station_day

# Day offsets start on a Sunday, twelve days before the holdout date.
spring_day = partial(day, start=dt.date(2022, 3, 20))

PM25_CORRELATION = np.corrcoef(
    np.repeat([[30, 60, 120], [50, 100, 300]], [732, 731, 731], axis=1)
)[0, 1]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    station_days = [
        station_day(f"A{n}", day(i), city="Ash", pm25=30 * n)
        for n in (1, 2)
        for i in range(731)
    ]
    station_days += [
        station_day("E", day(i), city="Elm", pm25=120)
        for i in range(736)
        if not 100 <= i < 105
    ]
    station_days += [
        station_day("O", day(0), city="Oak", pm25=30),
        station_day("O", day(3), city="Oak", pm25=None),
    ]
    ash_city_days = [city_day("Ash", spring_day(i), 10 * (i + 1)) for i in range(16)]
    readings = [("Ash", 0, 30), ("Ash", 1, 90), ("Ash", 24, 120), ("Elm", 0, 30)]
    predictions_by_run = {0: ["Good", "Severe", "Good", "Good"], 1: ["Severe"] * 4}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        station_days=station_days,
        city_days=[
            *ash_city_days,
            city_day("Elm", spring_day(0), 40, **dict.fromkeys(MODEL_POLLUTANTS, 1)),
        ],
        hourly_readings=[
            station_day(
                city,
                None,
                city=city,
                reading_id=offset,
                datetime=hour(offset),
                pm25=pm25,
            )
            for city, offset, pm25 in readings
        ],
        forecast_requests=[
            {"request_id": i, "city_id": "Ash, North", "base_date": spring_day(i)}
            for i in (6, 7, 7, 15)
        ],
        model_runs=[
            {
                "run_id": run_id,
                "task": "category",
                "model": "tree",
                "balanced": bool(run_id),
                "setting": "default",
            }
            for run_id in predictions_by_run
        ],
        prediction_log=[
            {
                "run_id": run_id,
                "fold": 1,
                "date": day(i),
                "actual_bucket": actual,
                "predicted_bucket": predictions_by_run[run_id][i],
            }
            for run_id in predictions_by_run
            for i, actual in enumerate(["Severe", "Severe", "Good", "Good"])
        ],
    )


def test_jobs_write_expected_auxiliary_tables(spark, folder, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    for job in (
        features.holdout_split,
        features.drop_attribution,
        holdout.persistence_baseline,
    ):
        job(spark, folder, str(tmp_path))
    features.time_series_folds(spark, folder, str(tmp_path), Settings(n_folds=2))
    assert collect_column(read_output("train"), "target_aqi") == [
        90,
        100,
        110,
        120,
        130,
    ]
    assert collect_column(read_output("test"), "target_aqi") == [140, 150, 160]
    assert collect_column(read_output("fold_of_row"), "block") == [0, 0, 0, 1, 2]
    missing_counts = collect_as_dict(
        read_output("feature_missingness").select("column_name", "n_missing")
    )
    assert [
        missing_counts[name]
        for name in ("pm25", "aqi_lag_7", "aqi_roll_mean_3", "target_aqi")
    ] == [16, 8, 3, 2]
    assert collect_column(
        read_output("confusion_matrix"), "as_moderate", "severity"
    ) == [0, 0, 3, 0, 0, 0]
    report = collect_as_dict(read_output("class_report"))
    assert (report["Moderate"], report["macro avg"]) == (
        (1, 1, 1, 3),
        (1 / 6, 1 / 6, 1 / 6, 3),
    )


def test_classification_metrics_match_known_scores_for_real_confusion_matrix(spark):
    # Holdout results of a class-balanced logistic regression on India's network (rows actual, columns predicted, Good to Severe).
    matrix = [
        [6780, 865, 46, 6, 2, 14],
        [4126, 10200, 1758, 165, 21, 18],
        [214, 3088, 9426, 2568, 309, 120],
        [10, 64, 714, 2122, 744, 199],
        [10, 25, 79, 691, 1544, 453],
        [5, 5, 5, 29, 40, 129],
    ]
    cells = [
        (SCALE.names[actual], SCALE.names[predicted], int(n))
        for (actual, predicted), n in np.ndenumerate(matrix)
    ]
    predictions_df = spark.createDataFrame(
        cells, "a string, p string, n int"
    ).selectExpr("*", "explode(sequence(1, n))")
    scores = metrics.classification_metrics(predictions_df, [], "a", "p", SCALE).first()
    assert [round(scores[name], 3) for name in metrics.CLASSIFICATION_METRICS] == [
        0.654,
        0.551,
        0.606,
    ]
    assert (scores.severe_days, scores.caught, scores.called_safe) == (213, 129, 15)
    assert [
        list(row[2:])
        for row in metrics.confusion_matrix(
            predictions_df, [], "a", "p", SCALE
        ).collect()
    ] == matrix
