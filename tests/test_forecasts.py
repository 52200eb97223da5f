"""Test model saving, loading and serving, and the end-to-end pipeline job."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from hazecast.models import serving
from hazecast.operators import cleaning
from hazecast.operators.features import forecastable_rows
from hazecast.plans import features, forecasts, holdout, streams
from tests import brute_force
from tests.helpers import (
    SCALE,
    day,
    write_tables,
)
from tests.networks import generate_requests, station_day

pytestmark = pytest.mark.usefixtures("small_ensembles")

ADVISORIES = dict(zip(SCALE.names, SCALE.advisories, strict=True))


@pytest.fixture(scope="module")
def rows(cities_dir):
    return brute_force.load_features(cities_dir)


@pytest.fixture(scope="module")
def fitted(spark, cities_dir, tmp_path_factory, small_ensembles):
    """Fit and save the champion models; return their directory and predictions keyed by city and date."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    scored_rows = forecasts.fit_champions(spark, cities_dir, model_dir).collect()
    return model_dir, {(row.city_id, row.date): row for row in scored_rows}


def get_expected_responses(predictions):
    responses = set()
    for request in generate_requests():
        key = request["city_id"], request["base_date"]
        response = ("no_data", None, None, None, None)
        if prediction := predictions.get(key):
            category = prediction.boosted_category
            response = (
                "ok",
                day(1, prediction.date),
                round(prediction.ridge_aqi, 1),
                category,
                ADVISORIES[category],
            )
        responses.add((request["request_id"], *key, *response))
    assert {response[3] for response in responses} == {"ok", "no_data"}
    return responses


def test_champion_models_are_fitted_on_all_rows(fitted, rows):
    _, predictions = fitted
    scored_rows = [
        predictions[key] for key in zip(rows.city_id, rows.date, strict=True)
    ]
    np.testing.assert_allclose(
        [row.ridge_aqi for row in scored_rows], brute_force.ridge(rows, rows)
    )
    expected_categories = brute_force.fit_predict_linear_classifier(
        rows, rows, "log", balanced=True
    )
    assert (
        np.mean([row.logistic_category for row in scored_rows] == expected_categories)
        >= 0.99
    )
    f1 = brute_force.weighted_f1(
        rows.target_bucket, [row.boosted_category for row in scored_rows]
    )
    assert f1 >= 0.9 * brute_force.weighted_f1(rows.target_bucket, rows.aqi_bucket)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.serve_forecasts,
        forecasts.forecast_all_cities,
        forecasts.forecast_with_history,
        streams.stream_forecast_requests,
        streams.stream_city_forecasts,
    ],
)
def test_serving_fails_without_saved_models(spark, cities_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no complete model"):
        job(spark, cities_dir, str(tmp_path))


def write_small_network(data_dir, last_pm25):
    """Write an archive spanning 800 days and a synthetic station file that updates its last day and adds one."""
    rng = random.Random(8)
    archive = [
        station_day(
            "A", day(i), pm25=70 + 50 * math.sin(i / 9) + rng.random(), co=math.nan
        )
        for i in range(800)
    ]
    lines = ["From Date,PM2.5 (ug/m3),NO2 (ug/m3),SO2 (ug/m3)"]
    lines += [
        f"{day(799)} 05:00:00,60,1,1",
        f"{day(800)} 05:00:00,{last_pm25},1,1",
        "junk",
    ]
    return write_tables(
        data_dir,
        station_days=[
            *archive[:300],
            *archive[305:],
            station_day("B", day(0), city="Tiny"),
        ],
        station_registry=[
            {"entry_no": 1, "file_name": "A", "city": "Newtown", "state": "North"}
        ],
        station_lines=[
            {"file_name": "A.csv", "line_no": i, "line_text": line}
            for i, line in enumerate(lines)
        ],
    )
