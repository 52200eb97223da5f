"""Check that jobs train directly on their persisted feature table rather than a copy, using synthetic station data."""

import pytest

from hazecast.models.preparation import Preparation
from hazecast.plans import revisions
from hazecast.settings import Settings
from tests.helpers import day, write_tables

POLLUTANTS = ("pm25", "pm10", "no2", "nh3", "so2", "co", "o3")


class FitStarted(Exception):
    """Raised by the stubbed fit method, with the training DataFrame's input file paths as its args."""


def get_training_input_files(spark, job, folder, monkeypatch):
    def fit_stub(train_df, folds):
        raise FitStarted(*train_df.inputFiles())

    station = {
        "station": "A1",
        "city": "Ash",
        "state": "North",
        **{f"{pollutant}_n": 24 for pollutant in POLLUTANTS},
    }
    station_days = [
        station | dict.fromkeys(POLLUTANTS, 1.0 + offset) | {"date": day(offset)}
        for offset in range(20)
    ]
    monkeypatch.setattr(Preparation, "fit", fit_stub)
    with pytest.raises(FitStarted) as exc_info:
        job(
            spark,
            write_tables(folder, station_days=station_days),
            str(folder / "out"),
            settings=Settings(min_days=10),
        )
    return exc_info.value.args


def test_initial_refresh_trains_on_persisted_feature_table(
    spark, tmp_path, monkeypatch
):
    paths = get_training_input_files(
        spark, revisions.refresh_forecasts, tmp_path, monkeypatch
    )
    assert paths and all("/out/features/" in path for path in paths)
