"""Test cross-validation, tuning and backtests on synthetic cities against a NumPy reference using the same folds."""

import datetime as dt
from dataclasses import dataclass
from functools import partial

import numpy as np
import pytest

from hazecast.models import roster, selection
from hazecast.models.boosting import BoostedRegressor
from hazecast.models.linear import Ridge
from hazecast.plans import features, holdout
from hazecast.sources.tables import Tables
from tests import brute_force
from tests.brute_force import mae
from tests.helpers import (
    assert_same_rows,
    collect_as_dict,
    collect_column,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("small_ensembles")


@pytest.fixture(scope="module")
def rows(cities_dir):
    return brute_force.load_features(cities_dir)


def cv_mae(rows, predict):
    return np.mean(
        [
            mae(valid.target_aqi, predict(train, valid))
            for train, valid in brute_force.folds(rows)
        ]
    )


def cv_f1(rows, predict):
    folds = brute_force.folds(rows)
    return np.mean(
        [
            brute_force.weighted_f1(valid.target_bucket, predict(train, valid))
            for train, valid in folds
        ]
    )


def test_model_comparison_propagates_fit_errors(spark, cities_dir):
    @dataclass(frozen=True)
    class FailingLearner:
        def fit(self, training):
            raise ArithmeticError("no fit")

    with pytest.raises(ArithmeticError, match="no fit"):
        fold = holdout.build_holdout_fold(Tables(spark, cities_dir))
        selection.score_regressors(
            fold,
            selection.make_candidates({"ridge": Ridge(), "broken": FailingLearner()}),
        )


def test_random_draws_are_distinct_and_reproducible():
    draw = partial(
        selection.random_draws, BoostedRegressor(), roster.REGRESSOR_SPACE, 25
    )
    assert len({candidate.learner for candidate in draw()}) == 25
    assert draw() == draw() != draw(seed=1)


def test_holdout_scoreboard_compares_against_persistence_baseline(
    spark, cities_dir, rows
):
    train, test = brute_force.holdout(rows)
    baseline_mae = mae(test.target_aqi, test.aqi)
    ridge_mae = mae(test.target_aqi, brute_force.ridge(train, test))
    scores = collect_as_dict(
        holdout.regression_holdout(spark, cities_dir).select(
            "model", "n_rows", "vs_bar", "beats_bar"
        )
    )
    assert set(scores) == {"persistence", *roster.regressors()}
    assert scores["persistence"] == (len(test), 0, False)
    assert scores["ridge"] == (
        len(test),
        pytest.approx(baseline_mae - ridge_mae),
        ridge_mae < baseline_mae,
    )


def test_finalist_severe_day_counts_match_confusion_matrices(
    spark, cities_dir, rows, tmp_path
):
    _, test = brute_force.holdout(rows)
    scores = {
        row.model: row
        for row in holdout.classification_finalists(
            spark, cities_dir, str(tmp_path)
        ).collect()
    }
    confusion_df = spark.read.parquet(str(tmp_path / "confusion_matrix"))
    severe_df = confusion_df.where("actual = 'Severe'").drop("actual", "severity")
    baseline_f1 = brute_force.weighted_f1(test.target_bucket, test.aqi_bucket)
    assert scores["persistence"].weighted_f1 == pytest.approx(baseline_f1)
    assert (
        set(scores)
        == set(collect_as_dict(severe_df))
        == {"persistence", "logistic", "boosted_light"}
    )
    for model, counts in collect_as_dict(severe_df).items():
        assert sum(counts) == (test.target_bucket == "Severe").sum() > 0
        assert scores[model][-4:] == (
            sum(counts),
            counts[5],
            sum(counts[:5]),
            sum(counts[:3]),
        )


def test_forecast_skill_includes_unseen_cities(spark, cities_dir, rows):
    train, test = brute_force.holdout(rows)
    expected = []
    for city_id, city_rows in test.groupby("city_id"):
        errors = mae(city_rows.target_aqi, brute_force.ridge(train, city_rows)), mae(
            city_rows.target_aqi, city_rows.aqi
        )
        expected.append((city_id, len(city_rows), *errors, errors[0] < errors[1]))
    assert_same_rows(holdout.forecast_skill_by_city(spark, cities_dir), expected)
    assert collect_column(
        features.unseen_test_cities(spark, cities_dir), "city_id", "city_id"
    ) == ["New, North"]


def test_monthly_backtest_trains_on_expanding_window(spark, cities_dir, rows, tmp_path):
    expected = []
    for month, month_rows in rows.groupby(
        rows.date.map(lambda date: date.replace(day=1))
    ):
        if month >= brute_force.CUTOFF:
            train = rows[rows.date < month]
            residuals = (
                brute_force.ridge(train, month_rows) - month_rows.target_aqi.to_numpy()
            )
            errors = (
                np.abs(residuals).mean(),
                np.sqrt((residuals**2).mean()),
                mae(month_rows.target_aqi, month_rows.aqi),
            )
            expected.append((month, len(train), len(month_rows), *errors))
    assert_same_rows(holdout.monthly_retrain_backtest(spark, cities_dir), expected)
    assert holdout.monthly_retrain_backtest(spark, write_tables(tmp_path)).isEmpty()
