"""Test the number of data passes needed for a regularization search on synthetic data."""

import numpy as np

from hazecast.models import margins, roster
from hazecast.models.margins import Logistic
from hazecast.models.training import TrainingSet
from hazecast.session import run_in_parallel
from tests.test_models import points


def test_warm_start_from_related_fits_reaches_same_minima_in_fewer_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(14)
    folds = [1] * 1000 + [2] * 2000
    features = rng.normal(size=(len(folds), 2))
    severities = (
        (2 + 2 * features[:, 0] + rng.normal(size=len(folds)) / 2)
        .clip(0, 3)
        .astype(int)
        .tolist()
    )
    original_evaluate, passes = Logistic._evaluate, []

    def record_and_evaluate(estimator, aggregate, trials, classes):
        passes.extend(trials)
        return original_evaluate(estimator, aggregate, trials, classes)

    def run_grid_search():
        passes.clear()
        training_set = points(spark, 100 * features, severities, severities, folds)
        training_set.rows = training_set.rows.coalesce(1)
        models = run_in_parallel(
            spark,
            lambda c: Logistic(balanced=True, c=c).fit(training_set),
            roster.LOGISTIC_CS,
        )
        return [
            model.coefficients[fold][:, :2] for model in models for fold in (1, 2)
        ], len(passes)

    monkeypatch.setattr(Logistic, "_evaluate", record_and_evaluate)
    expected, cold_passes = run_grid_search()
    monkeypatch.setattr(margins, "_COLD_START_ROWS", 0)
    actual, warm_passes = run_grid_search()
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    assert warm_passes < 0.6 * cold_passes


def test_warm_start_on_single_large_fold_reaches_same_minimum_in_fewer_full_passes(
    spark, monkeypatch
):
    features_expr = "array(randn(1), randn(2)) || array_repeat(0D, 23) AS inputs"
    df = spark.range(40_000).selectExpr(
        "1 AS fold", "string(id) AS city_id", "date'2020-01-01' AS date", features_expr
    )
    df = df.selectExpr(
        "*",
        "int(greatest(0, least(3, 1 + inputs[0] + randn(3) / 4))) AS target_severity",
    )
    class_counts = np.bincount(df.toArrow()["target_severity"], minlength=6)
    original_evaluate, passes = Logistic._evaluate, []

    def record_and_evaluate(estimator, aggregate, trials, classes):
        passes.append(aggregate)
        return original_evaluate(estimator, aggregate, trials, classes)

    def fit_and_count_passes():
        model = Logistic(balanced=True).fit(TrainingSet(df, {1: class_counts}))
        assert (
            passes[-1](lambda fold, features, *_: np.array([len(features)], float))[1]
            == 40_000
        )
        return model.coefficients[1][:, :2], passes.count(passes[-1])

    monkeypatch.setattr(Logistic, "_evaluate", record_and_evaluate)
    expected, cold_passes = fit_and_count_passes()
    monkeypatch.setattr(margins, "_COLD_START_ROWS", 0)
    monkeypatch.setattr(margins, "_SCOUT_ROWS", 2000)
    actual, warm_passes = fit_and_count_passes()
    np.testing.assert_allclose(actual, expected, atol=1e-3)
    assert warm_passes < 0.5 * cold_passes
