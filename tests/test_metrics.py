import math

import pytest

from hazecast.operators import metrics
from hazecast.plans import backtests
from tests.helpers import (
    SCALE,
    assert_same_rows,
    collect_as_dict,
    day,
    create_dataframe,
    write_tables,
)

LABEL_PREDICTION_PAIRS = [
    *[("Good", "Good")] * 3,
    ("Good", "Poor"),
    ("Severe", "Severe"),
    ("Severe", "Moderate"),
    ("Severe", "Poor"),
    ("Severe", "Good"),
    ("severe", "Good"),
    ("Good", None),
]


@pytest.fixture
def calls(spark):
    return create_dataframe(
        spark,
        [{"actual": a, "predicted": p} for a, p in LABEL_PREDICTION_PAIRS],
        "actual string, predicted string",
    )


def test_regression_metrics_skip_missing_values_and_return_null_r2_for_constant_target(
    spark,
):
    pairs = [
        ("a", 10, 13),
        ("a", 20, 16),
        ("a", math.nan, 1),
        ("a", 1, math.inf),
        ("c", None, 1),
    ]
    pairs += [("b", 0.1, 0.4)] * 9
    records = [
        {"key": key, "actual": actual, "predicted": predicted}
        for key, actual, predicted in pairs
    ]
    predictions_df = create_dataframe(
        spark, records, "key string, actual double, predicted double"
    ).repartition(4)
    assert_same_rows(
        metrics.regression_metrics(predictions_df, ["key"], "actual", "predicted"),
        [
            ("a", 2, 3.5, math.sqrt(12.5), 0.5, math.sqrt(12.5) - 3.5),
            ("b", 9, 0.3, 0.3, None, 0.0),
        ],
    )


def test_classification_metrics_match_hand_computed_values(calls):
    good_f1, severe_f1 = 6 / 8, 2 / 5
    expected = (
        8,
        0.5,
        (good_f1 + severe_f1) / 2,
        (good_f1 + severe_f1) / 4,
        0.25,
        4,
        1,
        3,
        2,
    )
    assert_same_rows(
        metrics.classification_metrics(calls, [], "actual", "predicted", SCALE),
        [expected],
    )


def test_severe_recall_is_zero_without_severe_days(calls):
    metrics_df = metrics.classification_metrics(
        calls.where("actual = 'Good'"), [], "actual", "predicted", SCALE
    )
    assert metrics_df.first().severe_recall == 0


def test_class_report_averages_over_all_six_categories(calls):
    report = collect_as_dict(
        metrics.class_report(calls, [], "actual", "predicted", SCALE)
    )
    assert list(report) == [*SCALE.names, "macro avg", "weighted avg"]
    assert report["Severe"] == (1, 0.25, 0.4, 4)
    assert report["Satisfactory"] == (0, 0, 0, 0)
    assert report["macro avg"] == pytest.approx((1.75 / 6, 1 / 6, 1.15 / 6, 8))
    assert report["weighted avg"] == pytest.approx((0.875, 0.5, 0.575, 8))


def test_confusion_matrix_includes_all_category_pairs(calls):
    matrix = collect_as_dict(
        metrics.confusion_matrix(calls, [], "actual", "predicted", SCALE).drop(
            "severity"
        )
    )
    assert matrix == dict.fromkeys(SCALE.names, (0,) * 6) | {
        "Good": (3, 0, 0, 1, 0, 0),
        "Severe": (1, 0, 1, 1, 0, 1),
    }


def value_runs(data_dir, fold, *runs):
    """Register each (model, setting, error) run and log one prediction for it, plus one for an unregistered run."""
    model_runs = [
        {
            "run_id": i,
            "task": "value",
            "model": model,
            "balanced": False,
            "setting": setting,
        }
        for i, (model, setting, _) in enumerate(runs)
    ]
    prediction_log = [
        {
            "run_id": i,
            "fold": fold,
            "city_id": "Ash",
            "date": day(0),
            "actual_aqi": 0,
            "predicted_aqi": error,
        }
        for i, (_, _, error) in enumerate([*runs, ("unregistered", "default", 0)])
    ]
    return write_tables(data_dir, model_runs=model_runs, prediction_log=prediction_log)


def test_tied_runs_share_rank_and_do_not_beat_baseline(spark, tmp_path):
    errors = {"persistence": 5, "ridge": 5 - 1e-12, "knn": 4, "tree": 6}
    runs = [(model, "default", error) for model, error in errors.items()]
    scoreboard_df = backtests.regression_scoreboard(
        spark, value_runs(tmp_path, 0, *runs)
    )
    assert collect_as_dict(scoreboard_df.select("model", "ranking", "beats_bar")) == {
        "knn": (1, True),
        "persistence": (2, False),
        "ridge": (2, False),
        "tree": (4, False),
    }


def test_baseline_comparison_is_null_without_persistence_run(spark, tmp_path):
    scoreboard_df = backtests.regression_scoreboard(
        spark, value_runs(tmp_path, 0, ("ridge", "default", 5))
    )
    assert collect_as_dict(scoreboard_df.select("model", "vs_bar", "beats_bar")) == {
        "ridge": (None, None)
    }


def test_tuning_lift_requires_default_and_tuned_runs_and_breaks_ties_by_earliest_run(
    spark, tmp_path
):
    runs = [
        ("ridge", "default", 5),
        ("ridge", "alpha=9", 3),
        ("lasso", "default", 5),
        ("lasso", "alpha=9", 5 - 1e-12),
        ("knn", "default", 5),
        ("tree", "depth=3", 5),
    ]
    lift_df = backtests.tuning_lift(spark, value_runs(tmp_path, 1, *runs))
    assert collect_as_dict(lift_df.select("model", "best_setting", "lift")) == {
        "ridge": ("alpha=9", 2),
        "lasso": ("default", 0),
    }
