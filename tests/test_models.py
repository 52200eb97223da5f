"""Test each model on synthetic cities with edge cases, against a brute-force reference or by holdout accuracy."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from hazecast import schemas
from hazecast.models import arrays, roster
from hazecast.models.boosting import BoostedClassifier, BoostedRegressor
from hazecast.models.branches import LEAF, InputDraws, grow_subtree
from hazecast.models.forest import ForestClassifier, ForestRegressor
from hazecast.models.long_boosting import LongBoostedClassifier, LongBoostedRegressor
from hazecast.models.neighbours import NearestNeighbours
from hazecast.models.preparation import INPUTS, Preparation
from hazecast.models.training import NoTrainingRowsError, TrainingSet, prepare_folds
from hazecast.operators import splits
from hazecast.operators.quality import DataQualityError
from hazecast.plans import features, holdout, holdout_sql
from hazecast.session import run_in_parallel
from hazecast.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    SCALE,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    day,
    connect_duckdb,
    create_dataframe,
    write_tables,
)
from tests.networks import generate_city_days

POINTS_SCHEMA = "fold int, city_id string, date date, inputs array<double>, target_aqi double, target_severity int"


@pytest.fixture(scope="module")
def halves(cities_dir):
    return brute_force.holdout(brute_force.load_features(cities_dir))


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["date", "city_id"], ignore_index=True)


def points(spark, inputs, targets, severities=None, folds=None):
    """Build a training set from preprocessed inputs, with one row per day. Short input vectors are zero-padded."""
    severities, folds = severities or [0] * len(targets), folds or [1] * len(targets)
    records = [
        {
            "fold": fold,
            "city_id": "Ash",
            "date": day(i),
            "inputs": [*x, *[0] * (len(INPUTS) - len(x))],
        }
        | {"target_aqi": target, "target_severity": severity}
        for i, (x, target, severity, fold) in enumerate(
            zip(inputs, targets, severities, folds, strict=True)
        )
    ]
    counts = {
        fold: np.bincount(np.compress(np.equal(folds, fold), severities), minlength=6)
        for fold in set(folds)
    }
    return TrainingSet(create_dataframe(spark, records, POINTS_SCHEMA), counts)


def test_preprocessor_uses_training_statistics_and_can_be_reloaded(
    spark, cities_dir, halves, tmp_path
):
    train, test = halves
    prepared_df = features.prepare_model_inputs(spark, cities_dir, str(tmp_path)).where(
        "split = 'test'"
    )
    expected = brute_force.inputs(train, test)
    np.testing.assert_allclose(
        to_sorted_pandas(prepared_df)[list(INPUTS)], expected, atol=1e-9
    )
    assert not expected[:, [INPUTS.index("nh3"), INPUTS.index("season_monsoon")]].any()

    preprocessor = Preparation.load(spark, str(tmp_path / "preparation.json"))
    holdout_df = features.read_features(Tables(spark, cities_dir)).where(
        col("date") >= splits.HOLDOUT_START
    )
    np.testing.assert_allclose(
        np.stack(to_sorted_pandas(preprocessor.transform(holdout_df)).inputs),
        expected,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("job", "solve"),
    [
        (holdout.regress_linear, partial(brute_force.ridge, alpha=0)),
        (holdout.regress_ridge, brute_force.ridge),
        (holdout.regress_lasso, partial(brute_force.elastic_net, l1=1, l2=0)),
        (holdout.regress_elastic_net, partial(brute_force.elastic_net, l1=0.5, l2=0.5)),
    ],
)
def test_linear_regressors_converge_to_optimum(spark, cities_dir, halves, job, solve):
    np.testing.assert_allclose(
        to_sorted_pandas(job(spark, cities_dir)).predicted_aqi,
        solve(*halves),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("job", "loss"),
    [(holdout.classify_logistic, "log"), (holdout.classify_linear_svm, "hinge")],
)
def test_linear_classifiers_converge_to_optimum(spark, cities_dir, halves, job, loss):
    predictions = to_sorted_pandas(job(spark, cities_dir))
    for balanced in (False, True):
        actual = predictions[predictions.balanced == balanced].predicted_bucket
        assert (
            actual == brute_force.fit_predict_linear_classifier(*halves, loss, balanced)
        ).mean() >= 0.995


def test_naive_bayes_matches_sql_on_edge_cases(spark, cities_dir):
    predictions_df = holdout.classify_gaussian_nb(spark, cities_dir)
    assert_matches_sql(
        predictions_df, connect_duckdb(cities_dir), holdout_sql.CLASSIFY_GAUSSIAN_NB
    )


def test_knn_is_exact_when_every_cell_is_salted(spark, cities_dir, halves, as_if_large):
    as_if_large(group_rows=700)
    actual = to_sorted_pandas(holdout.regress_knn(spark, cities_dir))
    np.testing.assert_allclose(actual.predicted_aqi, brute_force.neighbours(*halves)[0])


def test_approximate_knn_is_within_tolerance_of_exact_knn(spark, cities_dir, halves):
    actual = to_sorted_pandas(holdout.approx_knn_forecast(spark, cities_dir))
    exact_aqi, exact_distance = brute_force.neighbours(*halves)
    assert (actual.mean_distance >= exact_distance - 1e-9).all()
    assert (actual.mean_distance <= 1.2 * exact_distance).mean() >= 0.9
    assert brute_force.mae(
        actual.target_aqi, actual.predicted_aqi
    ) <= 1.1 * brute_force.mae(actual.target_aqi, exact_aqi)


def test_cell_pruning_preserves_exact_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 3))
    queries = 2 * rng.normal(size=(400, 3))
    model = NearestNeighbours(n_probes=1).fit(points(spark, vectors, vectors[:, 0]))
    assert len(model.cells[1].centres) > 10
    expected = np.sort(np.linalg.norm(queries[:, None] - vectors, axis=2), axis=1)[
        :, :5
    ].mean(axis=1)
    np.testing.assert_allclose(
        collect_column(
            model.predict(points(spark, queries, queries[:, 0]).rows), "mean_distance"
        ),
        expected,
    )


@pytest.mark.parametrize(("n_rows", "expected"), [(300, 2.0), (3, 1.0)])
def test_knn_breaks_ties_by_earliest_row_and_uses_all_rows_if_fewer_than_k(
    spark, n_rows, expected
):
    training = points(spark, [[(-1) ** i] for i in range(n_rows)], range(n_rows))
    origin_df = points(spark, [[0]], [0]).rows
    assert collect_column(
        NearestNeighbours().fit(training).predict(origin_df), "predicted_aqi"
    ) == [expected]


def test_subtree_chooses_best_split_at_every_node():
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 6, (120, 4)).astype(np.uint8)
    targets = rng.integers(-999, 999, (120, 2))
    weights = rng.integers(1, 9, 120)
    subtree = grow_subtree(
        inputs,
        targets,
        np.vstack([weights, targets.T * weights]),
        1,
        4,
        InputDraws(0, 0, n_tried=4),
    )

    def weighted_sse(*masks):
        means = [
            np.average(targets[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
        return sum(
            (weights[mask] @ (targets[mask] - mean) ** 2).sum()
            for mask, mean in zip(masks, means, strict=True)
        )

    def check_node(node, mask, depth):
        if subtree.input[node] == LEAF:
            assert depth == 4 or len(np.unique(inputs[mask], axis=0)) == 1
            assert np.allclose(
                subtree.predict(inputs[mask]),
                np.average(targets[mask], axis=0, weights=weights[mask]),
            )
            return
        candidates = [
            inputs[:, i] >= value
            for i in range(4)
            for value in np.unique(inputs[mask, i])[1:]
        ]
        chosen = inputs[:, subtree.input[node]] >= subtree.cut[node]
        assert weighted_sse(mask & chosen, mask & ~chosen) == pytest.approx(
            min(weighted_sse(mask & split, mask & ~split) for split in candidates)
        )
        check_node(subtree.left[node], mask & ~chosen, depth + 1)
        check_node(subtree.left[node] + 1, mask & chosen, depth + 1)

    check_node(0, np.ones(120, dtype=bool), 0)


def test_tree_with_deep_trunk_fits_training_rows_and_averages_skewed_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    inputs = [*rng.normal(size=(200, 5)), *[[0.3] * 5] * 100]
    training = points(
        spark, inputs, range(300), [*rng.integers(0, 4, 200), *[4] * 40, *[5] * 60]
    )
    as_if_large(group_rows=70)
    regressor, classifier = run_in_parallel(
        spark,
        lambda learners: learners["tree"].fit(training),
        [roster.regressors(), roster.classifiers()],
    )
    assert len(regressor.trunk) > 2
    assert collect_column(regressor.predict(training.rows), "predicted_aqi") == [
        *range(200),
        *[249.5] * 100,
    ]
    severities = collect_column(training.rows, "target_severity")[:200] + [5] * 100
    assert (
        collect_column(classifier.predict(training.rows), "predicted_severity")
        == severities
    )


def test_tree_predictions_are_independent_of_task_size(spark, as_if_large):
    rng = np.random.default_rng(5)
    inputs = rng.normal(size=(600, len(INPUTS))).round(1) * (
        rng.random(len(INPUTS)) < 0.7
    )
    severities = (
        (2 * inputs.sum(axis=1) + rng.normal(size=600)).clip(0, 5).astype(int).tolist()
    )
    training = points(
        spark, inputs, inputs.sum(axis=1) + rng.normal(size=600), severities
    )
    test_df = points(spark, rng.normal(size=(200, len(INPUTS))), range(200)).rows
    learners = [
        roster.regressors()["tree"],
        ForestRegressor(n_trees=3),
        ForestClassifier(n_trees=3, balanced=True),
        LongBoostedRegressor(n_trees=11, max_depth=3, row_share=0.7, input_share=0.8),
        LongBoostedClassifier(n_trees=11, max_depth=2, balanced=True),
    ]

    def fit_predict(learner):
        return learner.fit(training).predict(test_df).drop("inputs").collect()

    large_task_results = run_in_parallel(spark, fit_predict, learners)
    as_if_large(group_rows=90)
    for expected, actual in zip(
        large_task_results, run_in_parallel(spark, fit_predict, learners), strict=True
    ):
        assert len({row[-1] for row in expected}) > 3
        assert_same_rows(actual, expected, tolerance=1e-12)


def test_long_boosting_sums_greedy_trees_fitted_to_residuals(spark):
    rng = np.random.default_rng(6)
    inputs = rng.integers(0, 9, (300, 4))
    targets = inputs[:, 0] * inputs[:, 1] + 9 * rng.random(300)

    def score_leaf(residuals):
        return residuals.sum() ** 2 / (len(residuals) + 1)

    def fit_predict_tree(mask, residuals, depth):
        candidates = [
            (mask & (x >= threshold), mask & (x < threshold))
            for x in inputs.T
            for threshold in range(9)
        ]
        candidates = [
            split
            for split in candidates
            if depth and min(child.sum() for child in split) >= 20
        ] + [(mask,)]
        best_split = max(
            candidates,
            key=lambda split: sum(score_leaf(residuals[child]) for child in split),
        )
        if len(best_split) == 1:
            return mask * residuals[mask].sum() / (mask.sum() + 1)
        return sum(
            fit_predict_tree(child, residuals, depth - 1) for child in best_split
        )

    expected = fit_predict_tree(np.ones(300, bool), targets, 0)
    for _ in range(5):
        expected += 0.1 * fit_predict_tree(np.ones(300, bool), targets - expected, 4)
    training = points(spark, inputs, targets)
    model = LongBoostedRegressor(n_trees=5, max_depth=4).fit(training)
    np.testing.assert_allclose(
        collect_column(model.predict(training.rows), "predicted_aqi"),
        expected,
        atol=1e-4,
    )


def test_seeded_models_are_independent_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(400, len(INPUTS)))
    training = points(
        spark,
        inputs,
        inputs[:, 0] + rng.normal(size=400),
        rng.integers(0, 6, 400).tolist(),
    )
    shuffled = TrainingSet(
        training.rows.orderBy(desc("target_aqi")).repartition(3), training.class_counts
    )
    test_df = points(spark, rng.normal(size=(50, len(INPUTS))), range(50)).rows

    def assert_same_predictions(learner):
        assert_same_rows(
            *(
                learner.fit(dataset).predict(test_df).drop("inputs")
                for dataset in (training, shuffled)
            )
        )

    forests = [ForestRegressor(n_trees=8), ForestClassifier(n_trees=8, balanced=True)]
    boosters = [
        BoostedRegressor(n_trees=5, row_share=0.7),
        BoostedClassifier(n_trees=5, balanced=True),
    ]
    run_in_parallel(spark, assert_same_predictions, forests + boosters)


def test_folds_with_missing_classes_preserve_class_labels(spark):
    severities = [1, 5] * 60 + [3] * 40 + [0, 2, 4] * 40
    inputs = [np.eye(6)[severity] for severity in severities]
    training = points(
        spark, inputs, severities, severities, [1] * 120 + [2] * 40 + [3] * 120
    )
    learners = [
        learner
        for name, learner in roster.classifiers(balanced=True).items()
        if "boosted" not in name
    ]

    def fit_predict(learner):
        return collect_column(
            learner.fit(training).predict(training.rows), "predicted_severity"
        )

    for predicted in run_in_parallel(
        spark, fit_predict, [*learners, BoostedClassifier(n_trees=5, min_leaf_rows=1)]
    ):
        assert predicted == severities


def test_tree_models_are_comparable_to_persistence_baseline_on_holdout(spark, tmp_path):
    cities_dir = write_tables(tmp_path, city_days=generate_city_days(n_more=30))
    train, test = brute_force.holdout(brute_force.load_features(cities_dir))
    assert len(train) >= 5000, "the limits below are promised from this size on"
    max_mae_ratios = {
        holdout.regress_boosted_deep: 1.5,
        holdout.regress_boosted_light: 1.2,
        holdout.regress_forest: 1.2,
        holdout.regress_tree: 1.8,
    }
    min_f1_ratios = {
        holdout.classify_boosted_deep: 0.85,
        holdout.classify_boosted_light: 0.88,
        holdout.classify_forest: 0.88,
        holdout.classify_tree: 0.7,
    }
    jobs = [*max_mae_ratios, *min_f1_ratios]
    results = dict(
        zip(
            jobs,
            run_in_parallel(
                spark, lambda job: to_sorted_pandas(job(spark, cities_dir)), jobs, 8
            ),
            strict=True,
        )
    )
    for job, ratio in max_mae_ratios.items():
        error = brute_force.mae(test.target_aqi, results[job].predicted_aqi)
        assert error <= ratio * brute_force.mae(test.target_aqi, test.aqi), job.__name__
    for job, ratio in min_f1_ratios.items():
        variants = (
            results[job].groupby("balanced")
            if "balanced" in results[job]
            else [(False, results[job])]
        )
        for _, predictions in variants:
            f1 = brute_force.weighted_f1(
                test.target_bucket, predictions.predicted_bucket
            )
            assert f1 >= ratio * brute_force.weighted_f1(
                test.target_bucket, test.aqi_bucket
            ), job.__name__


def test_partial_sums_are_merged_before_collect(spark, monkeypatch):
    training = points(spark, [[i] for i in range(100)], range(100), folds=[1, 2] * 50)
    monkeypatch.setattr(arrays, "_MAX_COLLECTED_SUMS", 2)
    sums = arrays.FoldSums(training.rows.repartition(7), ["inputs"])(
        lambda fold, inputs: inputs[:, :2].sum(axis=0)
    )
    assert {fold: total.tolist() for fold, total in sums.items()} == {
        1: [2450, 0],
        2: [2500, 0],
    }


@pytest.mark.parametrize(
    ("blocks", "target", "error", "message"),
    [
        ((0, 1), "Hazy", DataQualityError, "not a known category"),
        ((1, 0), "Good", DataQualityError, "trains on dates after"),
        ((1, 1), "Good", NoTrainingRowsError, "too few rows"),
    ],
)
def test_invalid_folds_are_rejected(spark, blocks, target, error, message):
    df = create_dataframe(
        spark,
        [{"date": day(i), "month": i, "target_bucket": target} for i in (0, 1)],
        schemas.FEATURES,
    )
    with pytest.raises(error, match=message):
        prepare_folds(
            df.withColumn("block", lit(list(blocks))[col("month")]), SCALE, [1]
        )
