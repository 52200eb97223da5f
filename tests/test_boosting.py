"""Test the cluster resource usage and correctness of gradient boosting on synthetic data."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Row

from hazecast.models import long_boosting, roster
from hazecast.models.boosting import BoostedClassifier
from hazecast.models.training import TrainingSet
from tests.helpers import collect_column, get_shared_file_sizes
from tests.test_models import points


def create_noisy_category_points(spark, n_rows=600):
    rng = np.random.default_rng(7)
    features = rng.normal(size=(n_rows, 4))
    severities = (
        (3 + features.sum(axis=1) + rng.normal(size=n_rows))
        .clip(0, 5)
        .astype(int)
        .tolist()
    )
    return points(spark, features, severities, severities)


def test_small_classifier_job_count_does_not_grow_with_tree_count(spark):
    training_set = create_noisy_category_points(spark)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small_classifier")
    try:
        BoostedClassifier(n_trees=20, balanced=True).fit(training_set)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("small_classifier")) < 20


def test_distributed_classifier_matches_local_trees_and_cleans_up_storage(
    spark, as_if_large
):
    training_set = create_noisy_category_points(spark)
    estimator = BoostedClassifier(n_trees=11, max_depth=2, balanced=True)
    expected = estimator.fit(training_set)
    as_if_large(group_rows=200)
    files_before = get_shared_file_sizes(spark)
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = estimator.fit(training_set)
    np.testing.assert_array_equal(model.values[1], expected.values[1])
    assert get_shared_file_sizes(spark).keys() <= files_before.keys()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_checkpointing_does_not_change_predictions(spark, as_if_large, monkeypatch):
    training_set = create_noisy_category_points(spark)
    estimator = BoostedClassifier(n_trees=10, max_depth=1)
    expected = collect_column(
        estimator.fit(training_set).predict(training_set.rows), "predicted_severity"
    )
    as_if_large(group_rows=500)
    monkeypatch.setattr(long_boosting, "_TREES_PER_CHECKPOINT", 6)
    assert (
        collect_column(
            estimator.fit(training_set).predict(training_set.rows), "predicted_severity"
        )
        == expected
    )


def test_distributed_classifier_pass_reads_mostly_bins_and_margins(
    spark, as_if_large, monkeypatch
):
    n_rows = 4000
    sizes = []
    original_close = long_boosting._DistributedFold.close

    def record_size_and_close(fold):
        sizes.append(
            sum(len(pickle.dumps(block)) for block in fold._cached[-1].collect())
        )
        original_close(fold)

    training_set = create_noisy_category_points(spark, n_rows)
    as_if_large(group_rows=3000)
    monkeypatch.setattr(long_boosting._DistributedFold, "close", record_size_and_close)
    BoostedClassifier(n_trees=1, max_depth=1, balanced=True).fit(training_set)
    assert 0 < sum(sizes) < 80 * n_rows


@pytest.mark.parametrize(
    ("name", "seed", "has_extra_bins"),
    [("boosted_light", 42, False), ("boosted_deep", 1, True)],
)
def test_distributed_regressor_matches_mllib_without_calling_its_fit(
    spark, as_if_large, monkeypatch, name, seed, has_extra_bins
):
    features_expr = "array(randn(1), exp(randn(2)), floor(rand(3) * 5) - 1.5, rint(rand(4))) || array_repeat(0D, 21) AS inputs"
    df = spark.range(30_000).selectExpr(
        "1 AS fold", "string(id) AS city_id", "date'2020-01-01' AS date", features_expr
    )
    df = df.selectExpr(
        "*",
        "100 + 30 * inputs[0] * inputs[2] + 9 * inputs[1] * inputs[3] + randn(5) AS target_aqi",
    )
    training_set = TrainingSet(df, {1: np.array([30_000])})
    estimator = replace(roster.regressors()[name], n_trees=3, seed=seed)
    expected = collect_column(
        estimator.fit(training_set).predict(df), "predicted_aqi", "city_id"
    )
    as_if_large(group_rows=20_000)
    monkeypatch.setattr(GBTRegressor, "fit", None)
    model = estimator.fit(training_set)
    np.testing.assert_allclose(
        collect_column(model.predict(df), "predicted_aqi", "city_id"),
        expected,
        atol=1e-6,
    )
    assert (model.edges[1].shape[1] >= long_boosting.SPLIT_POINTS) == has_extra_bins


def test_loss_derivatives_are_computed_once_per_tree_regardless_of_depth(monkeypatch):
    rng = np.random.default_rng(16)
    estimator = BoostedClassifier(n_trees=3, max_depth=4, min_leaf_rows=1)
    calls = []
    bins = rng.integers(0, 128, (400, 25), np.uint8)
    original_derivatives = BoostedClassifier.derivatives
    columns = {
        "row_id": range(400),
        "bins": list(map(bytes, bins)),
        "label": bins[:, 0] % 6,
        "weight": np.ones(400),
    }
    monkeypatch.setattr(
        BoostedClassifier,
        "derivatives",
        lambda *args: calls.append(1) or original_derivatives(*args),
    )
    local_fold = long_boosting._LocalFold(estimator, pa.table(columns))
    calls.clear()
    _, thresholds, _ = estimator._boost(local_fold, [128] * 25)
    assert (thresholds[1:, 8:] < 128).any(axis=1).all()
    assert len(calls) == len(thresholds)


def test_packed_histogram_matches_bincount_for_uniform_and_mixed_weight_blocks():
    rng = np.random.default_rng(17)
    estimator = BoostedClassifier()
    records = np.zeros(3000, long_boosting._ROW)
    records["bins"], records["label"] = rng.integers(0, 128, (3000, 25)), rng.integers(
        0, 6, 3000
    )
    records["weight"], margins = np.repeat(
        [0.4, 1.7, 9e5], [1300, 900, 800]
    ), rng.normal(size=(3000, 6))
    tree = long_boosting.Tree(
        np.zeros(4, int), np.array([128, 40, 128, 128]), np.zeros((4, 6))
    )
    samples = [
        long_boosting._Block.start(block_records, estimator)
        ._replace(margins=block_margins)
        .sample(estimator, 1)
        for block_records, block_margins in zip(
            np.split(records, 6), np.split(margins, 6), strict=True
        )
    ]
    assert len(pickle.dumps(samples[0])) < 52 * 500
    histogram = long_boosting._build_histogram(
        samples,
        6,
        tree,
        np.array([3]),
        long_boosting._FeatureBundles(np.array([7]), [128] * 25),
    )

    gradients = next(estimator.derivatives(records["label"], margins.T.copy()))
    node_mask = records["bins"][:, 0] >= 40
    terms = [
        np.ones(3000),
        *np.rint(np.vstack([np.ones(3000), gradients]) * records["weight"] * 2**14),
    ]
    expected = [
        np.bincount(records["bins"][:, 7], node_mask * term, 128) for term in terms
    ]
    np.testing.assert_array_equal(histogram[:, 0, 0], expected)


def test_bundling_low_cardinality_features_preserves_their_histograms():
    rng = np.random.default_rng(14)
    n_bins = [128, 12, 7, 2, 2, 1, 2]
    feature_indices = np.array([4, 0, 2, 5, 1, 3])
    bins = rng.integers(0, n_bins, (500, 7)).T.astype(np.uint8)
    terms = rng.integers(-9, 9, 500)
    bundles = long_boosting._FeatureBundles(feature_indices, n_bins)
    joint_histograms = np.array(
        [np.bincount(bundle_bins, terms, 128) for bundle_bins in bundles.joined(bins)]
    )
    assert len(joint_histograms) == 3
    expected = [
        np.bincount(feature_bins, terms, 128) for feature_bins in bins[feature_indices]
    ]
    np.testing.assert_array_equal(
        bundles.parted(joint_histograms[None, None])[0, 0], expected
    )


def test_node_assignment_matches_row_by_row_tree_traversal():
    rng = np.random.default_rng(15)
    bins, nodes = rng.integers(0, 128, (25, 300)).astype(np.uint8), [1] * 300
    tree = long_boosting.Tree(
        rng.integers(0, 25, 512), rng.integers(1, 129, 512), np.zeros((512, 1))
    )
    for depth in range(9):
        assert tree.nodes(bins, depth).tolist() == nodes
        nodes = [
            2 * node + (bins[tree.inputs[node], row] >= tree.cuts[node])
            for row, node in enumerate(nodes)
        ]
    assert (tree.leaves(bins) + 512).tolist() == nodes


def test_distributed_classifier_does_not_recache_bins_per_tree(
    spark, as_if_large, monkeypatch
):
    n_rows = 4000
    sizes = []
    original_unpersist = RDD.unpersist

    def record_size_and_unpersist(rdd):
        sizes.append(sum(len(pickle.dumps(element)) for element in rdd.collect()))
        return original_unpersist(rdd)

    training_set = create_noisy_category_points(spark, n_rows)
    as_if_large(group_rows=3000)
    monkeypatch.setattr(RDD, "unpersist", record_size_and_unpersist)
    BoostedClassifier(n_trees=2, max_depth=1).fit(training_set)
    assert len(sizes) > 3
    assert all(0 < size < 30 * n_rows for size in sizes[:3])


def test_partitioning_assigns_each_row_to_one_bounded_block_of_uniform_weight(
    monkeypatch,
):
    rng = np.random.default_rng(19)
    estimator = BoostedClassifier(row_share=0.5)
    row_ids = rng.integers(-(2**63), 2**63, 900)
    weights = rng.choice([0.5, 1.0, 7.0], 900, p=[0.8, 0.19, 0.01])
    table = pa.table(
        {
            "row_id": row_ids,
            "bins": [bytes(25)] * 900,
            "label": np.zeros(900),
            "weight": weights,
        }
    )
    monkeypatch.setattr(long_boosting, "_BLOCK_ROWS", 40)
    monkeypatch.setattr(long_boosting, "settle_worker", lambda: None)
    packed_rows = [
        Row(**batch.to_pylist()[0])
        for batch in long_boosting._pack_by_partition(table.to_batches(400), n_tasks=3)
    ]
    actual = []
    for partition_id in range(3):
        for block in long_boosting._blocks(
            (row for row in packed_rows if row.task == partition_id), estimator
        ):
            assert 0 < len(block.row_ids) <= 40
            actual += [(row_id, block.weights.item()) for row_id in block.row_ids]
    assert sorted(actual) == sorted(zip(row_ids, weights, strict=True))
