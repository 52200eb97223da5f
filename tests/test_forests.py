"""Test random forest storage usage and invariance to tree batching and block size on synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hazecast.models import forest
from hazecast.models.forest import ForestClassifier, ForestRegressor
from tests.helpers import assert_same_rows, collect_column, get_shared_file_sizes
from tests.test_models import points


def test_forest_does_not_store_row_copies_per_tree(spark, as_if_large):
    n_rows, n_trees = 3000, 20
    features = np.random.default_rng(10).normal(size=(n_rows, 3))
    severities = (features > 0).sum(axis=1).tolist()
    training_set = points(spark, features, severities, severities)
    as_if_large(group_rows=800)
    files_before = get_shared_file_sizes(spark)
    predictions_df = (
        ForestClassifier(n_trees=n_trees).fit(training_set).predict(training_set.rows)
    )
    bytes_written = sum(
        size
        for path, size in get_shared_file_sizes(spark).items()
        if path not in files_before
    )
    assert (
        np.mean(
            np.equal(collect_column(predictions_df, "predicted_severity"), severities)
        )
        > 0.99
    )
    assert bytes_written < 40 * n_rows * n_trees


@pytest.mark.parametrize(
    "learner", [ForestRegressor(n_trees=3), ForestClassifier(n_trees=3, balanced=True)]
)
def test_tree_batching_and_block_size_do_not_change_predictions(
    spark, configure, monkeypatch, learner
):
    rng = np.random.default_rng(11)
    features = rng.normal(size=(300, 8))
    training_set = points(
        spark,
        features,
        features.sum(axis=1),
        rng.integers(0, 6, 300).tolist(),
        [1, 2, 2] * 100,
    )
    test_df = points(spark, rng.normal(size=(90, 8)), range(90), folds=[1, 2] * 45).rows
    expected = learner.fit(training_set).predict(test_df).drop("inputs").collect()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 40)
    monkeypatch.setattr(forest, "_VOTING_ROWS", 5)
    monkeypatch.setattr(forest, "_waves", lambda *sizes: [range(2), range(2, 3)])
    assert len(expected) == 90
    assert_same_rows(
        learner.fit(training_set).predict(test_df).drop("inputs"),
        expected,
        tolerance=1e-12,
    )


def test_subtree_task_does_not_allocate_full_row_by_class_array():
    rng = np.random.default_rng(13)
    records = np.ones(150_000, forest._ROW)
    records["bins"] = rng.integers(0, 256, records["bins"].shape)
    records["label"] = records["units"] = rng.integers(0, 6, len(records))
    serialized_records = pa.Table.from_batches(
        forest._serialize_records({(1, 0, 1): chunk})
        for chunk in np.array_split(records, 5)
    )
    tracemalloc.start()
    try:
        assert (
            len(ForestClassifier(n_tried=25, max_depth=4)._grow(serialized_records))
            == 1
        )
        assert tracemalloc.get_traced_memory()[1] < 330 * len(records)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("learner", [ForestClassifier(), ForestRegressor()])
def test_root_histogram_is_exact_without_allocating_full_row_by_feature_array(learner):
    rng = np.random.default_rng(18)
    records = np.ones(40_000, forest._ROW)
    records["bins"] = rng.integers(0, 256, records["bins"].shape)
    records["units"] = rng.integers(0, 6, len(records)) - 3 * isinstance(
        learner, ForestRegressor
    )
    records["weight"] = rng.integers(1, 2**20, len(records))
    terms = [np.ones(len(records)), *learner._sums(records)]
    term_names = [f"term{i}" for i in range(len(terms))]
    # Trigger Arrow's lazy imports before tracing memory.
    pa.array([0])
    tracemalloc.start()
    try:
        (histogram,) = learner._histograms([{(1, 0, 1): records}], term_names)
        assert tracemalloc.get_traced_memory()[1] < 150 * len(records)
    finally:
        tracemalloc.stop()
    for name, term in zip(term_names, terms, strict=True):
        expected = np.concatenate(
            [np.bincount(bins, term, 256) for bins in records["bins"].T]
        )
        np.testing.assert_array_equal(histogram[name], expected)
