"""Test the results and storage cost of nearest-neighbour search on synthetic data."""

import numpy as np

from hazecast.models.neighbours import InnerCells, NearestNeighbours
from tests.helpers import collect_column, get_shared_file_sizes
from tests.test_models import points


def test_cell_search_is_exact_and_uses_few_large_inner_cells():
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(4000, 6))
    queries = 2 * rng.normal(size=(200, 6))
    inner_cells = InnerCells(vectors)
    _, neighbour_indices, _ = inner_cells.nearest(
        queries, np.full(len(queries), np.inf), 5
    )
    expected = np.argsort(np.linalg.norm(queries[:, None] - vectors, axis=2), axis=1)[
        :, :5
    ]
    assert neighbour_indices.reshape(-1, 5).tolist() == expected.tolist()
    assert 1 < len(inner_cells.cells.centres) < len(vectors) / 100


def test_query_is_stored_once_regardless_of_cells_probed(spark, as_if_large):
    # With evenly scattered points in this many dimensions, no cell can be pruned.
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(9000, 25))
    queries = rng.normal(size=(1600, 25))
    model = NearestNeighbours(k=1, n_probes=1).fit(
        points(spark, vectors, vectors[:, 0])
    )
    as_if_large(group_rows=3000)
    files_before = get_shared_file_sizes(spark)
    predictions_df = model.predict(points(spark, queries, queries[:, 0]).rows)
    bytes_written = sum(
        size
        for path, size in get_shared_file_sizes(spark).items()
        if path not in files_before
    )
    expected = [np.linalg.norm(vectors - query, axis=1).min() for query in queries]
    np.testing.assert_allclose(
        collect_column(predictions_df, "mean_distance"), expected
    )
    assert bytes_written < 6 * queries.nbytes
