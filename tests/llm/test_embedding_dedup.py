import math

import numpy as np
import pytest

from hazecast.llm.embedding_dedup import (
    EmbeddingDedupRules,
    find_similar_pairs,
    embedding_components,
)
from tests.helpers import collect_as_dict, create_dataframe
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, id string, copies string"


def table(spark, vectors):
    return create_dataframe(
        spark,
        [
            {"vec_id": vec_id, "embedding": vector, "id": "clash"}
            for vec_id, vector in vectors
        ],
        SCHEMA,
    )


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_count_filter_meets_its_recall_target_at_threshold():
    rng = np.random.default_rng(0)
    rules = EmbeddingDedupRules(recall=0.9)
    queries = units(rng.standard_normal((3000, 64)))
    pair_batches = [
        (a, b)
        for a, b in find_similar_pairs(
            queries, rotate_vectors(queries, 0.950001, rng), rules
        )
    ]
    assert all((a == b).all() for a, b in pair_batches)
    assert 0.95 <= sum(len(a) for a, _ in pair_batches) / 3000 < 1


def test_partitioning_rounds_grow_slowly_with_row_count():
    assert [EmbeddingDedupRules().dealings(n) for n in (0, 10**5, 10**9)] == [
        (4, 1),
        (12, 7),
        (61, 20),
    ]


@pytest.mark.parametrize("cell_rows", [1024, 16])
def test_neighbour_counts_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((150, 32)))
    hub = np.repeat(base_vectors[:1], 100, axis=0)
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    above_threshold = rotate_vectors(base_vectors[10:60], 0.96, rng)
    below_threshold = rotate_vectors(base_vectors[60:110], 0.9499, rng)
    groups = [
        base_vectors,
        above_threshold,
        below_threshold,
        *chain,
        rotate_vectors(hub, 0.995, rng),
        rotate_vectors(hub[:40], 0.97, rng),
        hub[:30],
    ]
    vectors = rng.permutation(np.concatenate(groups)).astype(np.float32)

    adjacency = units(vectors.astype(float)) @ units(vectors.astype(float)).T >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }
    rules = EmbeddingDedupRules(cell_rows=cell_rows, recall=0.999999)
    assert (
        collect_as_dict(
            embedding_components(table(spark, enumerate(vectors.tolist())), rules)
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vectors = [
        *enumerate(invalid_vectors),
        (-1, [3e38, 3e38]),
        (20, [1e-40, 1e-40]),
        (20, [1e-40, 1e-40]),
    ]
    vectors += [(21, [1.0, 1.0, 0.0]), (22, [-1.0, -1.0]), (None, [1.0, 1.0])]
    expected = {vec_id: (0, vec_id, True) for vec_id in (*range(12), 21, 22)} | {
        -1: (1, -1, True),
        20: (1, -1, False),
    }
    components_df = embedding_components(table(spark, vectors))
    assert collect_as_dict(components_df) == expected and components_df.count() == len(
        expected
    )


def test_handles_empty_input(spark):
    assert embedding_components(table(spark, [])).collect() == []
